"""Stratum and condition labels for rate tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import quote_identifier

OVERALL = "Overall"
MISSING_LABEL = "null"
SEPARATOR = ", "

# Strings treated as missing values in descriptive tables.
MISSING_VALUE_MARKERS = ("MISSING", "", "null", "none")


def stratum_label(*names: str) -> Column:
    """Concatenate column values with ', ', using 'null' for null or empty values. Return '' if given no columns."""
    exprs = [
        f"coalesce(nullif(CAST({quote_identifier(name)} AS STRING), ''), '{MISSING_LABEL}')"
        for name in names
    ]
    return F.expr(f"concat_ws('{SEPARATOR}', {', '.join(exprs)})" if exprs else "''")


def split_label(name: str) -> Column:
    """Remove spaces from a label and split it on commas, keeping empty parts."""
    return F.expr(f"split(replace({quote_identifier(name)}, ' ', ''), ',', -1)")


def join_label_parts(name: str, skip: int = 0, take: int | None = None) -> Column:
    """Concatenate a slice of an array column into a label. Return '' if the slice is empty."""
    parts = quote_identifier(name)
    length = f"size({parts})" if take is None else take
    return F.expr(f"concat_ws('{SEPARATOR}', slice({parts}, {skip + 1}, {length}))")


def publication_label(name: str) -> Column:
    """Remove underscores, colons and the ``BD_MEDI`` marker from a condition name."""
    return F.expr(f"regexp_replace({quote_identifier(name)}, '_|:|BD_MEDI', '')")


def missing_as_null(
    name: str, missing_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Cast a column to string and replace missing-value markers with null."""
    value = F.expr(f"CAST({quote_identifier(name)} AS STRING)")
    return F.when(~value.isin(*missing_markers), value)
