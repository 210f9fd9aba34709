"""Strict parsing of single CSV lines into arrays, used for headers. Spark's CSV parser would repair stray quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import column
from epitally.functions.parsing import strip

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = '(?:[^"]++|"")*+'
_PLAIN = '[^",]*+'
_FIELD = f'(?:"{_QUOTED}"|{_PLAIN})'


def is_well_formed(name: str) -> Column:
    """Return whether the line has no stray or unclosed quotes."""
    return column(name).rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def split_raw_fields(name: str) -> Column:
    """Split a line into fields and remove their enclosing quotes. Return null if the line is malformed."""
    field_pattern = rf'"?((?<="){_QUOTED}|{_PLAIN})"?,'
    return F.when(
        is_well_formed(name),
        F.regexp_extract_all(
            F.concat(column(name), F.lit(",")), F.lit(field_pattern), 1
        ),
    )


def unescape_fields(fields: Column) -> Column:
    """Unescape doubled quotes in an array of raw fields, converting empty fields to null."""
    return F.transform(
        fields,
        lambda field: F.when(field != "", F.replace(field, F.lit('""'), F.lit('"'))),
    )


def parse_header(name: str) -> Column:
    """Parse a header into trimmed column names, using '' for unnamed columns. Return null if it is malformed."""
    return F.transform(
        unescape_fields(split_raw_fields(name)),
        lambda field: strip(F.coalesce(field, F.lit(""))),
    )
