"""Strict parsers for dates and numbers stored as strings in extracts. Unparseable values become null."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from epitally.functions.columns import (
    column,
    get_column_type,
    is_string_column,
    quote_identifier,
)

ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "d-M-yyyy"

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d\d\d\d",
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d",
}
_FIELD_SEPARATORS = "-/.: "

# Spark equivalents of strptime directives. strptime does not require zero-padded days or months.
_STRPTIME_FIELDS = {
    "%Y": "yyyy",
    "%B": "MMMM",
    "%b": "MMM",
    "%m": "M",
    "%d": "d",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
}


def to_spark_date_format(date_format: str) -> str:
    """Convert a strptime format to a Spark pattern, e.g. '%d-%m-%Y' to 'd-M-yyyy'. Spark patterns are unchanged."""
    has_separator = any(separator in date_format for separator in _FIELD_SEPARATORS)
    directives = (
        _STRPTIME_FIELDS
        if has_separator
        else _STRPTIME_FIELDS | {"%m": "MM", "%d": "dd"}
    )
    return re.sub(
        "%.", lambda match: directives.get(match.group(), match.group()), date_format
    )


def parse_date(name: str, date_format: str = ISO_DATE) -> Column:
    """Parse a string column as a date. Return null for invalid dates and values that do not match the format exactly."""
    return F.expr(parse_date_sql(quote_identifier(name), date_format))


def parse_date_sql(expr: str, date_format: str = ISO_DATE) -> str:
    """Build the SQL equivalent of ``parse_date`` for a string-valued SQL expression."""
    date_format = to_spark_date_format(date_format)
    # For ISO dates, a cast is several times faster than parsing with a formatter.
    date_sql = (
        f"try_cast({expr} AS DATE)"
        if date_format == ISO_DATE
        else f"try_to_date({expr}, '{date_format}')"
    )
    return rf"CASE WHEN {expr} RLIKE r'^{_date_format_to_regex(date_format)}\z' THEN {date_sql} END"


def as_date(df: DataFrame, name: str, date_format: str = ISO_DATE) -> Column:
    """Convert a string, date or timestamp column to a date."""
    return (
        parse_date(name, date_format)
        if is_string_column(df, name)
        else F.expr(f"CAST({quote_identifier(name)} AS DATE)")
    )


def as_string(df: DataFrame, name: str, date_format: str = ISO_DATE) -> Column:
    """Convert a column to a string, formatting dates with ``date_format``."""
    if isinstance(get_column_type(df, name), DateType):
        return F.date_format(column(name), to_spark_date_format(date_format))
    return F.expr(f"CAST({quote_identifier(name)} AS STRING)")


def parse_integer(name: str) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer. Return null for anything else."""
    identifier = quote_identifier(name)
    return F.expr(
        f"CASE WHEN {identifier} RLIKE r'^[+-]?[0-9]+\\z' THEN try_cast({identifier} AS INT) END"
    )


def as_integer(df: DataFrame, name: str) -> Column:
    """Convert a column to an integer, truncating the fractional part of numeric columns."""
    return (
        parse_integer(name)
        if is_string_column(df, name)
        else F.expr(f"try_cast({quote_identifier(name)} AS INT)")
    )


def parse_finite_double(name: str) -> Column:
    """Cast a column to double. Return null for non-numeric, NaN and infinite values."""
    value = f"try_cast({quote_identifier(name)} AS DOUBLE)"
    return F.expr(f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END")


def blank_as_null(name: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"IF({quote_identifier(name)} = '', NULL, {quote_identifier(name)})")


def strip(col: Column) -> Column:
    """Trim Unicode whitespace from both ends and remove any leading byte order mark."""
    return F.regexp_replace(col, r"(?U)^[\s\ufeff]+|\s+\z", "")


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex that matches the date format. It does not check that the date is valid."""
    parts = []
    for match in re.finditer(r"(.)\1*", date_format):
        token = match.group()
        if token in _FIELD_PATTERNS:
            parts.append(_FIELD_PATTERNS[token])
        elif token[0] in _FIELD_SEPARATORS:
            parts.append(re.escape(token))
        else:
            raise ValueError(
                f"date format {date_format!r} holds {token!r}; use the fields {', '.join(_FIELD_PATTERNS)}"
            )
    return "".join(parts)
