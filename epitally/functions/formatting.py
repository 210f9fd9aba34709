"""Number formatting for descriptive tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import quote_identifier


def format_decimals(*names: str, decimals: int = 2) -> Column:
    """Round values half up and join them with spaces, e.g. '50.0 7.2 7.25'. Return null if any value is null."""
    return F.expr(
        " || ' ' || ".join(
            _format_number_sql(quote_identifier(name), decimals) for name in names
        )
    )


def format_count_with_percent(
    count_col: str, total_col: str, decimals: int = 2
) -> Column:
    """Format a count with its percentage of the total, e.g. '12 (7.25%)'. Zero out of zero gives '0 (0.0%)'."""
    percent_sql = f"100D * {quote_identifier(count_col)} / greatest({quote_identifier(total_col)}, 1)"
    return F.expr(
        f"string({quote_identifier(count_col)}) || ' (' || {_format_number_sql(percent_sql, decimals)} || '%)'"
    )


def _format_number_sql(expr: str, decimals: int) -> str:
    """Build SQL that formats a number in fixed-point notation, trimming trailing zeros after the first decimal place."""
    formatted_sql = (
        f"format_string('%.{max(decimals, 1)}f', round(double({expr}), {decimals}))"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN regexp_replace({formatted_sql}, '(?<=[0-9])0+$', '') END"
