"""Compare two releases of published rates."""

from pyspark.sql import DataFrame

from epitally.operators.rates import CI_COLUMNS, RATE_KEY

_STATUS = "IF(rate IS NULL, 'hidden', 'shown')"


def compare_releases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two releases, returning each rate's old and new value and status ('shown', 'hidden' or 'absent').

    The inputs contain only published values, so the result discloses nothing beyond the two releases.
    """
    old_rates = before.selectExpr(
        *RATE_KEY, f"{_STATUS} AS status_before", "rate AS rate_before"
    )
    new_rates = after.selectExpr(
        *RATE_KEY, f"{_STATUS} AS status_after", "rate", *CI_COLUMNS
    )
    return (
        old_rates.join(new_rates, list(RATE_KEY), "full")
        .fillna("absent", ["status_before", "status_after"])
        .select(
            *RATE_KEY,
            "status_before",
            "status_after",
            "rate_before",
            "rate",
            *CI_COLUMNS,
        )
    )
