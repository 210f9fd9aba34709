"""Suppress small counts, and the values derived from them, before results are published.

Only primary suppression is applied: each cell is checked independently, with no secondary suppression.
``summarise_suppression`` reports where this leaves a count recoverable by differencing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import parse_expressions
from epitally.functions.labels import OVERALL, publication_label
from epitally.operators.rates import CI_COLUMNS

SUPPRESSION_THRESHOLD = 10


def censor_crude(rates: DataFrame, threshold: int = SUPPRESSION_THRESHOLD) -> DataFrame:
    """Suppress a numerator or denominator at or below the threshold, along with the rate and its confidence limits."""
    numerator_is_safe = f"numerator > {threshold:d}"
    denominator_is_safe = f"denominator > {threshold:d}"
    return rates.withColumns(
        {
            "numerator": _suppress_unless(numerator_is_safe, "numerator"),
            "denominator": _suppress_unless(denominator_is_safe, "denominator"),
            **{
                name: _suppress_unless(
                    f"{numerator_is_safe} AND {denominator_is_safe}", name
                )
                for name in ("rate", *CI_COLUMNS)
            },
        }
    )


def censor_standardised(
    rates: DataFrame,
    threshold: int = SUPPRESSION_THRESHOLD,
    figures: Sequence[str] = ("rate", *CI_COLUMNS),
) -> DataFrame:
    """Suppress the ``figures`` columns if ``n_cases`` is null or at or below the threshold, then drop ``n_cases``."""
    suppressed_columns = {
        name: _suppress_unless(f"n_cases > {threshold:d}", name) for name in figures
    }
    return rates.withColumns(suppressed_columns).drop("n_cases")


def with_publication_names(rates: DataFrame) -> DataFrame:
    """Replace each ``condition_name`` with its publication label."""
    return rates.withColumn("condition_name", publication_label("condition_name"))


def summarise_suppression(
    crude_rates: DataFrame, threshold: int = SUPPRESSION_THRESHOLD
) -> DataFrame:
    """Count the cells and cases that would be suppressed in each breakdown of a complete, unsuppressed crude table.

    A breakdown is ``recoverable`` if exactly one cell is suppressed while its total, the 'Overall' numerator, is
    published. The summary itself discloses small counts and must not be published.
    """
    is_suppressed = f"numerator <= {threshold:d}"
    return (
        crude_rates.filter(f"group_name <> '{OVERALL}'")
        .groupBy("metric", "condition_name", "group_name", "period_date")
        .agg(
            *parse_expressions(
                "count(*) AS n_cells",
                f"count_if({is_suppressed}) AS n_hidden",
                f"sum(IF({is_suppressed}, numerator, 0)) AS hidden_cases",
                f"count_if({is_suppressed}) = 1 AND sum(numerator) > {threshold:d} AS recoverable",
            )
        )
    )


def _suppress_unless(predicate: str, name: str) -> Column:
    return F.expr(f"CASE WHEN {predicate} THEN {name} END")
