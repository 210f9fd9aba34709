"""Indirect standardisation: compare a unit's observed cases with those expected at cohort-wide rates.

Unlike direct standardisation, it needs no stratum-specific rates for the unit, so it also works for small units.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from epitally.design import RateDesign, RateScale, Strata
from epitally.functions.columns import parse_expressions, quote_identifier
from epitally.joins import join_lookup
from epitally.operators.counting import count_cases
from epitally.operators.rates import with_rates
from epitally.sources.tables import materialise


def observed_to_expected(
    cohort: DataFrame, design: RateDesign, unit_col: str, adjust_for: Sequence[str]
) -> DataFrame:
    """Compute each unit's ``observed`` and ``expected`` cases and their ``ratio``, with Poisson confidence limits."""
    series_keys = ["metric", "condition_name", "period_date"]
    stratum_counts = materialise(
        count_cases(cohort, design, Strata.of_columns(unit_col, *adjust_for))
    )
    cohort_rates = materialise(
        stratum_counts.groupBy(*series_keys, *map(quote_identifier, adjust_for)).agg(
            *parse_expressions(
                "try_divide(sum(numerator), sum(exposure)) AS _cohort_rate"
            )
        )
    )
    unit_totals = (
        join_lookup(stratum_counts, cohort_rates, [*series_keys, *adjust_for], "inner")
        .groupBy(*series_keys, quote_identifier(unit_col))
        .agg(
            *parse_expressions(
                "sum(numerator) AS numerator",
                "coalesce(sum(exposure * _cohort_rate), 0) AS denominator",
            )
        )
    )
    ratios = with_rates(unit_totals, RateScale(per=1, alpha=design.scale.alpha))
    return ratios.toDF(
        *series_keys,
        unit_col,
        "observed",
        "expected",
        "ratio",
        "ratio_lower",
        "ratio_upper"
    )
