"""Crude incidence and prevalence with their confidence limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.design import PREVALENCE, WHOLE_COHORT, RateDesign, RateScale, Strata
from epitally.functions.columns import quote_identifier
from epitally.functions.statistics import poisson_lower, poisson_upper
from epitally.operators.counting import count_cases

RATE_KEY = ("metric", "condition_name", "group_name", "subgroup", "period_date")
CI_COLUMNS = ("lower_ci", "upper_ci")
MEASURE_COLUMNS = ("numerator", "denominator", "rate", *CI_COLUMNS)

# Person-time added for each row that is not at risk, so that a non-empty stratum never has a zero denominator.
PERSON_TIME_EPSILON = 1e-8


def with_denominator(counts: DataFrame) -> DataFrame:
    """Add ``denominator`` to the result of ``count_cases``: person-periods at risk, or persons under follow-up."""
    return counts.withColumn(
        "denominator",
        F.expr(f"exposure / period_days + {PERSON_TIME_EPSILON!r}D * n_other"),
    )


def with_rates(counts: DataFrame, scale: RateScale = RateScale()) -> DataFrame:
    """Add ``rate`` and its Poisson confidence limits to the counts. All three are null if the denominator is 0."""
    multiplier = F.lit(float(scale.per))
    denominator = F.expr("nullif(denominator, 0)")
    numerators = {
        "rate": F.expr("numerator"),
        "lower_ci": poisson_lower("numerator", scale.alpha),
        "upper_ci": poisson_upper("numerator", scale.alpha),
    }
    return counts.withColumns(
        {name: multiplier * value / denominator for name, value in numerators.items()}
    )


def build_rate_table(
    counts: DataFrame, strata: Strata = WHOLE_COHORT, scale: RateScale = RateScale()
) -> DataFrame:
    """Build a table of crude rates from the result of ``count_cases``."""
    rates = with_rates(with_denominator(counts), scale)
    return rates.selectExpr(
        "metric",
        "condition_name",
        *map(quote_identifier, strata.keys),
        "period_date",
        *MEASURE_COLUMNS,
    )


def crude_rates(
    cohort: DataFrame, design: RateDesign, strata: Strata = WHOLE_COHORT
) -> DataFrame:
    """Compute the design's metrics for every condition, stratum and period in a single scan of the cohort."""
    return build_rate_table(count_cases(cohort, design, strata), strata, design.scale)


def select_metric(rates: DataFrame, metric: str) -> DataFrame:
    """Filter to one metric and drop the ``metric`` column. For prevalence, cast the denominator to bigint."""
    metric_rates = rates.filter(F.expr("metric") == metric).drop("metric")
    return (
        metric_rates.withColumn("denominator", F.expr("bigint(denominator)"))
        if metric == PREVALENCE
        else metric_rates
    )
