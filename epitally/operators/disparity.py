"""Disparity measures comparing each subgroup's standardised rate with the overall rate."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import require_columns
from epitally.functions.labels import OVERALL
from epitally.functions.statistics import (
    geometric_mean,
    log_ratio_standard_error,
    ratio_inference,
)
from epitally.sources.tables import materialise

SCORE_COLUMNS = ("z_score", "ratio_lower", "ratio_upper")
GROUP_AND_DATE = ("metric", "group_name", "period_date")

EXPECTED_BASELINE = "expected"
OVERALL_BASELINE = "overall"


@dataclass(frozen=True)
class Comparison:
    """Configuration for subgroup scoring. All groups are scored by default.

    ``baseline`` selects the rate that scales the overall variance in the standard error: 'overall' for the overall
    rate itself, or 'expected' for the subgroup's expected rate divided by its ratio.
    """

    groups: Sequence[str] | None = None
    baseline: str = EXPECTED_BASELINE
    alpha: float = 0.05

    def __post_init__(self) -> None:
        if self.baseline not in (EXPECTED_BASELINE, OVERALL_BASELINE):
            raise ValueError(
                f"baseline must be {EXPECTED_BASELINE!r} or {OVERALL_BASELINE!r}"
            )


def ratios_to_overall(
    rates: DataFrame, groups: Sequence[str] | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the non-'Overall' rows with ``overall_rate``, ``overall_var`` and their ``ratio`` to the overall rate.

    ``rates`` is read twice, so materialise it first if it is expensive. ``scope`` lists additional join keys.
    """
    require_columns(rates, ["rate", "dsr_var"], "the table of standardised rates")
    join_keys = [*scope, "metric", "condition_name", "period_date"]
    overall = rates.filter(
        f"group_name = '{OVERALL}' AND subgroup IN ('{OVERALL}', '')"
    )
    subgroups = rates.filter(f"group_name <> '{OVERALL}'")
    if groups is not None:
        subgroups = subgroups.filter(F.expr("group_name").isin(*groups))
    return subgroups.join(
        overall.selectExpr(
            *join_keys, "rate AS overall_rate", "dsr_var AS overall_var"
        ),
        join_keys,
        "left",
    ).selectExpr("*", "rate / nullif(overall_rate, 0) AS ratio")


def mean_ratios(
    ratios: DataFrame, group_by: Sequence[str] = GROUP_AND_DATE
) -> DataFrame:
    """Compute the geometric mean (``mean_ratio``) and count (``n_ratios``) of the positive ratios in each group."""
    mean = geometric_mean("ratio").alias("mean_ratio")
    return ratios.groupBy(*group_by).agg(
        mean, F.expr("count_if(ratio > 0) AS n_ratios")
    )


def pivot_by_date(means: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
    """Pivot mean ratios to one column per date. Passing ``dates`` avoids an extra scan to find the pivot values."""
    pivot_values = None if dates is None else sorted({day.isoformat() for day in dates})
    grouped = means.withColumn("period_date", F.expr("string(period_date)")).groupBy(
        "metric", "group_name"
    )
    return grouped.pivot("period_date", pivot_values).agg(F.expr("first(mean_ratio)"))


def with_scores(
    ratios: DataFrame, baseline_col: str = "overall_rate", alpha: float = 0.05
) -> DataFrame:
    """Add ``se_log_ratio``, ``z_score`` and confidence limits. ``baseline_col`` scales the overall variance."""
    with_se = ratios.withColumn(
        "se_log_ratio",
        log_ratio_standard_error("rate", "dsr_var", baseline_col, "overall_var"),
    )
    return with_se.withColumns(ratio_inference("ratio", "se_log_ratio", alpha))


def score_subgroups(
    rates: DataFrame, comparison: Comparison = Comparison(), scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each subgroup's ratio, scores and ``expected_rate``. Undefined values are null.

    The expected rate is the overall rate times the group's geometric mean ratio on that date, across conditions.
    The means are materialised first so that Spark chooses the join strategy from their actual size.
    """
    join_keys = [*scope, *GROUP_AND_DATE]
    ratios = ratios_to_overall(rates, comparison.groups, scope)
    baseline_sql = (
        "expected_rate / nullif(ratio, 0)"
        if comparison.baseline == EXPECTED_BASELINE
        else "overall_rate"
    )
    with_expected = (
        ratios.join(materialise(mean_ratios(ratios, join_keys)), join_keys)
        .selectExpr("*", "overall_rate * mean_ratio AS expected_rate")
        .selectExpr("*", f"{baseline_sql} AS _baseline")
    )
    return with_scores(with_expected, "_baseline", comparison.alpha).drop("_baseline")


def contrast_subgroups(
    rates: DataFrame,
    first: str,
    second: str,
    group_by: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """Compare two subgroups' rates, adding their ratio and its confidence limits where both rates are positive."""
    agg_exprs = (
        F.max(F.when(F.expr("subgroup") == subgroup, F.expr(source_col))).alias(
            f"{prefix}_{suffix}"
        )
        for prefix, subgroup in (("first", first), ("second", second))
        for source_col, suffix in (("rate", "rate"), ("dsr_var", "var"))
    )
    return (
        rates.groupBy(*group_by)
        .agg(*agg_exprs)
        .withColumn(
            "ratio",
            F.expr(
                "CASE WHEN first_rate > 0 AND second_rate > 0 THEN first_rate / second_rate END"
            ),
        )
        .withColumn(
            "se_log_ratio",
            log_ratio_standard_error(
                "first_rate", "first_var", "second_rate", "second_var"
            ),
        )
        .withColumns(ratio_inference("ratio", "se_log_ratio", alpha))
    )
