"""Comorbidity rates for pairs of conditions."""

from pyspark.sql import DataFrame

from epitally.design import Calendar, FollowUp, RateDesign, RateScale
from epitally.operators.counting import count_pairs
from epitally.operators.rates import MEASURE_COLUMNS, with_denominator, with_rates


def pair_incidence(
    cohort: DataFrame,
    calendar: Calendar,
    follow_up: FollowUp = FollowUp(),
    scale: RateScale = RateScale(),
) -> DataFrame:
    """Compute the incidence of the later of two conditions, for each unordered pair of distinct conditions."""
    counts = count_pairs(cohort, RateDesign(incidence=calendar, follow_up=follow_up))
    rates = with_rates(
        with_denominator(counts.filter("first_condition <> second_condition")), scale
    )
    return rates.select(
        "first_condition", "second_condition", "period_date", *MEASURE_COLUMNS
    )


def conditional_prevalence(
    cohort: DataFrame,
    calendar: Calendar,
    follow_up: FollowUp = FollowUp(),
    scale: RateScale = RateScale(),
) -> DataFrame:
    """Compute prevalence of ``condition_name`` among patients with ``given_condition``, and its ``ratio_to_overall``.

    Pairing a condition with itself gives its total case count. The window partitions that propagate these counts hold
    one row per condition.
    """
    total_cases_expr = "max(IF(given_condition = condition_name, numerator, NULL))"
    return (
        count_pairs(cohort, RateDesign(prevalence=calendar, follow_up=follow_up))
        .selectExpr(
            "*",
            """stack(2, first_condition, second_condition, second_condition, first_condition)
               AS (given_condition, condition_name)""",
        )
        .selectExpr(
            "*",
            f"{total_cases_expr} OVER (PARTITION BY period_date, given_condition) AS denominator",
            f"{total_cases_expr} OVER (PARTITION BY period_date, condition_name) AS _overall_cases",
        )
        .filter("given_condition <> condition_name")
        .selectExpr(
            "given_condition",
            "condition_name",
            "period_date",
            "numerator",
            "denominator",
            f"try_divide({float(scale.per)!r}D * numerator, denominator) AS rate",
            "try_divide(try_divide(numerator, denominator), try_divide(_overall_cases, exposure)) AS ratio_to_overall",
        )
    )
