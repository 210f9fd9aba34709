"""Cumulative risk by time since entry, accounting for right censoring (Kaplan and Meier, 1958)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.design import WHOLE_COHORT, FollowUp, Strata
from epitally.functions.columns import (
    parse_expressions,
    get_name_by_index,
    quote_identifier,
    require_columns,
)
from epitally.functions.parsing import as_date
from epitally.operators.conditions import condition_columns, unpivot_dates
from epitally.operators.counting import stratum_keys

# Each row's changes to a curve's risk set: one delta on the day of the record and one at the end of follow-up.
_RISK_SET_DELTAS_SQL = """inline(array(
    struct(IF(_recorded > _entry, datediff(_recorded, _entry), NULL) AS _day, 1 AS _ends, 1 AS _cases),
    struct(datediff(_exit, _entry) AS _day, IF(_condition = 0, 1, -1) AS _ends, 0 AS _cases)))"""


def risk_curves(
    cohort: DataFrame,
    strata: Strata = WHOLE_COHORT,
    conditions: Sequence[str] | None = None,
    follow_up: FollowUp = FollowUp(),
) -> DataFrame:
    """Return ``n_at_risk``, ``n_cases``, ``risk`` and ``se_risk`` for each condition, stratum and day with a case.

    A patient is included in a curve if they have at least one day of follow-up and no record on or before the index
    date. A record during follow-up counts as a case on that day; otherwise the patient is censored when follow-up ends.
    The standard error uses Greenwood's formula, and is null once everyone at risk has become a case.

    To avoid a cross join of patients and conditions, every patient is censored from all curves at the end of follow-up,
    and each record cancels that censoring for its own curve. These deltas are aggregated by day before the shuffle, so
    a curve has at most one row per day, however skewed the strata are.
    """
    conditions = list(condition_columns(cohort) if conditions is None else conditions)
    require_columns(
        cohort, [*follow_up.columns, *strata.columns, *conditions], "the cohort"
    )
    entry_date, exit_date = (
        as_date(cohort, name, follow_up.date_format) for name in follow_up.columns
    )
    eligible = cohort.withColumns({"_entry": entry_date, "_exit": exit_date}).filter(
        "_entry < _exit"
    )
    keys = list(map(quote_identifier, strata.keys))
    agg_exprs = parse_expressions("sum(_ends) AS _ends", "sum(_cases) AS _cases")
    all_conditions_sql = f"slice(sequence(0, {len(conditions)}), 2, {len(conditions)})"
    daily_counts = (
        unpivot_dates(
            eligible,
            [*strata.columns, "_entry", "_exit"],
            conditions,
            follow_up.date_format,
        )
        .filter("_condition = 0 OR _recorded <= _exit")
        .selectExpr("*", _RISK_SET_DELTAS_SQL)
        .filter("_day IS NOT NULL")
        .select(*stratum_keys(strata), "_condition", "_day", "_ends", "_cases")
        .groupBy(*keys, "_condition", "_day")
        .agg(*agg_exprs)
        .withColumn(
            "_condition",
            F.expr(
                f"explode(IF(_condition > 0, array(_condition), {all_conditions_sql}))"
            ),
        )
        .groupBy(*keys, "_condition", "_day")
        .agg(*agg_exprs)
    )
    window_spec = f"PARTITION BY {', '.join([*keys, '_condition'])} ORDER BY _day"
    log_survival = f"sum(log1p(-_cases / n_at_risk)) OVER ({window_spec})"
    greenwood_sum = (
        f"sum(_cases / n_at_risk / nullif(n_at_risk - _cases, 0)) OVER ({window_spec})"
    )
    return (
        daily_counts.withColumn(
            "n_at_risk", F.expr(f"sum(_ends) OVER ({window_spec} DESC)")
        )
        .filter("_cases > 0")
        .withColumn("condition_name", get_name_by_index(conditions, "_condition - 1"))
        .selectExpr(
            "condition_name",
            *keys,
            "_day AS days_from_index",
            "n_at_risk",
            "_cases AS n_cases",
            f"IF(_cases < n_at_risk, -expm1({log_survival}), 1D) AS risk",
            f"IF(_cases < n_at_risk, exp({log_survival}) * sqrt({greenwood_sum}), NULL) AS se_risk",
        )
    )
