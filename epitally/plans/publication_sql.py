"""DuckDB SQL equivalents of the jobs in ``publication``."""

from epitally.plans import standard_sql as sql
from epitally.plans.crude_sql import CRUDE_RATES_STAGE
from epitally.plans.inequality_sql import STANDARDISED_RATES

PUBLISH_CRUDE_RATES = sql.rename_for_publication(
    sql.suppress_small_counts(CRUDE_RATES_STAGE)
)
PUBLISH_STANDARDISED_RATES = sql.published_standardised_rates(
    sql.follow_up_spells(sql.explode_breakdowns(sql.BREAKDOWNS))
)

SUPPRESSION_SUMMARY = f"""
    WITH crude AS MATERIALIZED ({CRUDE_RATES_STAGE})
    SELECT metric, condition_name, group_name, period_date, count(*) AS n_cells,
           count(*) FILTER (numerator <= 10) AS n_hidden,
           sum(IF(numerator <= 10, numerator, 0))::BIGINT AS hidden_cases,
           n_hidden = 1 AND min(total) > 10 AS recoverable
    FROM crude
    JOIN (SELECT metric, condition_name, period_date, numerator AS total FROM crude WHERE group_name = 'Overall')
        USING (metric, condition_name, period_date)
    WHERE group_name <> 'Overall' GROUP BY 1, 2, 3, 4"""

_CHART_CRUDE_RATES = sql.crude_rates(
    sql.follow_up_spells(
        sql.explode_groups(["age_category", "sex", "ethnicity", "health_region"])
    )
)
_CHART_DATASETS = {
    "crude": _CHART_CRUDE_RATES,
    "published_crude": sql.rename_for_publication(
        sql.suppress_small_counts(_CHART_CRUDE_RATES)
    ),
    "standardised": STANDARDISED_RATES,
    "published_standardised": PUBLISH_STANDARDISED_RATES,
}

REPORT_CHART_SERIES = f"""
    SELECT set_name, {sql.KEY}, rate, IF(low >= 0, 0, low + low / 6.5) AS y_min, high + high / 6.5 AS y_max,
           IF(upper_ci < y_max, upper_ci, y_max) - rate AS error_plus,
           rate - IF(lower_ci > y_min, lower_ci, y_min) AS error_minus
    FROM (SELECT *, min(rate) OVER chart AS low, max(rate) OVER chart AS high
          FROM ({sql.union([f"SELECT '{name}' AS set_name, * FROM ({rates})" for name, rates in _CHART_DATASETS.items()])})
          WHERE rate IS NOT NULL AND group_name <> 'both'
          WINDOW chart AS (PARTITION BY set_name, metric, condition_name, group_name))"""
