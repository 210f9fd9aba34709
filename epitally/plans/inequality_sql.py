"""DuckDB SQL equivalents of the jobs in ``inequality``."""

from epitally.plans import standard_sql as sql

_STRATUM = "condition_name, group_name, subgroup, age_category, sex"
_BREAKDOWN_SPELLS = sql.follow_up_spells(sql.explode_breakdowns(sql.BREAKDOWNS))

STANDARD_WEIGHTS = sql.WEIGHTS
STANDARDISED_RATES = (
    f"SELECT * EXCLUDE (cases) FROM ({sql.standardised(_BREAKDOWN_SPELLS)})"
)
DISPARITY_SCORES = sql.disparity_scores(STANDARDISED_RATES)
MEAN_RATIOS_BY_DATE = sql.mean_ratios(
    sql.rate_ratios(STANDARDISED_RATES), "metric, group_name, period_date"
)

_PRACTICE_STRATA = sql.prevalence(
    sql.follow_up_spells(sql.explode_breakdowns({"practice": "practice_id"})),
    _STRATUM,
    "SELECT DATE '2003-07-01' AS period_date",
)

PRACTICE_DISPARITY = f"""
    SELECT condition_name, subgroup AS practice_id, rate, dsr_var, ratio,
           CASE WHEN rate > 0 AND overall > 0
                THEN ln(ratio) / sqrt(dsr_var / pow(rate, 2) + overall_var / pow(overall, 2)) END AS z_score
    FROM ({sql.rate_ratios(sql.standardise_strata(f"SELECT 'prevalence' AS metric, * FROM ({_PRACTICE_STRATA})"))})"""

PRACTICE_EXPECTED_CASES = f"""
    WITH people AS (
        SELECT *, coalesce(DATE '2003-07-01' BETWEEN entered AND ended, false) AS followed,
               coalesce(followed AND recorded <= DATE '2003-07-01', false)::INT AS is_case FROM ({sql.follow_up_spells()})),
    chances AS (
        SELECT *, avg(is_case) OVER (PARTITION BY condition_name, age_category, sex, followed) AS chance FROM people)
    SELECT *, observed / nullif(expected, 0) AS ratio,
           {sql.lower_limit("observed")} / nullif(expected, 0) AS ratio_lower,
           {sql.upper_limit("observed")} / nullif(expected, 0) AS ratio_upper
    FROM (SELECT condition_name, {sql.stratum_label("practice_id")} AS practice_id,
                 sum(is_case)::BIGINT AS observed, sum(chance) AS expected FROM chances GROUP BY 1, 2)"""

_WITH_QUINTILE = f"SELECT *, {sql.quintile('imd_decile')} AS fifth FROM patients"
_QUINTILE_STRATA = sql.incidence(
    sql.follow_up_spells(sql.explode_breakdowns({"fifth": "fifth"}, _WITH_QUINTILE)),
    _STRATUM,
    sql.TREND_YEARS,
)

DEPRIVATION_GAP_TREND = f"""
    WITH rates AS MATERIALIZED ({sql.standardise_strata(f"SELECT 'incidence' AS metric, * FROM ({_QUINTILE_STRATA})")})
    SELECT * EXCLUDE (se), ratio * exp(-{sql.Z} * se) AS ratio_lower, ratio * exp({sql.Z} * se) AS ratio_upper FROM (
        SELECT condition_name, period_date, a.rate AS rate_most, b.rate AS rate_least,
               IF(a.rate > 0 AND b.rate > 0, a.rate / b.rate, NULL) AS ratio,
               IF(a.rate > 0 AND b.rate > 0, sqrt(a.dsr_var / pow(a.rate, 2) + b.dsr_var / pow(b.rate, 2)), NULL) AS se
        FROM (SELECT period_date, unnest({list(sql.CONDITIONS)}) AS condition_name FROM ({sql.TREND_YEARS}))
        LEFT JOIN (FROM rates WHERE subgroup = 'Q1 (most deprived)') a USING (condition_name, period_date)
        LEFT JOIN (FROM rates WHERE subgroup = 'Q5 (least deprived)') b USING (condition_name, period_date))"""

_BY_QUINTILE = f"SELECT *, coalesce({sql.quintile('imd_decile')}, 'null') AS imd_quintile FROM patients"

CUMULATIVE_RISK_CURVES = f"""
    WITH days AS (
        SELECT condition_name, imd_quintile, (least(recorded, ended) - entered)::INT AS days_from_index,
               count(*) AS n_ending, count(*) FILTER (recorded <= ended) AS n_cases
        FROM ({sql.follow_up_spells(_BY_QUINTILE)}) WHERE entered < ended AND (recorded IS NULL OR recorded > entered) GROUP BY ALL),
    at_risk AS (
        SELECT *, (sum(n_ending) OVER (PARTITION BY condition_name, imd_quintile ORDER BY days_from_index DESC))::BIGINT
                      AS n_at_risk FROM days)
    SELECT condition_name, imd_quintile, days_from_index, n_at_risk, n_cases,
           1 - product(1 - n_cases / n_at_risk) OVER so_far AS risk,
           IF(n_cases < n_at_risk,
              (1 - risk) * sqrt(sum(n_cases / (n_at_risk * (n_at_risk - n_cases))) OVER so_far), NULL) AS se_risk
    FROM at_risk WHERE n_cases > 0
    WINDOW so_far AS (PARTITION BY condition_name, imd_quintile ORDER BY days_from_index)"""
