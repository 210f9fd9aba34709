"""DuckDB SQL equivalents of the jobs in ``received``."""

from epitally.plans import standard_sql as sql

_KEY = f"study_id, {sql.KEY}"
_COUNTS = "SELECT DISTINCT * FROM study_counts"
_LABEL_PARTS = f"""SELECT *, string_split(replace(subgroup, ' ', ''), ',') AS pieces,
                     starts_with(group_name, 'AGE_CATEGORY, SEX, ') AS crossed FROM ({_COUNTS})"""
_REMAINING_LABEL = "coalesce(array_to_string(pieces[3:], ', '), '')"
_WITHOUT_AGE_AND_SEX = f"""REPLACE (IF(crossed, group_name[20:], 'Overall') AS group_name,
                                    IF(crossed, {_REMAINING_LABEL}, 'Overall') AS subgroup)"""

POISSON_LIMITS = sql.with_limits(_COUNTS)

SPLIT_STRATUM_LABELS = f"""
    SELECT {_KEY}, array_to_string(pieces[:2], ', ') AS std_group, {_REMAINING_LABEL} AS rest_label,
           IF(denominator = 0, 0, 1e5 * numerator / denominator) AS rate
    FROM (SELECT *, string_split(replace(CASE WHEN group_name = 'Overall' THEN ''
                                              WHEN subgroup IN ('', 'null') THEN 'NotSpecified'
                                              ELSE subgroup END, ' ', ''), ',') AS pieces FROM ({_COUNTS}))
    WHERE NOT list_contains(pieces[:2], 'I')"""

_STRATA = f"""
    SELECT * {_WITHOUT_AGE_AND_SEX}, pieces[1] AS age_category, pieces[2] AS sex FROM ({_LABEL_PARTS})
    WHERE (crossed OR group_name = 'AGE_CATEGORY, SEX') AND NOT list_contains(pieces[:2], 'I')"""

STANDARDISE_STORED_COUNTS = (
    f"SELECT * EXCLUDE (cases) FROM ({sql.standardise_strata(_STRATA, _KEY)})"
)

PUBLISH_STORED_COUNTS = f"""
    SELECT {_KEY}, regexp_replace(condition_name, '_|:|BD_MEDI', '', 'g') AS condition_label,
           numerator, denominator, rate, lower_ci, upper_ci
    FROM ({sql.suppress_small_counts(POISSON_LIMITS)})"""

MARGINAL_NUMERATORS = f"""
    SELECT {_KEY}, sum(numerator)::BIGINT AS numerator
    FROM (SELECT * {_WITHOUT_AGE_AND_SEX} FROM ({_LABEL_PARTS})
          WHERE group_name = 'Overall' OR (crossed AND len(pieces) >= 3 AND NOT list_contains(pieces[:2], 'I')))
    GROUP BY ALL"""

PUBLISH_STANDARDISED_COUNTS = f"""
    SELECT {_KEY}, regexp_replace(condition_name, '_|:|BD_MEDI', '', 'g') AS condition_label,
           IF(cases > 10, rate, NULL) AS rate, IF(cases > 10, dsr_var, NULL) AS dsr_var,
           IF(cases > 10, lower_ci, NULL) AS lower_ci, IF(cases > 10, upper_ci, NULL) AS upper_ci
    FROM ({sql.standardise_strata(_STRATA, _KEY)})"""

MARGINAL_CONSISTENCY_CHECK = f"""
    SELECT *, CASE WHEN summed_numerator IS NULL OR direct_numerator IS NULL THEN 'unmatched'
                   WHEN summed_numerator = direct_numerator THEN 'equal' ELSE 'differs' END AS verdict
    FROM (SELECT {_KEY}, sum(numerator)::BIGINT AS summed_numerator
          FROM (SELECT * {_WITHOUT_AGE_AND_SEX} FROM ({_LABEL_PARTS}) WHERE crossed) GROUP BY ALL)
    FULL JOIN (SELECT {_KEY}, sum(numerator)::BIGINT AS direct_numerator
               FROM (SELECT * REPLACE (array_to_string(pieces, ', ') AS subgroup) FROM ({_LABEL_PARTS})
                     WHERE group_name NOT IN ('Overall', 'SEX') AND NOT starts_with(group_name, 'AGE_CATEGORY'))
               GROUP BY ALL) USING ({_KEY})"""

_RATIOS = sql.rate_ratios(STANDARDISE_STORED_COUNTS, "study_id, metric")

MEAN_RATIOS_OVERALL = sql.mean_ratios(_RATIOS, "study_id, metric, group_name")

DISPARITY_SELECTED_GROUPS = f"""
    SELECT {_KEY}, rate, ratio, se AS se_log_ratio, ln(IF(se > 0, ratio, NULL)) / se AS z_score,
           IF(se > 0, ratio * exp(-{sql.Z} * se), NULL) AS ratio_lower,
           IF(se > 0, ratio * exp({sql.Z} * se), NULL) AS ratio_upper
    FROM (SELECT *, CASE WHEN rate > 0 AND overall > 0
                         THEN sqrt(dsr_var / pow(rate, 2) + overall_var / pow(overall, 2)) END AS se
          FROM ({_RATIOS}) WHERE group_name IN ('IMD_QUINTILE', 'ETHNICITY', 'REGION'))"""

POOL_STUDY_COUNTS = sql.with_limits(f"""
    SELECT {sql.KEY}, count(DISTINCT study_id) AS n_studies, sum(numerator)::BIGINT AS numerator,
           sum(denominator) AS denominator FROM ({_COUNTS}) GROUP BY ALL""")
