"""DuckDB SQL equivalents of the jobs in ``cleaning``."""

from epitally.plans.standard_sql import (
    CONDITIONS,
    age_group,
    day,
    stratum_label,
    quintile,
    union,
)

COMPOSITE_DATES = f"""
    least({day("bd_depression")}, {day("bd_anxiety")}) AS bd_mood,
    least({day("bd_atrial_fibrillation")}, {day("bd_heart_failure")}, {day("bd_stroke")}) AS bd_cardiovascular,
    least(bd_cardiovascular, {day("bd_type_2_diabetes")}) AS bd_cardiometabolic"""

COMBINED_REGION = """
    CASE WHEN health_region IN ('North Vale', 'West Moor', 'Uplands', 'Mid Wold') THEN 'Inland'
         WHEN health_region IN ('East Fen', 'South Reach') THEN 'Coast' ELSE health_region END AS health_region"""

EARLIEST_CONDITION_DATES = (
    f"SELECT patient_id, {COMPOSITE_DATES}, bd_gout FROM patients"
)

RECODE_LEVELS = f"""
    SELECT patient_id, {COMBINED_REGION},
           CASE WHEN imd_decile IN ('1', '2', '3') THEN 'high' WHEN imd_decile IN ('4', '5', '6', '7') THEN 'middle'
                WHEN imd_decile IN ('8', '9', '10') THEN 'low' ELSE imd_decile END AS imd_band
    FROM patients"""

DERIVE_QUINTILE_AND_AGE_GROUP = f"""
    SELECT patient_id, {quintile("imd_decile")} AS imd_quintile, {age_group("age")} AS age_binary FROM patients"""

_DATE_COLUMNS = ["index_date", "end_date", *CONDITIONS]

VALIDATE_COHORT_DATES = f"""
    SELECT patient_id, column_name,
           CASE WHEN coalesce(raw_value, '') = '' THEN IF(column_name IN ('index_date', 'end_date'), 'missing', NULL)
                WHEN {day("raw_value")} IS NULL THEN 'unreadable'
                WHEN column_name = 'end_date' AND {day("end_date")} < {day("index_date")} THEN 'before_index'
                WHEN starts_with(column_name, 'bd_') AND {day("raw_value")} > {day("end_date")} THEN 'after_end'
           END AS problem, raw_value
    FROM (SELECT *, unnest({_DATE_COLUMNS}) AS column_name, unnest([{", ".join(_DATE_COLUMNS)}]) AS raw_value
          FROM (SELECT DISTINCT * FROM patients))
    WHERE problem IS NOT NULL"""

EXTRACT_MISSINGNESS = union(
    [
        f"""SELECT *, 100e0 * (n_null + n_empty + n_token) / n_rows AS percent_missing FROM (
                SELECT '{source}' AS source_name, {stratum_label("practice_id")} AS practice_id, '{name}' AS column_name,
                       count(*) AS n_rows, count(*) - count({name}) AS n_null, count(*) FILTER ({name} = '') AS n_empty,
                       count(*) FILTER ({name} IN ('MISSING', 'null', 'none')) AS n_token
                FROM {source}_extract GROUP BY 2)"""
        for source in ("gold", "aurum")
        for name in ("index_date", "end_date", "age", "ethnicity", "health_region")
    ]
)
