"""DuckDB SQL equivalents of the jobs in ``processing``."""

from epitally.plans.conditions_sql import LOAD_CONDITION_MAP
from epitally.plans.linkage_sql import (
    PATIENT_SCORES,
    PRACTICE_SCORES,
    REMAINING_GOLD_ROWS,
    SINGLE_HOSPITAL_RECORDS,
)
from epitally.plans.standard_sql import (
    CONDITIONS,
    accepted_lines,
    age_group,
    day,
    quintile,
    split_lines,
    union,
    cells_cte,
)

CSV_CONDITIONS = {
    "bd_asthma": "ASTHMA",
    "bd_dyslexia": "DYSLEXIA",
    "bd_hay_fever": "HAYFEVER",
    "bd_gout": "GOUT",
}
LINKED_CONDITIONS = (
    "bd_asthma",
    "bd_type_2_diabetes",
    "bd_heart_failure",
    "bd_stroke",
    "bd_dyslexia",
    "bd_rosacea",
    "bd_gout",
)

_SHARED_COLUMNS = (
    "practice_id",
    "index_date",
    "end_date",
    "sex",
    "age",
    "age_category",
    "ethnicity",
)
_FIRST_NON_EMPTY = [
    f"arg_min(content, place) FILTER (condition_key = '{key}') AS {name}"
    for name, key in CSV_CONDITIONS.items()
]


def _blanks_to_null(*columns: str) -> str:
    return ", ".join(f"nullif({name}, '') AS {name}" for name in columns)


REJECTED_LINE_SUMMARY = f"""
    WITH split AS ({split_lines("extract_lines")})
    SELECT file_name,
           CASE WHEN line_text = '' THEN 'empty line' WHEN fields IS NULL THEN 'stray or unclosed quote'
                WHEN width IS NULL THEN 'unreadable header' ELSE 'wrong number of fields' END AS reason,
           count(*) AS n_lines, min(line_no) AS first_line_no
    FROM split JOIN (SELECT file_name, len(fields) AS width FROM split WHERE is_header) USING (file_name)
    WHERE NOT is_header AND (len(fields) = width) IS NOT TRUE GROUP BY ALL"""

PROCESS_CSV_EXTRACT = f"""
    {cells_cte("extract_lines")}
    SELECT * EXCLUDE (file_name, line_no)
    FROM ({accepted_lines(["patient_id", *_SHARED_COLUMNS, "imd_decile"], *_FIRST_NON_EMPTY)})"""

PROCESS_MAPPED_DELIVERY = f"""
    {cells_cte("wide_extract_lines")},
    mapped AS (SELECT file_name, width, place, short_name AS condition_name
               FROM kept JOIN ({LOAD_CONDITION_MAP}) ON condition_key IN (gold_key, aurum_key)),
    chosen AS (FROM mapped UNION ALL
               SELECT file_name, width, place, condition_name FROM kept JOIN named USING (condition_key)
               WHERE file_name NOT IN (SELECT file_name FROM mapped))
    SELECT patient_id, practice_id, index_date, end_date, sex, ethnicity, {age_group("age", 65)} AS age_binary,
           condition_name, event_text
    FROM ({accepted_lines(["patient_id", *_SHARED_COLUMNS])})
    LEFT JOIN (SELECT file_name, line_no, condition_name, arg_min(content, place) AS event_text
               FROM cells JOIN chosen USING (file_name, width, place) WHERE content IS NOT NULL GROUP BY ALL)
    USING (file_name, line_no)"""

PROCESS_PARQUET_EXTRACT = f"""
    SELECT patient_id, {_blanks_to_null(*_SHARED_COLUMNS, "health_region", "imd_decile")}, bmi, {_blanks_to_null(*CONDITIONS)},
           {quintile("imd_decile")} AS imd_quintile, {age_group("age")} AS age_binary
    FROM patients"""

PROCESS_LINKED_SOURCES = f"""
    SELECT source_name, patient_id,
           {_blanks_to_null("practice_id", "practice_patient_id", *_SHARED_COLUMNS[1:], "health_region", "townsend")},
           nullif(coalesce(bd_medi__cprdaurum_asthma__1, bd_medi__cprd_asthma__1), '') AS bd_asthma,
           nullif(coalesce(bd_medi__cprdaurum_type2diabetes__2, bd_medi__cprd_type_2_diabetes__2), '')
               AS bd_type_2_diabetes,
           coalesce(nullif(bd_medi__cprdaurum_heartfailure__3, ''), nullif(bd_medi__heart_failure__8, ''),
                    nullif(bd_medi__cprd_heart_failure__3, '')) AS bd_heart_failure,
           nullif(coalesce(bd_medi__cprdaurum_stroke__4, bd_medi__cprd_stroke__4), '') AS bd_stroke,
           nullif(bd_medi__cprdaurum_dyslexia__5, '') AS bd_dyslexia,
           nullif(bd_medi__rosacea__6, '') AS bd_rosacea,
           nullif(bd_medi__cprd_gout__5, '') AS bd_gout
    FROM (SELECT 'aurum' AS source_name, * FROM aurum_extract
          UNION ALL BY NAME SELECT 'gold' AS source_name, * {REMAINING_GOLD_ROWS})"""

PROCESS_ENRICHED_COHORT = f"""
    SELECT source_name, patient_id, practice_id,
           CASE WHEN health_region IN ('North Vale', 'West Moor') THEN 'Uplands'
                WHEN health_region IN ('East Fen', 'South Reach') THEN 'Coast' ELSE health_region END AS health_region,
           least({day("bd_stroke")}, {day("hes_stroke")}) AS bd_any_stroke,
           least({day("bd_heart_failure")}, {day("hes_heart_failure")}) AS bd_any_heart_failure,
           imd_patid, imd_pracid, {quintile("imd_pracid")} AS imd_quintile, {age_group("age")} AS age_binary
    FROM (SELECT *, IF(count(*) OVER (PARTITION BY patient_id) = 1, patient_id, NULL) AS link_id
          FROM ({PROCESS_LINKED_SOURCES}))
    LEFT JOIN ({SINGLE_HOSPITAL_RECORDS}) ON link_id = patid
    LEFT JOIN ({PATIENT_SCORES}) USING (patient_id) LEFT JOIN ({PRACTICE_SCORES}) USING (practice_id)"""

CONDITION_BATCH_FILES = union(
    [
        f"""SELECT {batch_id} AS batch_id, '{name}' AS column_name, count(*) AS n_rows, count({name}) AS n_filled,
                   count(DISTINCT {name}) AS n_distinct FROM patients"""
        for batch_id, batch in enumerate((CONDITIONS[:10], CONDITIONS[10:]))
        for name in (
            "index_date",
            "end_date",
            *batch,
            "sex",
            "age_category",
            "ethnicity",
        )
    ]
)

EXPORT_COHORT_CSV = "SELECT * FROM patients"
