"""DuckDB SQL that reproduces the results of the jobs in ``studies``."""

from epitally.plans import standard_sql as sql
from epitally.plans.conditions_sql import LOAD_CONDITION_MAP, SELECT_MAPPED_CONDITIONS
from epitally.plans.linkage_sql import PRACTICE_SCORES
from epitally.plans.processing_sql import (
    CSV_CONDITIONS,
    LINKED_CONDITIONS,
    PROCESS_CSV_EXTRACT,
    PROCESS_ENRICHED_COHORT,
    PROCESS_LINKED_SOURCES,
)
from epitally.plans.updates_sql import UPSERT_COHORT

_YOUNG_COHORT = f"""SELECT *, {sql.quintile("imd_decile")} AS imd_quintile, {sql.age_group("age")} AS age_binary
                    FROM ({PROCESS_CSV_EXTRACT})"""
_YOUNG_GROUPS = (
    "age_category",
    "sex",
    "imd_quintile",
    "ethnicity",
    "age_binary",
    "age_binary, sex",
    "age_binary, imd_quintile",
    "age_binary, ethnicity",
    "age_category, sex",
    "age_category, sex, imd_quintile",
    "age_category, sex, ethnicity",
)
_YOUNG_SPELLS = f"""
    SELECT * REPLACE (short_name AS condition_name)
    FROM ({sql.follow_up_spells(sql.explode_groups(_YOUNG_GROUPS, _YOUNG_COHORT), CSV_CONDITIONS, sql.parse_day_first_date)})
    JOIN ({LOAD_CONDITION_MAP})
      ON upper(replace(condition_name[4:], '_', ''))
         = IF(gold_key IN {tuple(CSV_CONDITIONS.values())}, gold_key, aurum_key)
    WHERE short_name IN ('Dyslexia', 'Hay fever')"""

STUDY_YOUNG_PEOPLE = sql.suppress_small_counts(sql.crude_rates(_YOUNG_SPELLS))

_ROSACEA_COHORT = f"""
    SELECT *, {sql.quintile("imd_pracid")} AS imd_quintile, event_text AS Rosacea FROM aurum_extract
    LEFT JOIN ({PRACTICE_SCORES}) USING (practice_id)
    LEFT JOIN (SELECT patient_id, event_text FROM ({SELECT_MAPPED_CONDITIONS}) WHERE condition_name = 'Rosacea')
        USING (patient_id)"""
_ROSACEA_ROWS = sql.explode_breakdowns(
    {"imd_quintile": "imd_quintile", "region": "health_region"}, _ROSACEA_COHORT
)

STUDY_DEPRIVATION_BY_REGION = sql.disparity_scores(
    sql.standardised(sql.follow_up_spells(_ROSACEA_ROWS, ["Rosacea"]))
)

STUDY_LINKED_SOURCES = sql.published_standardised_rates(
    sql.follow_up_spells(
        sql.explode_breakdowns(sql.BREAKDOWNS, PROCESS_LINKED_SOURCES),
        LINKED_CONDITIONS,
    )
)

_WIDE_COLUMNS = (
    "index_date",
    "end_date",
    "sex",
    "age_category",
    "ethnicity",
    "health_region",
    "imd_decile",
)
_WIDE_SPELLS = f"""
    {sql.cells_cte("wide_extract_lines")}
    SELECT *, {sql.quintile("imd_decile")} AS imd_quintile,
           {sql.day("index_date")} AS entered, {sql.day("end_date")} AS ended, {sql.day("event_text")} AS recorded
    FROM ({sql.accepted_lines(_WIDE_COLUMNS)}) CROSS JOIN named
    LEFT JOIN (SELECT file_name, line_no, condition_key, arg_min(content, place) AS event_text
               FROM cells JOIN kept USING (file_name, width, place) WHERE content IS NOT NULL GROUP BY ALL)
    USING (file_name, line_no, condition_key)"""
_WIDE_BREAKDOWNS = {
    "ethnicity": "ethnicity",
    "region": "health_region",
    "imd_quintile": "imd_quintile",
}

STUDY_WIDE_EXTRACT = sql.disparity_scores(
    sql.standardised(sql.explode_breakdowns(_WIDE_BREAKDOWNS, _WIDE_SPELLS))
)


def _build_release_query(cohort: str) -> str:
    published_rates = sql.published_standardised_rates(
        sql.follow_up_spells(sql.explode_breakdowns(sql.BREAKDOWNS, cohort))
    )
    return f"SELECT *, IF(rate IS NULL, 'hidden', 'shown') AS status FROM ({published_rates})"


STUDY_REVISED_RELEASE = f"""
    SELECT {sql.KEY}, coalesce(earlier.status, 'absent') AS status_before,
           coalesce(later.status, 'absent') AS status_after, earlier.rate AS rate_before,
           later.rate, later.lower_ci, later.upper_ci
    FROM ({_build_release_query("SELECT DISTINCT * FROM patients")}) earlier
    FULL JOIN ({_build_release_query(UPSERT_COHORT)}) later USING ({sql.KEY})"""

_SHARED_COHORT = f"""
    SELECT enriched.*, index_date, end_date, sex, age_category, bd_asthma, bd_type_2_diabetes
    FROM ({PROCESS_ENRICHED_COHORT}) enriched JOIN ({PROCESS_LINKED_SOURCES}) USING (source_name, patient_id)"""


def _build_shared_study_query(
    name: str,
    conditions: list[str],
    breakdowns: dict[str, str],
    years: str,
    threshold: int,
) -> str:
    spells = sql.follow_up_spells(
        sql.explode_breakdowns(breakdowns, _SHARED_COHORT), conditions
    )
    published_rates = sql.published_standardised_rates(spells, years, threshold)
    return (
        f"SELECT '{name}' AS study_name, * EXCLUDE (dsr_var) FROM ({published_rates})"
    )


_VASCULAR_CONDITIONS = ["bd_any_stroke", "bd_any_heart_failure"]
_LONG_RUN_CONDITIONS = ["bd_any_stroke", "bd_asthma", "bd_type_2_diabetes"]

STUDIES_FROM_SHARED_COHORT = sql.union(
    [
        _build_shared_study_query(
            "vascular",
            _VASCULAR_CONDITIONS,
            {"imd_quintile": "imd_quintile"},
            sql.STUDY_YEARS,
            10,
        ),
        _build_shared_study_query(
            "long_run",
            _LONG_RUN_CONDITIONS,
            {"region": "health_region"},
            sql.TREND_YEARS,
            5,
        ),
    ]
)
