"""DuckDB SQL that reproduces the final results of the jobs in ``streams`` from the static tables."""

from epitally.plans import standard_sql as sql
from epitally.plans.linkage_sql import PRACTICE_SCORES, REMAINING_GOLD_ROWS
from epitally.plans.updates_sql import UPSERT_COHORT

_KEYS = "condition_name, group_name, subgroup"

STREAM_INCIDENCE = sql.with_limits(
    sql.incidence(
        sql.follow_up_spells(sql.explode_groups(["sex", "age_category, sex"])), _KEYS
    )
)

STREAM_PREVALENCE = sql.with_limits(
    sql.prevalence(
        sql.follow_up_spells(
            sql.explode_groups(
                ["ethnicity", "health_region", "ethnicity, health_region"]
            )
        ),
        _KEYS,
    )
)

_PUBLISHED = sql.published_standardised_rates(
    sql.follow_up_spells(sql.explode_breakdowns({"region": "health_region"}))
)

STREAM_PUBLISHED_RATES = f"SELECT * EXCLUDE (dsr_var) FROM ({_PUBLISHED})"

STREAM_CORRECTED_PREVALENCE = sql.with_rate(
    sql.prevalence(sql.follow_up_spells(UPSERT_COHORT), "condition_name")
)

STREAM_PROCESS_EXTRACT = f"""
    SELECT patient_id, nullif(practice_id, '') AS practice_id, {sql.day("index_date")} AS index_date,
           {sql.day("end_date")} AS end_date, {sql.day("bd_medi__cprd_asthma__1")} AS bd_asthma,
           imd_pracid, {sql.quintile("imd_pracid")} AS imd_quintile, {sql.age_group("age")} AS age_binary
    FROM ({REMAINING_GOLD_ROWS}) LEFT JOIN ({PRACTICE_SCORES}) USING (practice_id)"""

STREAM_DEDUPLICATED_COHORT = "SELECT DISTINCT * FROM patients"
