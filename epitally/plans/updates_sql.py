"""DuckDB SQL that reproduces the results of the jobs in ``updates`` by full recomputation."""

from epitally.plans import standard_sql as sql
from epitally.plans.linkage_sql import PATIENT_SCORES
from epitally.plans.processing_sql import PROCESS_LINKED_SOURCES

MERGE_PARTIAL_SUMS = sql.with_rate(
    f"SELECT * EXCLUDE (next_date) FROM ({sql.incidence_sums(sql.follow_up_spells(), 'condition_name, age_category')})"
)

UPSERT_COHORT = """
    SELECT DISTINCT *, NULL::BIGINT AS update_id FROM patients
    WHERE patient_id NOT IN (SELECT patient_id FROM patient_updates)
    UNION ALL BY NAME
    SELECT * EXCLUDE (recorded_at, received_at, withdrawn)
    FROM (FROM patient_updates
          QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, update_id DESC) = 1)
    WHERE NOT withdrawn"""


def _incidence_by_region(cohort: str) -> str:
    return sql.incidence(
        sql.follow_up_spells(sql.with_stratum_label("health_region", cohort)),
        "condition_name, health_region",
    )


REFRESH_INCIDENCE = sql.with_rate(
    f"""
    SELECT condition_name, health_region, period_date,
           coalesce(earlier.numerator, 0) AS numerator_before, coalesce(earlier.denominator, 0) AS denominator_before,
           coalesce(later.numerator, 0) AS numerator, coalesce(later.denominator, 0) AS denominator
    FROM ({_incidence_by_region("SELECT DISTINCT * FROM patients")}) earlier
    FULL JOIN ({_incidence_by_region(UPSERT_COHORT)}) later USING (condition_name, health_region, period_date)"""
)

# For each date on which a patient's data was received, the current version is the latest recorded one received so far.
COHORT_HISTORY = """
    WITH known AS (
        SELECT DISTINCT *, false AS withdrawn, DATE '-infinity' AS known_on FROM patients
        UNION ALL BY NAME SELECT DISTINCT *, received_at::DATE AS known_on FROM patient_updates),
    winners AS (
        SELECT patient_id, day, update_id
        FROM (SELECT DISTINCT patient_id, known_on AS day FROM known) JOIN known USING (patient_id)
        WHERE known_on <= day
        QUALIFY row_number() OVER (PARTITION BY patient_id, day ORDER BY recorded_at DESC, update_id DESC) = 1),
    spans AS (SELECT patient_id AS patient, update_id AS winner, min(day) AS since FROM winners GROUP BY ALL)
    SELECT patient_id, (row_number() OVER in_time)::INT AS version_no, update_id, withdrawn,
           IF(update_id IS NULL, NULL, since) AS valid_from, lead(since) OVER in_time AS valid_to,
           IF(withdrawn, NULL, COLUMNS(* EXCLUDE (patient_id, update_id, withdrawn, known_on, recorded_at, received_at,
                                                  patient, winner, since)))
    FROM known JOIN spans ON patient = patient_id AND winner IS NOT DISTINCT FROM update_id
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY since)"""

_COHORT_AS_OF_MID_YEAR = UPSERT_COHORT.replace(
    "patient_updates", "(FROM patient_updates WHERE received_at < '2022-07-01')"
)

PREVALENCE_AS_KNOWN = sql.with_limits(
    sql.prevalence(
        sql.follow_up_spells(
            sql.with_stratum_label("health_region", _COHORT_AS_OF_MID_YEAR)
        ),
        "condition_name, health_region",
    )
)

RELINK_STORED_COHORT = f"""
    SELECT source_name, patient_id, practice_id,
           CASE WHEN n_records IS NULL THEN 'none' WHEN n_records * n_rows = 1 THEN 'linked' ELSE 'ambiguous' END
               AS link_status,
           IF(link_status = 'linked', COLUMNS('^hes_'), NULL), imd_patid
    FROM (SELECT *, count(*) OVER (PARTITION BY patient_id) AS n_rows FROM ({PROCESS_LINKED_SOURCES}))
    LEFT JOIN (SELECT patid, count(*) AS n_records, first(COLUMNS('^hes_')) FROM hospital_records GROUP BY patid)
           ON patid = patient_id
    LEFT JOIN ({PATIENT_SCORES}) USING (patient_id)"""

UPSERT_MONTHLY_LOADS = UPSERT_COHORT

COHORT_CHANGES = f"""
WITH known AS (
    SELECT patient_id, is_later,
           COLUMNS(* EXCLUDE (patient_id, version_no, update_id, withdrawn, valid_from, valid_to, is_later, day))::TEXT
    FROM ({COHORT_HISTORY}) JOIN (VALUES (false, DATE '2022-01-02'), (true, DATE '2022-12-31')) days(is_later, day)
      ON coalesce(valid_from <= day, true) AND coalesce(valid_to > day, true) AND NOT withdrawn
),
compared AS (
    SELECT patient_id, name, bool_and(is_later) AS is_added, bool_and(NOT is_later) AS is_withdrawn,
           max(value) FILTER (is_later) IS DISTINCT FROM max(value) FILTER (NOT is_later) AS differs
    FROM known UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (patient_id, is_later))))
    GROUP BY patient_id, name
)
SELECT patient_id, CASE WHEN is_added THEN 'added' WHEN is_withdrawn THEN 'withdrawn' ELSE 'corrected' END AS change,
       string_agg(name, ', ' ORDER BY name) FILTER (NOT (is_added OR is_withdrawn)) AS changed_columns
FROM compared WHERE is_added OR is_withdrawn OR differs
GROUP BY patient_id, is_added, is_withdrawn
"""
