"""DuckDB SQL equivalents of the jobs in ``linkage``."""

PRACTICE_PAIRS = """
    SELECT 'p' || gold_pracid AS gold_practice_id, 'p' || aurum_pracid AS aurum_practice_id
    FROM practice_moves WHERE gold_pracid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gold_pracid ORDER BY line_no DESC) = 1"""

REMAINING_GOLD_ROWS = f"""
    FROM gold_extract g WHERE NOT EXISTS (
        FROM ({PRACTICE_PAIRS})
        JOIN (SELECT DISTINCT practice_id AS present FROM aurum_extract) ON present = aurum_practice_id
        WHERE gold_practice_id = g.practice_id)"""

PATIENT_SCORES = """
    SELECT patid AS patient_id, imd AS imd_patid FROM patient_deprivation
    QUALIFY row_number() OVER (PARTITION BY patid ORDER BY line_no DESC) = 1"""

PRACTICE_SCORES = r"""
    SELECT 'p' || pracid AS practice_id, regexp_replace(imd, '[^\pL\pN_]', '', 'g') AS imd_pracid
    FROM practice_deprivation
    QUALIFY row_number() OVER (PARTITION BY pracid ORDER BY line_no DESC) = 1"""

SINGLE_HOSPITAL_RECORDS = (
    "FROM hospital_records QUALIFY count(*) OVER (PARTITION BY patid) = 1"
)

MOVED_PRACTICE_REPORT = f"""
    SELECT *, n_gold > 0 AND n_aurum > 0 AS dropped FROM (
        SELECT *, (SELECT count(*) FROM gold_extract WHERE practice_id = gold_practice_id) AS n_gold,
                  (SELECT count(*) FROM aurum_extract WHERE practice_id = aurum_practice_id) AS n_aurum
        FROM ({PRACTICE_PAIRS}))"""

PRACTICE_LINK_STATS = f"""
    SELECT count(DISTINCT gold_practice_id) FILTER (n_gold > 0) AS n_mapped_gold,
           count(DISTINCT aurum_practice_id) FILTER (n_aurum > 0) AS n_mapped_aurum,
           count(*) FILTER (n_gold > 0 AND n_aurum > 0) AS n_both,
           count(*) FILTER (n_gold > 0 AND n_aurum = 0) AS n_gold_only,
           count(*) FILTER (n_gold = 0 AND n_aurum > 0) AS n_aurum_only,
           count(*) FILTER (n_gold = 0 AND n_aurum = 0) AS n_neither
    FROM ({MOVED_PRACTICE_REPORT})"""

HOSPITAL_LINK = f"""
    SELECT patient_id, practice_id,
           CASE WHEN patid IS NOT NULL THEN 'linked'
                WHEN patient_id IN (SELECT patid FROM hospital_records) THEN 'ambiguous' ELSE 'none' END AS link_status,
           hes_stroke, hes_heart_failure, hes_type_2_diabetes, diagnosis_codes
    FROM aurum_extract LEFT JOIN ({SINGLE_HOSPITAL_RECORDS}) ON patient_id = patid"""

LINK_KEY_VIOLATIONS = """
    SELECT patient_id, coalesce(g.n, 0) AS n_gold, coalesce(a.n, 0) AS n_aurum,
           coalesce(h.n, 0) AS n_hospital, coalesce(v.n, 0) AS n_hospital_versions
    FROM (SELECT patient_id, count(*) AS n FROM gold_extract GROUP BY 1) g
    FULL JOIN (SELECT patient_id, count(*) AS n FROM aurum_extract GROUP BY 1) a USING (patient_id)
    FULL JOIN (SELECT patid AS patient_id, count(*) AS n FROM hospital_records GROUP BY 1) h USING (patient_id)
    FULL JOIN (SELECT patid AS patient_id, count(*) AS n FROM (SELECT DISTINCT * FROM hospital_records) GROUP BY 1) v
        USING (patient_id)
    WHERE coalesce(g.n, 0) + coalesce(a.n, 0) > 1 OR h.n > 1"""

DEPRIVATION_LINK = f"""
    SELECT patient_id, practice_id, imd_patid, imd_pracid FROM aurum_extract
    LEFT JOIN ({PATIENT_SCORES}) USING (patient_id) LEFT JOIN ({PRACTICE_SCORES}) USING (practice_id)"""
