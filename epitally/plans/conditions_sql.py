"""DuckDB SQL equivalents of the jobs in ``conditions``."""

from epitally.plans.standard_sql import (
    accepted_lines,
    prevalence,
    follow_up_spells,
    union,
    cells_cte,
    with_rate,
)

# Columns in the standard extracts that the listed and requested condition names resolve to.
_LISTED_COLUMNS = {
    "gold": ("cprd_asthma__1", "cprd_stroke__4", "cprd_gout__5"),
    "aurum": (
        "cprdaurum_asthma__1",
        "cprdaurum_type2diabetes__2",
        "cprdaurum_heartfailure__3",
        "cprdaurum_stroke__4",
        "cprdaurum_dyslexia__5",
        "rosacea__6",
        "heart_failure__8",
    ),
}
_RESOLVED_COLUMNS = {
    "bd_medi__cprd_gout": "bd_medi__cprd_gout__5",
    "bd_asthma": "bd_medi__cprd_asthma__1",
    "bd_type2diabetes": "bd_medi__cprd_type_2_diabetes__2",
    "bd_heart_failure": "bd_medi__cprd_heart_failure__3",
    "bd_rosacea": "bd_medi__rosacea__6",
}
_AURUM_KEYS = (
    "ASTHMA",
    "TYPE2DIABETES",
    "HEARTFAILURE",
    "STROKE",
    "DYSLEXIA",
    "ROSACEA",
    "HEARTFAILURE",
)


def _trim_sql(name: str) -> str:
    return rf"regexp_replace({name}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _fragment_sql(name: str) -> str:
    return f"nullif(regexp_replace({_trim_sql(name)}, ':[0-9]+$', ''), '')"


def _key(name: str) -> str:
    expr = _fragment_sql(name)
    for prefix in ("BD_MEDI:", "CPRDAURUM_", "CPRD_"):
        expr = f"regexp_replace({expr}, '^{prefix}', '')"
    return f"nullif(upper(replace({expr}, '_', '')), '')"


LOAD_CONDITION_MAP = f"""
    SELECT {_trim_sql("paper_short_name")} AS short_name, {_fragment_sql("gold")} AS gold_fragment,
           {_fragment_sql("aurum")} AS aurum_fragment, {_key("gold")} AS gold_key, {_key("aurum")} AS aurum_key
    FROM condition_map WHERE short_name <> ''
    QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY line_no DESC) = 1"""

_AURUM_VALUES = union(
    [
        f"SELECT patient_id, {index} AS place, '{key}' AS column_key, bd_medi__{name} AS content FROM aurum_extract"
        for index, (name, key) in enumerate(
            zip(_LISTED_COLUMNS["aurum"], _AURUM_KEYS, strict=True)
        )
    ]
)

SELECT_MAPPED_CONDITIONS = f"""
    SELECT patient_id, short_name AS condition_name, arg_min(content, place) AS event_text
    FROM ({_AURUM_VALUES}) JOIN ({LOAD_CONDITION_MAP}) ON column_key IN (gold_key, aurum_key)
    WHERE content <> '' GROUP BY ALL"""

SELECT_LISTED_CONDITIONS = union(
    [
        f"""SELECT '{source}' AS source_name, patient_id, 'bd_medi__{name.rpartition("__")[0]}' AS column_name,
                   bd_medi__{name} AS event_text FROM {source}_extract WHERE event_text <> ''"""
        for source, names in _LISTED_COLUMNS.items()
        for name in names
    ]
)

SELECT_DELIVERED_SLOTS = f"""
    {cells_cte("wide_extract_lines")},
    judged AS (
        SELECT *, heading IN ('BD_MEDI:CPRD_ASTHMA:287', 'BD_MEDI:CPRDAURUM_ASTHMA:287') OR stem = 'BD_MEDI:CPRD_STROKE'
                  OR replace(stem, '_', '') LIKE '%GOUT' AS is_listed
        FROM headings WHERE heading ^@ 'BD_'),
    selected AS (FROM judged QUALIFY is_listed = bool_or(is_listed) OVER (PARTITION BY file_name)),
    remaining AS (FROM selected QUALIFY row_number() OVER (PARTITION BY file_name, stem ORDER BY place) = 1)
    SELECT file_name, patient_id, stem AS column_name, content AS event_text
    FROM cells JOIN remaining USING (file_name, width, place)
    JOIN ({accepted_lines(["patient_id"])}) USING (file_name, line_no)
    WHERE content IS NOT NULL"""

RESOLVED_CONDITION_PREVALENCE = with_rate(
    union(
        [
            f"""SELECT '{requested_name}' AS requested_name, period_date, '{name.rpartition("__")[0]}' AS column_name,
                       numerator, denominator
                FROM ({prevalence(follow_up_spells("FROM gold_extract", [name]), "condition_name")})"""
            for requested_name, name in _RESOLVED_COLUMNS.items()
        ]
    )
)

CONDITION_EVENTS = f"""
    SELECT patient_id, condition_name, recorded AS event_date,
           CASE WHEN recorded <= entered THEN 'prevalent' WHEN recorded > entered THEN 'incident' END AS timing,
           (recorded - entered)::INT AS days_from_index
    FROM ({follow_up_spells("SELECT DISTINCT * FROM patients")}) WHERE recorded IS NOT NULL"""
