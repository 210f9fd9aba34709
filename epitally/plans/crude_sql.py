"""DuckDB SQL equivalents of the jobs in ``crude``."""

from epitally.plans import standard_sql as sql
from epitally.plans.cleaning_sql import COMBINED_REGION, COMPOSITE_DATES
from epitally.plans.linkage_sql import SINGLE_HOSPITAL_RECORDS
from epitally.plans.processing_sql import (
    CSV_CONDITIONS,
    LINKED_CONDITIONS,
    PROCESS_CSV_EXTRACT,
    PROCESS_LINKED_SOURCES,
)

_GROUPED_SPELLS = sql.follow_up_spells(sql.explode_groups(sql.GROUPS))
_NUMBERED_SPELLS = sql.follow_up_spells(
    "SELECT *, row_number() OVER () AS row_no FROM patients"
)

CRUDE_INCIDENCE = sql.with_limits(
    sql.incidence(_GROUPED_SPELLS, "condition_name, group_name, subgroup")
)
CRUDE_PREVALENCE = sql.with_limits(
    sql.prevalence(_GROUPED_SPELLS, "condition_name, group_name, subgroup")
)
CRUDE_RATES_STAGE = sql.crude_rates(_GROUPED_SPELLS)

_CSV_ROWS = sql.explode_groups(
    ["sex", "ethnicity", "age_category, sex"], PROCESS_CSV_EXTRACT
)

CRUDE_RATES_FROM_CSV = sql.crude_rates(
    sql.follow_up_spells(_CSV_ROWS, list(CSV_CONDITIONS), sql.parse_day_first_date)
)

_MONTHS = """SELECT first_day::DATE AS period_date, (first_day + INTERVAL 1 MONTH)::DATE AS next_date
             FROM range(DATE '2000-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) t(first_day)"""

MONTHLY_INCIDENCE = sql.with_limits(
    sql.incidence(
        sql.follow_up_spells(sql.with_stratum_label("sex")),
        "condition_name, sex",
        _MONTHS,
    )
)

DAILY_PREVALENCE = sql.with_limits(
    f"""
    WITH dates AS (SELECT d::DATE AS period_date FROM range(DATE '2000-01-01', DATE '2021-01-02', INTERVAL 1 DAY) t(d)),
    spells AS MATERIALIZED (SELECT condition_name, entered, ended, recorded FROM ({sql.follow_up_spells()})),
    followed AS (SELECT period_date, count(*) AS n FROM dates JOIN spells ON period_date BETWEEN entered AND ended
                 WHERE condition_name = 'bd_asthma' GROUP BY ALL),
    cases AS (SELECT condition_name, period_date, count(*) AS n
              FROM dates JOIN spells ON period_date BETWEEN greatest(entered, recorded) AND ended
              WHERE entered IS NOT NULL AND recorded IS NOT NULL GROUP BY ALL)
    SELECT condition_name, period_date, coalesce(cases.n, 0) AS numerator, coalesce(followed.n, 0) AS denominator
    FROM (SELECT *, unnest({list(sql.CONDITIONS)}) AS condition_name FROM dates)
    LEFT JOIN followed USING (period_date) LEFT JOIN cases USING (condition_name, period_date)"""
)

_QUARTERS = """
    WITH RECURSIVE bounds(period_date) AS (
        SELECT DATE '2000-08-31'
        UNION ALL SELECT (period_date + INTERVAL 3 MONTH)::DATE FROM bounds WHERE period_date < DATE '2004-01-01')
    SELECT period_date, (period_date + INTERVAL 3 MONTH)::DATE AS next_date
    FROM bounds WHERE next_date <= DATE '2004-01-01'"""

MONTH_END_INCIDENCE = sql.with_rate(f"""
    SELECT condition_name, period_date, next_date, numerator, denominator
    FROM ({sql.incidence_sums(sql.follow_up_spells(), "condition_name", _QUARTERS)})""")

PRACTICE_INCIDENCE = sql.with_limits(
    sql.incidence(
        sql.follow_up_spells(sql.with_stratum_label("practice_id")),
        "condition_name, practice_id",
    )
)

_BY_SOURCE = sql.prevalence(
    sql.follow_up_spells(PROCESS_LINKED_SOURCES, LINKED_CONDITIONS),
    "condition_name, source_name",
)
_BOTH_SOURCES = sql.prevalence(
    sql.follow_up_spells(PROCESS_LINKED_SOURCES, LINKED_CONDITIONS), "condition_name"
)

PREVALENCE_BY_SOURCE = f"""
    SELECT own.*, own.rate / nullif(linked.rate, 0) AS ratio_to_linked
    FROM ({sql.with_rate(_BY_SOURCE)}) own
    JOIN ({sql.with_rate(_BOTH_SOURCES)}) linked USING (condition_name, period_date)"""

_HOSPITAL_SPELLS = sql.union(
    [
        f"""SELECT '{name}' AS condition_name, {sql.day("index_date")} AS entered, {sql.day("end_date")} AS ended,
                   unnest(['primary', 'combined']) AS basis,
                   unnest([{sql.day(aurum_col)}, least({sql.day(aurum_col)}, {sql.day(f"hes_{name}")})]) AS recorded
            FROM aurum_extract LEFT JOIN ({SINGLE_HOSPITAL_RECORDS}) ON patient_id = patid"""
        for name, aurum_col in (
            ("stroke", "bd_medi__cprdaurum_stroke__4"),
            ("type_2_diabetes", "bd_medi__cprdaurum_type2diabetes__2"),
        )
    ]
)

HOSPITAL_AUGMENTED_INCIDENCE = sql.with_rate(
    sql.incidence(_HOSPITAL_SPELLS, "condition_name, basis")
)

_COMPOSITE_SPELLS = sql.follow_up_spells(
    sql.with_stratum_label(
        "health_region",
        f"SELECT index_date, end_date, {COMBINED_REGION}, {COMPOSITE_DATES} FROM patients",
    ),
    ["bd_mood", "bd_cardiovascular", "bd_cardiometabolic"],
)

COMPOSITE_CONDITION_INCIDENCE = sql.with_limits(
    sql.incidence(_COMPOSITE_SPELLS, "condition_name, health_region")
)

COMORBIDITY_PREVALENCE = f"""
    WITH followed AS MATERIALIZED (
        SELECT row_no, condition_name, recorded <= DATE '2003-07-01' AS has FROM ({_NUMBERED_SPELLS})
        WHERE DATE '2003-07-01' BETWEEN entered AND ended
        UNION ALL SELECT 0, unnest({list(sql.CONDITIONS)}), false)
    SELECT * EXCLUDE (overall), 1e5 * numerator / nullif(denominator, 0) AS rate,
           rate / nullif(overall, 0) AS ratio_to_overall
    FROM (SELECT a.condition_name AS given_condition, b.condition_name,
                 count(*) FILTER (a.has AND b.has) AS numerator, count(*) FILTER (a.has) AS denominator,
                 1e5 * count(*) FILTER (b.has) / nullif(count(*) FILTER (row_no > 0), 0) AS overall
          FROM followed a JOIN followed b USING (row_no) WHERE a.condition_name <> b.condition_name GROUP BY 1, 2)"""

_PAIR_SPELLS = f"""
    WITH singles AS MATERIALIZED (SELECT row_no, condition_name, entered, ended, recorded FROM ({_NUMBERED_SPELLS}))
    SELECT a.condition_name AS first_condition, b.condition_name AS second_condition, a.entered, a.ended,
           CASE WHEN a.recorded >= b.recorded THEN a.recorded
                WHEN a.recorded < b.recorded THEN b.recorded END AS recorded
    FROM singles a JOIN singles b USING (row_no) WHERE a.condition_name < b.condition_name"""

MULTIMORBIDITY_INCIDENCE = sql.with_limits(
    sql.incidence(_PAIR_SPELLS, "first_condition, second_condition")
)
