"""Shared DuckDB SQL builders that implement the metric definitions directly, per row and per period."""

from collections.abc import Callable, Mapping, Sequence

CONDITIONS = (
    "bd_asthma",
    "bd_eczema",
    "bd_depression",
    "bd_anxiety",
    "bd_migraine",
    "bd_hypertension",
    "bd_type_2_diabetes",
    "bd_osteoarthritis",
    "bd_kidney_disease",
    "bd_atrial_fibrillation",
    "bd_heart_failure",
    "bd_stroke",
    "bd_gout",
    "bd_epilepsy",
    "bd_dyslexia",
    "bd_narcolepsy",
)

# Degrees of freedom, with the 0.025 and 0.975 quantiles of the chi-square distribution.
CHI_SQUARE_QUANTILES = (
    (2, 0.05063561596857975, 7.3777589082278725),
    (4, 0.4844185570879298, 11.143286781877798),
    (6, 1.2373442457912025, 14.449375335447922),
    (8, 2.1797307472526497, 17.534546139484654),
    (10, 3.246972780236841, 20.483177350807395),
    (12, 4.4037885069817015, 23.336664158645338),
    (14, 5.628726103039732, 26.11894804503737),
    (16, 6.907664353497003, 28.84535072340476),
    (18, 8.230746194756664, 31.52637844038663),
    (20, 9.590777392264867, 34.16960690283834),
)
Z = "1.959963984540054::DOUBLE"

KEY = "metric, condition_name, group_name, subgroup, period_date"
GROUPS = (
    "ethnicity",
    "health_region",
    "age_category",
    "sex",
    "age_category, sex",
    "age_category, sex, ethnicity",
    "age_category, sex, health_region",
    "age_category, sex, ethnicity, health_region",
)
BREAKDOWNS = {
    "ethnicity": "ethnicity",
    "region": "health_region",
    "both": "ethnicity, health_region",
}

_WHOLE_YEAR = "make_date(y, 1, 1) AS period_date, make_date(y + 1, 1, 1) AS next_date"
STUDY_YEARS = f"SELECT {_WHOLE_YEAR} FROM range(2001, 2004) t(y)"
TREND_YEARS = f"SELECT {_WHOLE_YEAR} FROM range(2000, 2021) t(y)"
MID_YEARS = "SELECT make_date(y, 7, 1) AS period_date FROM range(2001, 2004) t(y)"

WEIGHTS = """
    SELECT CASE WHEN years < 16 THEN '0-16' WHEN years < 30 THEN '17-30' WHEN years < 40 THEN '31-40'
                WHEN years < 50 THEN '41-50' WHEN years < 60 THEN '51-60' WHEN years < 70 THEN '61-70'
                WHEN years < 80 THEN '71-80' ELSE '81+' END AS age_category,
           left(sex, 1) AS sex, sum(headcount)::BIGINT AS weight
    FROM (SELECT *, CASE WHEN age = '90+' THEN 90
                         WHEN regexp_full_match(age, '[0-9]+') THEN TRY_CAST(age AS INT) END AS years
          FROM standard_population)
    WHERE years < 115 AND sex IN ('Female', 'Male')
    GROUP BY 1, 2"""


def day(text: str) -> str:
    """Parse a yyyy-MM-dd string as a date, or NULL if it is invalid."""
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({text} AS DATE) END"


def parse_day_first_date(text: str) -> str:
    """Parse a d-M-yyyy string as a date, or NULL if it is invalid."""
    format_check = f"regexp_full_match({text}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND {text} NOT LIKE '%0000'"
    return f"CASE WHEN {format_check} THEN try_strptime({text}, '%d-%m-%Y')::DATE END"


def parse_int(text: str) -> str:
    """Parse a string as a 32-bit integer, or NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INT) END"


def quintile(text: str) -> str:
    """Map a deprivation decile to its quintile label."""
    decile = parse_int(text)
    return f"""CASE WHEN {decile} IN (1, 2) THEN 'Q1 (most deprived)' WHEN {decile} IN (3, 4) THEN 'Q2'
                    WHEN {decile} IN (5, 6) THEN 'Q3' WHEN {decile} IN (7, 8) THEN 'Q4'
                    WHEN {decile} IN (9, 10) THEN 'Q5 (least deprived)' END"""


def age_group(text: str, threshold: int = 18) -> str:
    """Map an age to one of two age groups, split at ``threshold``."""
    age = parse_int(text)
    return f"CASE {age} < {threshold} WHEN true THEN 'Under {threshold}' WHEN false THEN '{threshold} and over' END"


def stratum_label(columns: str) -> str:
    """Concatenate the values of the comma-separated ``columns`` into a stratum label."""
    return " || ', ' || ".join(
        f"coalesce(nullif({name}, ''), 'null')" for name in columns.split(", ")
    )


def union(queries: Sequence[str]) -> str:
    """Union the queries by column name, keeping duplicates."""
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


def split_lines(lines_table: str) -> str:
    """Split raw CSV lines into a ``fields`` array, which is NULL for a malformed line or an empty data line."""
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    return f"""
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
               CASE WHEN regexp_full_match(line_text, '(?:{field_pattern})(?:,(?:{field_pattern}))*') AND (is_header OR line_text <> '')
                    THEN regexp_extract_all(line_text || ',', '({field_pattern}),', 1) END AS fields
        FROM {lines_table}"""


def cells_cte(lines_table: str) -> str:
    """Build a WITH clause that parses raw CSV lines into cells and headers.

    ``cells`` holds the data fields and ``headings`` the header fields; their join key is ``(file_name, width, place)``.
    ``kept`` deduplicates each file's headers by ``stem``, keeping the leftmost, and ``named`` maps each condition key
    to its cohort column name.
    """
    return rf"""
        WITH all_cells AS MATERIALIZED (
            SELECT *, nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS content
            FROM (SELECT file_name, line_no, is_header, len(fields) AS width, unnest(fields) AS field,
                         generate_subscripts(fields, 1) AS place FROM ({split_lines(lines_table)}))),
        cells AS (SELECT file_name, line_no, width, place, content FROM all_cells WHERE NOT is_header),
        headings AS (
            SELECT file_name, width, place, regexp_replace(content, '^\s+|\s+$', '', 'g') AS heading,
                   regexp_replace(heading, '^(BD_MEDI:.*):[0-9]+$', '\1') AS stem,
                   IF(stem ^@ 'BD_MEDI:', regexp_replace(stem, '^BD_MEDI:(CPRDAURUM_|CPRD_)?', ''), NULL) AS spelling,
                   upper(replace(spelling, '_', '')) AS condition_key
            FROM all_cells WHERE is_header),
        kept AS (FROM headings QUALIFY row_number() OVER (PARTITION BY file_name, stem ORDER BY place) = 1),
        named AS (
            SELECT condition_key,
                   'BD_' || first(spelling ORDER BY stem ^@ 'BD_MEDI:CPRD_' DESC, stem ^@ 'BD_MEDI:CPRDAURUM_',
                                                    spelling) AS condition_name
            FROM kept WHERE condition_key IS NOT NULL GROUP BY ALL)"""


def accepted_lines(column_names: Sequence[str], *aggregates: str) -> str:
    """Pivot cells to one row per valid line, with the named columns and extra aggregates. Requires ``cells_cte``."""
    fields = (
        f"max(content) FILTER (stem = '{name.upper()}') AS {name}"
        for name in column_names
    )
    return f"""SELECT file_name, line_no, {", ".join([*fields, *aggregates])}
               FROM cells JOIN kept USING (file_name, width, place) GROUP BY file_name, line_no"""


def follow_up_spells(
    cohort: str = "FROM patients",
    conditions: Sequence[str] = CONDITIONS,
    parse_date: Callable = day,
) -> str:
    """Explode each cohort row into one spell per condition, with ``entered``, ``ended`` and ``recorded`` dates."""
    names = ", ".join(f"'{name}'" for name in conditions)
    dates = ", ".join(parse_date(f'"{name}"::VARCHAR') for name in conditions)
    return f"""SELECT *, {parse_date("index_date")} AS entered, {parse_date("end_date")} AS ended,
                      unnest([{names}]) AS condition_name, unnest([{dates}]) AS recorded FROM ({cohort})"""


def explode_groups(groups: Sequence[str], cohort: str = "FROM patients") -> str:
    """Explode each cohort row into an 'Overall' row and one row per group."""
    names = ", ".join(f"'{group}'" for group in ("Overall", *groups))
    labels = ", ".join(["''", *map(stratum_label, groups)])
    return f"SELECT *, unnest([{names}]) AS group_name, unnest([{labels}]) AS subgroup FROM ({cohort})"


def with_stratum_label(name: str, cohort: str = "FROM patients") -> str:
    """Replace the cohort column ``name`` with its stratum label."""
    return f"SELECT * REPLACE ({stratum_label(name)} AS {name}) FROM ({cohort})"


def incidence_sums(spells: str, keys: str, periods: str = STUDY_YEARS) -> str:
    """Aggregate cases, person-days at risk and the count of rows not at risk, per key and period."""
    return f"""
        SELECT *, person_days / (next_date - period_date) + 1e-8 * n_other AS denominator FROM (
            SELECT {keys}, period_date, next_date,
                   count(*) FILTER (at_risk AND recorded < next_date) AS numerator,
                   sum(IF(at_risk, least(ended, recorded, next_date) - greatest(entered, period_date), 0))::BIGINT
                       AS person_days,
                   count(*) FILTER (at_risk IS NOT TRUE) AS n_other
            FROM (SELECT *, entered < next_date AND ended >= period_date
                            AND (recorded IS NULL OR (recorded >= period_date AND recorded > entered)) AS at_risk
                  FROM ({spells}), ({periods}))
            GROUP BY ALL)"""


def incidence(spells: str, keys: str, periods: str = STUDY_YEARS) -> str:
    """Compute incidence numerators and denominators per key and period."""
    return f"SELECT {keys}, period_date, numerator, denominator FROM ({incidence_sums(spells, keys, periods)})"


def prevalence(spells: str, keys: str, dates: str = MID_YEARS) -> str:
    """Compute point prevalence numerators and denominators per key and date."""
    return f"""
        SELECT {keys}, period_date,
               count(*) FILTER (period_date BETWEEN entered AND ended AND recorded <= period_date) AS numerator,
               count(*) FILTER (period_date BETWEEN entered AND ended) AS denominator
        FROM ({spells}), ({dates}) GROUP BY ALL"""


def incidence_and_prevalence(spells: str, keys: str, years: str = STUDY_YEARS) -> str:
    """Union yearly incidence and mid-year prevalence counts, labelled by a ``metric`` column."""
    mid_years = (
        f"SELECT make_date(year(period_date), 7, 1) AS period_date FROM ({years})"
    )
    return f"""SELECT 'incidence' AS metric, * FROM ({incidence(spells, keys, years)})
               UNION ALL SELECT 'prevalence', * FROM ({prevalence(spells, keys, mid_years)})"""


def lower_limit(k: str) -> str:
    """Compute the lower 95% confidence limit of the count ``k``."""
    exact_branches = " ".join(
        f"WHEN {dof // 2} THEN {low}e0 / 2" for dof, low, _ in CHI_SQUARE_QUANTILES[:-1]
    )
    return f"CASE {k} WHEN 0 THEN NULL {exact_branches} ELSE {k} * pow(1 - 1 / (9 * {k}) - {Z} / (3 * sqrt({k})), 3) END"


def upper_limit(k: str) -> str:
    """Compute the upper 95% confidence limit of the count ``k``."""
    exact_branches = " ".join(
        f"WHEN {dof // 2 - 1} THEN {high}e0 / 2"
        for dof, _, high in CHI_SQUARE_QUANTILES
    )
    return f"CASE {k} {exact_branches} ELSE ({k} + 1) * pow(1 - 1 / (9 * ({k} + 1)) + {Z} / (3 * sqrt({k} + 1)), 3) END"


def with_rate(counts: str) -> str:
    """Add the rate per 100,000 to the counts."""
    return f"SELECT *, 1e5 * numerator / nullif(denominator, 0) AS rate FROM ({counts})"


def with_limits(counts: str) -> str:
    """Add the rate per 100,000 and its 95% confidence limits to the counts."""
    return f"""SELECT *, 1e5 * {lower_limit("numerator")} / nullif(denominator, 0) AS lower_ci,
                         1e5 * {upper_limit("numerator")} / nullif(denominator, 0) AS upper_ci
               FROM ({with_rate(counts)})"""


def crude_rates(spells: str) -> str:
    """Compute crude incidence and prevalence rates from spells exploded by group."""
    return with_limits(
        incidence_and_prevalence(spells, "condition_name, group_name, subgroup")
    )


def standardise_strata(strata: str, keys: str = KEY) -> str:
    """Compute directly standardised rates and total ``cases`` from age-sex strata."""
    return f"""
        SELECT *, rate + sqrt(dsr_var / nullif(cases, 0)) * ({lower_limit("cases")} - cases) AS lower_ci,
                  rate + sqrt(dsr_var / nullif(cases, 0)) * ({upper_limit("cases")} - cases) AS upper_ci
        FROM (SELECT {keys}, sum(numerator)::BIGINT AS cases,
                     1e5 * sum(weight * numerator / denominator) / sum(weight) AS rate,
                     1e10 * sum(pow(weight, 2) * numerator / pow(denominator, 2)) / pow(sum(weight), 2) AS dsr_var
              FROM ({strata}) LEFT JOIN ({WEIGHTS}) USING (age_category, sex)
              WHERE sex IS DISTINCT FROM 'I' AND subgroup <> 'Ireland'
              GROUP BY {keys}
              HAVING bool_and(weight IS NOT NULL AND denominator <> 0) AND sum(weight) <> 0)"""


def explode_breakdowns(
    breakdowns: Mapping[str, str], cohort: str = "FROM patients"
) -> str:
    """Explode each cohort row into an 'Overall' row and one row per breakdown."""
    names = ", ".join(f"'{name}'" for name in ("Overall", *breakdowns))
    labels = ", ".join(["'Overall'", *map(stratum_label, breakdowns.values())])
    return f"SELECT *, unnest([{names}]) AS group_name, unnest([{labels}]) AS subgroup FROM ({cohort})"


def standardised(spells: str, years: str = STUDY_YEARS) -> str:
    """Compute standardised incidence and prevalence rates from spells exploded by breakdown."""
    return standardise_strata(
        incidence_and_prevalence(
            spells, "condition_name, group_name, subgroup, age_category, sex", years
        )
    )


def rate_ratios(rates: str, extra_keys: str = "metric") -> str:
    """Join each subgroup row to the 'Overall' rate and variance, and add the rate ratio."""
    join_keys = f"{extra_keys}, condition_name, period_date"
    return f"""
        WITH rates AS MATERIALIZED ({rates})
        SELECT *, rate / nullif(overall, 0) AS ratio FROM rates
        LEFT JOIN (SELECT {join_keys}, rate AS overall, dsr_var AS overall_var FROM rates WHERE group_name = 'Overall')
        USING ({join_keys}) WHERE group_name <> 'Overall'"""


def disparity_scores(rates: str) -> str:
    """Compute rate ratios with confidence limits, expected rates and z-scores from standardised rates."""
    return f"""
        SELECT {KEY}, rate, ratio, expected_rate, ln(IF(se > 0, ratio, NULL)) / se AS z_score,
               IF(se > 0, ratio * exp(-{Z} * se), NULL) AS ratio_lower,
               IF(se > 0, nullif(ratio * exp({Z} * se), 'inf'::DOUBLE), NULL) AS ratio_upper
        FROM (SELECT *, CASE WHEN rate > 0 AND ratio > 0 AND expected_rate > 0
                             THEN sqrt(dsr_var / pow(rate, 2) + overall_var / pow(expected_rate / ratio, 2)) END AS se
              FROM (SELECT *, overall * exp(avg(ln(IF(ratio > 0, ratio, NULL)))
                                            OVER (PARTITION BY metric, group_name, period_date)) AS expected_rate
                    FROM ({rate_ratios(rates)})))"""


def mean_ratios(ratios: str, keys: str) -> str:
    """Compute the geometric mean and count of the positive ratios per key."""
    return f"""SELECT {keys}, exp(avg(ln(IF(ratio > 0, ratio, NULL)))) AS mean_ratio,
                      count(*) FILTER (ratio > 0) AS n_ratios
               FROM ({ratios}) GROUP BY ALL"""


def suppress_small_counts(rates: str) -> str:
    """Set counts of ten or fewer to NULL, along with the crude rates and confidence limits derived from them."""
    above_threshold = "numerator > 10 AND denominator > 10"
    return f"""
        SELECT * REPLACE (IF(numerator > 10, numerator, NULL) AS numerator,
                          IF(denominator > 10, denominator, NULL) AS denominator, IF({above_threshold}, rate, NULL) AS rate,
                          IF({above_threshold}, lower_ci, NULL) AS lower_ci, IF({above_threshold}, upper_ci, NULL) AS upper_ci)
        FROM ({rates})"""


def rename_for_publication(rates: str) -> str:
    """Convert condition names to their published form."""
    return f"SELECT * REPLACE (regexp_replace(condition_name, '_|:|BD_MEDI', '', 'g') AS condition_name) FROM ({rates})"


def published_standardised_rates(
    spells: str, years: str = STUDY_YEARS, threshold: int = 10
) -> str:
    """Compute standardised rates per breakdown, suppressing those based on ``threshold`` cases or fewer."""
    totals = incidence_and_prevalence(
        f"FROM ({spells}) WHERE group_name = 'Overall'", "condition_name", years
    )
    return rename_for_publication(
        f"""
        SELECT {KEY}, IF(shown, rate, NULL) AS rate, dsr_var,
               IF(shown, lower_ci, NULL) AS lower_ci, IF(shown, upper_ci, NULL) AS upper_ci
        FROM (SELECT *, IF(group_name = 'Overall', numerator, cases) > {threshold} AS shown
              FROM ({standardised(spells, years)}) JOIN ({totals}) USING (metric, condition_name, period_date))"""
    )
