"""DuckDB SQL equivalents of the jobs in ``descriptive``. P-values come from numerically integrating the densities."""

from collections.abc import Sequence

from epitally.plans import standard_sql as sql

_DEMOGRAPHICS = ["age_category", "sex", "ethnicity", "health_region"]
_BY_EXPOSURE = f"""SELECT *, IF({sql.day("bd_asthma")} IS NULL, 'unexposed', 'exposed') AS exposure,
                          IF(sex IN ('F', 'M'), sex, NULL) AS sex_binary FROM patients"""
_AS_ONE_GROUP = "SELECT *, 'all' AS exposure FROM patients"
_SIMPSON_STEPS = 400_000


def _levels(variables: Sequence[str], cohort: str = _BY_EXPOSURE) -> str:
    values = ", ".join(
        f"IF({name} IN ('MISSING', '', 'null', 'none'), NULL, {name})"
        for name in variables
    )
    return f"SELECT *, unnest({list(variables)}) AS variable_name, unnest([{values}]) AS level_name FROM ({cohort})"


def _measurements(cohort: str = _BY_EXPOSURE) -> str:
    return f"""SELECT exposure, unnest(['bmi', 'age']) AS variable_name,
                      unnest([IF(isfinite(bmi), bmi, NULL), {sql.parse_int("age")}::DOUBLE]) AS x FROM ({cohort})"""


def _numeric_summary(cohort: str) -> str:
    return f"""
        SELECT exposure, variable_name, avg(x) AS mean_value, stddev_samp(x) AS std_value, median(x) AS median_value,
               min(x) AS min_value, max(x) AS max_value, count(*) - count(x) AS n_missing, count(*) AS group_total
        FROM ({_measurements(cohort)}) GROUP BY ALL"""


def _pearson(query: str, keys: str, is_case: str) -> str:
    return f"""
        WITH cells AS (
            SELECT {keys}, level_name, count(level_name) AS in_level,
                   unnest([true, false]) AS is_case,
                   unnest([count(level_name) FILTER ({is_case}),
                           count(level_name) FILTER (NOT ({is_case}))]) AS observed
            FROM ({query}) GROUP BY {keys}, level_name),
        expectations AS (
            SELECT *, greatest(count(level_name) OVER (PARTITION BY {keys}, is_case) - 1, 0) AS dof,
                   in_level * sum(observed) OVER (PARTITION BY {keys}, is_case)
                            / nullif(sum(observed) OVER (PARTITION BY {keys}), 0) AS expected FROM cells)
        SELECT {keys}, sum(observed)::BIGINT AS n, sum(IF(is_case, observed, 0))::BIGINT AS n_cases, dof,
               IF(n_cases IN (0, n), NULL,
                  sum(pow(greatest(abs(observed - expected) - IF(dof = 1, 0.5, 0), 0), 2) / nullif(expected, 0))
               ) AS chi_square
        FROM expectations GROUP BY {keys}, dof"""


def _integrate_density(density: str, lower: str, upper: str) -> str:
    """Build SQL that integrates a density over ``u`` using Simpson's rule."""
    step = f"(({upper}) - ({lower})) / {_SIMPSON_STEPS}"
    return f"""(SELECT IF(p < 1e-12, 0, p) FROM (
        SELECT sum(IF(i IN (0, {_SIMPSON_STEPS}), 1, 2 + 2 * (i % 2)) * {density} * {step} / 3) AS p
        FROM (SELECT i, {lower} + i * {step} AS u FROM range({_SIMPSON_STEPS + 1}) steps(i))))"""


def _format_number(number: str) -> str:
    return f"regexp_replace(round(({number})::DOUBLE::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR, '0$', '')"


def _format_count_percent(count: str, total: str) -> str:
    return f"{count} || ' (' || {_format_number(f'100e0 * {count} / greatest({total}, 1)')} || '%)'"


def _format_table(cohort: str) -> str:
    """Build SQL for each group's formatted Table 1 cells, covering every level that occurs in any group."""
    mean_std = " || ' ' || ".join(map(_format_number, ("mean_value", "std_value")))
    median_range = " || ' ' || ".join(
        map(_format_number, ("median_value", "min_value", "max_value"))
    )
    return f"""
        WITH counts AS (SELECT exposure, variable_name, level_name, count(*) AS n
                        FROM ({_levels(_DEMOGRAPHICS, cohort)}) GROUP BY ALL),
        totals AS (SELECT exposure, variable_name, sum(n) AS total, sum(IF(level_name IS NULL, n, 0)) AS absent
                   FROM counts GROUP BY ALL)
        SELECT exposure, variable_name, level_name, {_format_count_percent("absent", "total")} AS missing_text,
               {_format_count_percent("coalesce(n, 0)", "total - absent")} AS count_text
        FROM (SELECT DISTINCT variable_name, level_name FROM counts WHERE level_name IS NOT NULL)
        JOIN totals USING (variable_name) LEFT JOIN counts USING (exposure, variable_name, level_name)
        UNION ALL
        SELECT exposure, variable_name, unnest(['mean std', 'median min max']), {_format_count_percent("n_missing", "group_total")},
               unnest([{mean_std}, {median_range}])
        FROM ({_numeric_summary(cohort)}) WHERE variable_name = 'bmi'"""


TABLE1_CATEGORICAL = f"""
    SELECT exposure, variable_name, level_name, n, 100e0 * n / (group_total - n_missing) AS "percent",
           n_missing, group_total
    FROM (SELECT *, sum(IF(level_name IS NULL, n, 0)) OVER whole::BIGINT AS n_missing,
                    sum(n) OVER whole::BIGINT AS group_total
          FROM (SELECT exposure, variable_name, level_name, count(*) AS n
                FROM ({_levels([*_DEMOGRAPHICS, "imd_decile"])}) GROUP BY ALL)
          WINDOW whole AS (PARTITION BY exposure, variable_name))
    WHERE level_name IS NOT NULL"""

TABLE1_NUMERIC = _numeric_summary(_BY_EXPOSURE)

# Density of the chi distribution (the square root of the chi-square statistic).
_CHI_DENSITY = """
    exp((dof - 1) * ln(greatest(u, 1e-300)) - u * u / 2 - (dof / 2 - 1) * ln(2) - lgamma(greatest(dof, 1) / 2))"""

TABLE1_CHI_SQUARE = f"""
    SELECT variable_name, n, dof, chi_square,
           IF(dof = 0 AND chi_square IS NOT NULL, 1,
              {_integrate_density(_CHI_DENSITY, "sqrt(chi_square)", "sqrt(chi_square) + sqrt(dof) + 12")}) AS p_value
    FROM ({_pearson(_levels([*_DEMOGRAPHICS, "sex_binary"]), "variable_name", "exposure = 'exposed'")})"""

# Density of the angle atan(|t| / sqrt(dof)).
_ANGLE_DENSITY = "2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * pow(abs(cos(u)), dof - 1)"

TABLE1_T_TEST = f"""
    WITH sums AS (
        SELECT variable_name, count(x) FILTER (exposure = 'exposed') AS n_exposed,
               count(x) FILTER (exposure = 'unexposed') AS n_unexposed,
               avg(x) FILTER (exposure = 'exposed') - avg(x) FILTER (exposure = 'unexposed') AS difference,
               sum(IF(varies, pow(x - centre, 2), 0)) AS squares
        FROM (SELECT *, avg(x) OVER own AS centre, min(x) OVER own < max(x) OVER own AS varies
              FROM ({_measurements()}) WINDOW own AS (PARTITION BY exposure, variable_name)) GROUP BY ALL),
    tests AS (
        SELECT *, IF(difference IS NOT NULL AND squares > 0, n_exposed + n_unexposed - 2, NULL) AS dof,
               difference / sqrt(squares / dof * (1 / n_exposed + 1 / n_unexposed)) AS t_statistic FROM sums)
    SELECT variable_name, n_exposed, n_unexposed, t_statistic, dof,
           {_integrate_density(_ANGLE_DENSITY, "atan(abs(t_statistic) / sqrt(dof))", "pi() / 2")} AS p_value FROM tests"""

REPORT_TABLE1 = f"SELECT * EXCLUDE (exposure) FROM ({_format_table(_AS_ONE_GROUP)})"

REPORT_TABLE1_TWO_GROUPS = f"""
    SELECT variable_name, level_name,
           max(missing_text) FILTER (exposure = 'exposed') AS exposed_missing,
           max(count_text) FILTER (exposure = 'exposed') AS exposed_count,
           max(missing_text) FILTER (exposure = 'unexposed') AS unexposed_missing,
           max(count_text) FILTER (exposure = 'unexposed') AS unexposed_count, max(p_value) AS p_value
    FROM ({_format_table(_BY_EXPOSURE)}) JOIN ({sql.union([TABLE1_CHI_SQUARE, TABLE1_T_TEST])}) USING (variable_name)
    GROUP BY ALL"""

CONDITION_ASSOCIATION_SCREEN = _pearson(
    _levels([*_DEMOGRAPHICS, "imd_decile", "practice_id"], sql.follow_up_spells()),
    "condition_name, variable_name",
    "recorded IS NOT NULL",
)

BOX_SUMMARY = f"""
    SELECT {sql.stratum_label("health_region")} AS health_region, {sql.stratum_label("sex")} AS sex, count(*) AS n, min(x) AS min_days,
           quantile_cont(x, 0.25) AS q1_days, median(x) AS median_days, quantile_cont(x, 0.75) AS q3_days,
           max(x) AS max_days
    FROM (SELECT *, ({sql.day("end_date")} - {sql.day("index_date")})::DOUBLE AS x FROM patients)
    WHERE x IS NOT NULL GROUP BY 1, 2"""

HISTOGRAM_COUNTS = f"""
    SELECT condition_name, sex, bin_no, low + bin_no * (high - low) / 30 AS bin_start,
           low + (bin_no + 1) * (high - low) / 30 AS bin_end, count(*) AS n
    FROM (SELECT *, CASE WHEN high = low THEN 0 WHEN x = high THEN 29
                         ELSE 30 * (x - low) // (high - low) END::INT AS bin_no
          FROM (SELECT condition_name, sex, recorded - entered AS x, min(x) OVER chart AS low, max(x) OVER chart AS high
                FROM ({sql.follow_up_spells()}) WHERE recorded > entered WINDOW chart AS (PARTITION BY condition_name)))
    GROUP BY ALL"""
