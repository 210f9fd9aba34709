"""Descriptive statistics of a cohort by group, and significance tests comparing two groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import (
    parse_expressions,
    get_name_by_index,
    require_columns,
)
from epitally.functions.labels import (
    MISSING_VALUE_MARKERS,
    missing_as_null,
    stratum_label,
)
from epitally.functions.parsing import ISO_DATE, parse_finite_double
from epitally.functions.statistics import chi_square_p_value, student_t_p_value
from epitally.joins import join_lookup
from epitally.operators.conditions import condition_columns, has_record_flags
from epitally.operators.distributions import exact_quantiles
from epitally.sources.tables import cross_join_values, materialise

_GROUP_AND_VARIABLE = ["group_label", "variable_name"]


def level_counts(
    cohort: DataFrame,
    variables: Sequence[str],
    group_column: str | None = None,
    missing_markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Count rows as ``n`` per ``group_label``, ``variable_name`` and ``level_name`` (null for missing values).

    The result is materialised, so categorical summaries and tests need only this one scan of the cohort.
    """
    require_columns(cohort, variables, "the cohort")
    values = [missing_as_null(name, missing_markers) for name in variables]
    unpivoted = cohort.select(
        group_label(cohort, group_column), _unpivot(values, "level_name")
    )
    counts = unpivoted.groupBy("group_label", "_variable", "level_name").agg(
        F.expr("count(*) AS n")
    )
    return materialise(_with_variable_names(counts, variables))


def categorical_summary(counts: DataFrame) -> DataFrame:
    """Extend ``level_counts`` with each level's ``percent`` of non-null values, ``n_missing`` and ``group_total``."""
    totals = counts.groupBy(*_GROUP_AND_VARIABLE).agg(
        *parse_expressions(
            "sum(IF(level_name IS NULL, n, 0)) AS n_missing", "sum(n) AS group_total"
        )
    )
    levels = join_lookup(
        counts.filter("level_name IS NOT NULL"), totals, _GROUP_AND_VARIABLE, "inner"
    )
    percent = "100D * n / (group_total - n_missing) AS percent"
    return levels.selectExpr(
        *_GROUP_AND_VARIABLE, "level_name", "n", percent, "n_missing", "group_total"
    )


def moments(
    cohort: DataFrame, variables: Sequence[str], group_column: str | None = None
) -> DataFrame:
    """Compute mean, sample stddev, range and missing count (including NaN and infinity) per group and variable."""
    stats = (
        _unpivot_numeric(cohort, variables, group_column)
        .groupBy("group_label", "_variable")
        .agg(
            *parse_expressions(
                "avg(value) AS mean_value",
                # Merging partial aggregates can leave a rounding error when all values are equal.
                "IF(count(value) > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS std_value",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "count_if(value IS NULL) AS n_missing",
                "count(*) AS group_total",
            )
        )
    )
    return _with_variable_names(stats, variables)


def numeric_summary(
    cohort: DataFrame, variables: Sequence[str], group_column: str | None = None
) -> DataFrame:
    """Extend ``moments`` with the exact ``median_value``."""
    values = _unpivot_numeric(cohort, variables, group_column)
    medians = exact_quantiles(
        values, ["group_label", "_variable"], "value", {"median_value": 0.5}
    )
    summary = moments(cohort, variables, group_column).join(
        _with_variable_names(medians, variables), _GROUP_AND_VARIABLE, "left"
    )
    stat_columns = (
        "mean_value",
        "std_value",
        "median_value",
        "min_value",
        "max_value",
        "n_missing",
        "group_total",
    )
    return summary.selectExpr(*_GROUP_AND_VARIABLE, *stat_columns)


def resolve_two_groups(
    summary: DataFrame, expected: Sequence[str] = ()
) -> tuple[str, str]:
    """Return the group labels, ``expected`` first and the rest sorted. Raise ``ValueError`` unless there are two."""
    observed = sorted(
        row.group_label for row in summary.select("group_label").distinct().take(3)
    )
    groups = list(dict.fromkeys([*expected, *observed]))
    if len(groups) != 2:
        raise ValueError(
            f"a comparison needs exactly two groups, but the grouping has the values {groups}"
        )
    return groups[0], groups[1]


def contingency_table(
    counts: DataFrame, variables: Sequence[str], first_group: str
) -> DataFrame:
    """Cross-tabulate ``level_counts``, with each level's ``n`` across both groups and ``n_first`` in the first."""
    with_n_first = counts.withColumn(
        "n_first", F.when(F.expr("group_label") == first_group, F.expr("n"))
    )
    return (
        with_n_first.unionByName(
            cross_join_values(counts.sparkSession, variable_name=variables),
            allowMissingColumns=True,
        )
        .groupBy("variable_name", "level_name")
        .agg(
            *parse_expressions(
                "coalesce(sum(n), 0) AS n", "coalesce(sum(n_first), 0) AS n_first"
            )
        )
    )


def chi_square_tests(
    counts: DataFrame, variables: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-square test between the two groups for each variable in ``level_counts``."""
    contingency = contingency_table(
        counts, variables, resolve_two_groups(counts, groups)[0]
    )
    results = pearson_statistic(contingency, ["variable_name"]).drop("n_first")
    return results.withColumn("p_value", chi_square_p_value("chi_square", "dof"))


def pearson_statistic(contingency: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_first``, ``dof`` and ``chi_square`` per k x 2 table, with Yates' correction for 2 x 2 tables.

    Rows with a null ``level_name`` are excluded. The statistic is null if either column total is zero. Both cells of a
    level deviate equally from their expected counts, so each level contributes a single term.
    """
    observed = contingency.selectExpr(
        *keys,
        "IF(level_name IS NULL, 0, n) AS _level_n",
        "IF(level_name IS NULL, 0, n_first) AS _level_first",
    )
    totals = observed.groupBy(*keys).agg(
        *parse_expressions(
            "sum(_level_n) AS n",
            "sum(_level_first) AS n_first",
            "greatest(count_if(_level_n > 0) - 1, 0) AS dof",
        )
    )
    deviation = "greatest(abs(_level_first - double(_level_n) * n_first / n) - IF(dof = 1, 0.5D, 0), 0)"
    term = f"pow({deviation}, 2) * n / _level_n * (1 / n_first + 1 / (n - n_first))"
    return (
        join_lookup(observed, totals, keys, "inner")
        .groupBy(*keys, "n", "n_first", "dof")
        .agg(
            F.expr(
                f"sum(CASE WHEN _level_n > 0 AND n_first > 0 AND n_first < n THEN {term} END) AS chi_square"
            )
        )
    )


def t_tests(
    summary: DataFrame, variables: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Run Student's pooled-variance t-test (first mean minus second) for each variable in materialised ``moments``."""
    is_first_group = F.expr("group_label") == resolve_two_groups(summary, groups)[0]
    pooled_stats = (
        summary.unionByName(
            cross_join_values(summary.sparkSession, variable_name=variables),
            allowMissingColumns=True,
        )
        .withColumns(
            {"_first": is_first_group, "_n": F.expr("group_total - n_missing")}
        )
        .groupBy("variable_name")
        .agg(
            *parse_expressions(
                "coalesce(sum(_n) FILTER (WHERE _first), 0) AS n_first",
                "coalesce(sum(_n) FILTER (WHERE NOT _first), 0) AS n_second",
                "sum(IF(_first, mean_value, -mean_value)) AS _difference",
                "sum((_n - 1) * std_value * std_value) AS _squares",
            )
        )
    )
    dof = "CASE WHEN n_first > 0 AND n_second > 0 AND _squares > 0 THEN n_first + n_second - 2 END"
    t_statistic = "CASE WHEN dof > 0 THEN _difference / sqrt(_squares / dof * (1 / n_first + 1 / n_second)) END"
    return (
        pooled_stats.selectExpr("*", f"{dof} AS dof")
        .selectExpr(
            "variable_name",
            "n_first",
            "n_second",
            f"{t_statistic} AS t_statistic",
            "dof",
        )
        .withColumn("p_value", student_t_p_value("t_statistic", "dof"))
    )


def screen_conditions(
    cohort: DataFrame,
    variables: Sequence[str],
    date_format: str = ISO_DATE,
    missing_markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Compute Pearson's chi-square for each condition (ever recorded) against each variable, in one cohort scan."""
    require_columns(cohort, variables, "the cohort")
    case_flags = has_record_flags(cohort, date_format)
    values = [missing_as_null(name, missing_markers) for name in variables]
    case_counts_sql = ", ".join(f"sum(int({flag}))" for flag in case_flags)
    counts = materialise(
        cohort.withColumns(case_flags)
        .select(*case_flags, _unpivot(values, "level_name"))
        .groupBy("_variable", "level_name")
        .agg(
            *parse_expressions(
                "count(*) AS n",
                f"CAST(array({case_counts_sql}) AS ARRAY<BIGINT>) AS _cases",
            )
        )
    )
    contingency = (
        _with_variable_names(counts, variables)
        .selectExpr("*", "posexplode(_cases) AS (_condition, n_first)")
        .withColumn(
            "condition_name", get_name_by_index(condition_columns(cohort), "_condition")
        )
    )
    return pearson_statistic(
        contingency, ["condition_name", "variable_name"]
    ).withColumnRenamed("n_first", "n_cases")


def group_label(cohort: DataFrame, group_column: str | None) -> Column:
    """Return the ``group_label`` column, which is '' for all rows if there is no group column."""
    columns = [] if group_column is None else [group_column]
    require_columns(cohort, columns, "the cohort")
    return stratum_label(*columns).alias("group_label")


def _unpivot_numeric(
    cohort: DataFrame, variables: Sequence[str], group_column: str | None
) -> DataFrame:
    require_columns(cohort, variables, "the cohort")
    return cohort.select(
        group_label(cohort, group_column),
        _unpivot([parse_finite_double(name) for name in variables], "value"),
    )


def _unpivot(values: Sequence[Column], name: str) -> Column:
    """Unpivot the values with their index in ``_variable``, since an integer is a cheaper grouping key than a name."""
    return F.posexplode(F.array(*values)).alias("_variable", name)


def _with_variable_names(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "variable_name", get_name_by_index(variables, "_variable")
    ).drop("_variable")
