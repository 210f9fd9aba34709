"""Build a study report's formatted table of baseline characteristics ("Table 1") for one or two groups."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import parse_expressions
from epitally.functions.formatting import format_count_with_percent, format_decimals
from epitally.functions.labels import MISSING_VALUE_MARKERS
from epitally.operators import describe
from epitally.session import run_concurrently
from epitally.sources.tables import cross_join_values, materialise, single_row

# Maps each output row of a numeric variable to the statistics that it shows.
_NUMERIC_ROWS = {
    "mean std": ("mean_value", "std_value"),
    "median min max": ("median_value", "min_value", "max_value"),
}


@dataclass(frozen=True)
class TableOne:
    """The variables to describe and, for a comparison, the ``group`` column and the order of its two ``groups``."""

    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()
    group: str | None = None
    groups: Sequence[str] = ()
    missing_words: Sequence[str] = MISSING_VALUE_MARKERS
    decimals: int = 2

    def __post_init__(self) -> None:
        if not self.categorical and not self.numeric:
            raise ValueError("the descriptive table needs at least one variable")
        if self.groups and (self.group is None or len(self.groups) != 2):
            raise ValueError(
                "a comparison needs a group column and exactly two of its values"
            )

    def for_cohort(self, cohort: DataFrame) -> "TableOne":
        """Return the layout, inferring ``groups`` from the cohort if ``group`` is set and ``groups`` is empty."""
        if self.group is None or self.groups:
            return self
        return replace(
            self,
            groups=describe.resolve_two_groups(
                cohort.select(describe.group_label(cohort, self.group))
            ),
        )

    @property
    def sides(self) -> dict[str, str]:
        """A mapping from each group's output column prefix to its label."""
        return dict(zip(("first", "second"), self.groups or ("",), strict=False))


def format_table(cohort: DataFrame, layout: TableOne) -> DataFrame:
    """Return one row per variable and level, with ``first_missing`` and ``first_count`` as formatted strings.

    A comparison adds ``second_missing``, ``second_count`` and the variable's ``p_value``. ``leads`` flags the first row
    of each variable.
    """
    layout = layout.for_cohort(cohort)
    jobs = []
    if layout.categorical:
        jobs.append(lambda: materialise(_categorical_rows(cohort, layout)))
    if layout.numeric:
        jobs.append(lambda: materialise(_numeric_rows(cohort, layout)))
    return reduce(DataFrame.unionByName, run_concurrently(cohort.sparkSession, *jobs))


def render_rows(table: DataFrame, layout: TableOne) -> DataFrame:
    """Render the result of ``format_table`` as ordered rows of string cells, starting with the header rows.

    A variable's name, missing counts and p-value appear only on its first row.
    """
    cells = parse_expressions("IF(leads, variable_name, NULL)", "level_name")
    headers: list[list[str | None]] = [["Group", "Subgroup"]]
    for prefix in layout.sides:
        cells += parse_expressions(
            f"IF(leads, {prefix}_missing, NULL)", f"{prefix}_count"
        )
        headers[0] += ["Missing", "Count"]
    if layout.group is not None:
        cells.append(
            F.when(
                F.expr("leads"), format_decimals("p_value", decimals=layout.decimals)
            )
        )
        first, second = layout.groups
        headers = [
            [None, None, f"Group_{first}", None, f"Group_{second}", None, None],
            [*headers[0], "pvalue"],
        ]

    position = F.array_position(
        F.lit([*layout.categorical, *layout.numeric]), F.expr("variable_name")
    )
    body_rows = table.select(
        (position + len(headers)).alias("position"),
        "level_name",
        F.array(*cells).alias("cells"),
    )
    header_rows = single_row(table.sparkSession).select(
        F.posexplode(F.lit(headers)).alias("position", "cells")
    )
    rows = body_rows.unionByName(header_rows, allowMissingColumns=True).orderBy(
        "position", "level_name"
    )
    return rows.selectExpr(*(f"cells[{i}] AS cell_{i}" for i in range(len(cells))))


def _categorical_rows(cohort: DataFrame, layout: TableOne) -> DataFrame:
    counts = describe.level_counts(
        cohort, layout.categorical, layout.group, layout.missing_words
    )
    levels = describe.contingency_table(
        counts, layout.categorical, layout.sides["first"]
    )
    levels = levels.selectExpr("*", "n - n_first AS n_second")
    agg_exprs = ["min(level_name) AS _leading_level"]
    formatted_columns = {}
    for prefix in layout.sides:
        agg_exprs += [
            f"sum(n_{prefix}) AS _{prefix}_rows",
            f"sum(IF(level_name IS NULL, n_{prefix}, 0)) AS _{prefix}_missing",
        ]
        agg_exprs += [
            f"sum(IF(level_name IS NULL, 0, n_{prefix})) AS _{prefix}_recorded"
        ]
        has_rows = F.expr(f"_{prefix}_rows > 0")
        missing = format_count_with_percent(
            f"_{prefix}_missing", f"_{prefix}_rows", layout.decimals
        )
        count = format_count_with_percent(
            f"n_{prefix}", f"_{prefix}_recorded", layout.decimals
        )
        formatted_columns |= {
            f"{prefix}_missing": F.when(has_rows, missing),
            f"{prefix}_count": F.when(has_rows, count),
        }

    variable_stats = levels.groupBy("variable_name").agg(*parse_expressions(*agg_exprs))
    if layout.group is not None:
        tests = describe.chi_square_tests(counts, layout.categorical, layout.groups)
        variable_stats = variable_stats.join(
            tests.select("variable_name", "p_value"), "variable_name"
        )
    # Safe to broadcast: there is one row per variable in the layout.
    rows = levels.filter("level_name IS NOT NULL").join(
        F.broadcast(variable_stats), "variable_name"
    )
    return _result_columns(
        rows.withColumns(
            {**formatted_columns, "leads": F.expr("level_name = _leading_level")}
        ),
        layout,
    )


def _numeric_rows(cohort: DataFrame, layout: TableOne) -> DataFrame:
    summary = materialise(
        describe.numeric_summary(cohort, layout.numeric, layout.group)
    )
    rows = cross_join_values(cohort.sparkSession, variable_name=layout.numeric)
    if layout.group is not None:
        rows = describe.t_tests(summary, layout.numeric, layout.groups)
    rows = rows.select(
        "*", F.posexplode(F.lit(list(_NUMERIC_ROWS))).alias("_row", "level_name")
    )

    statistics = F.array(
        *(
            format_decimals(*names, decimals=layout.decimals)
            for names in _NUMERIC_ROWS.values()
        )
    )
    missing = format_count_with_percent("n_missing", "group_total", layout.decimals)
    for prefix, label in layout.sides.items():
        group_summary = summary.filter(F.expr("group_label") == label).select(
            "variable_name",
            missing.alias(f"{prefix}_missing"),
            statistics.alias(f"_{prefix}_statistics"),
        )
        rows = rows.join(group_summary, "variable_name", "left").selectExpr(
            "*", f"_{prefix}_statistics[_row] AS {prefix}_count"
        )
    return _result_columns(rows.selectExpr("*", "_row = 0 AS leads"), layout)


def _result_columns(df: DataFrame, layout: TableOne) -> DataFrame:
    formatted_columns = [
        f"{prefix}_{suffix}"
        for prefix in layout.sides
        for suffix in ("missing", "count")
    ]
    return df.selectExpr(
        "variable_name",
        "level_name",
        *formatted_columns,
        *(["p_value"] if layout.groups else []),
        "leads",
    )
