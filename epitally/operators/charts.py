"""Data for trend charts: points, axis ranges and error bars, ready for any plotting tool."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import parse_expressions
from epitally.joins import join_lookup
from epitally.operators.rates import CI_COLUMNS, RATE_KEY
from epitally.sources.tables import materialise

CHART_KEY = ("set_name", "metric", "condition_name", "group_name")

# The y-axis is padded beyond the most extreme rate by that rate divided by this value.
_HEADROOM_DIVISOR = 6.5


def build_chart_series(rate_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the points of one chart per named rate table, metric, condition and group, sorted for plotting.

    ``y_min`` and ``y_max`` are the y-axis limits; ``error_plus`` and ``error_minus`` are the error bar lengths, clipped
    to those limits. Rows with a null rate are dropped first, so a suppressed rate cannot leak through the axis range.
    """
    labelled_tables = (
        rates.select(F.lit(name).alias("set_name"), *RATE_KEY, "rate", *CI_COLUMNS)
        for name, rates in rate_tables.items()
    )
    points = materialise(
        reduce(DataFrame.unionByName, labelled_tables).filter("rate IS NOT NULL")
    )
    axis_limits = points.groupBy(*CHART_KEY).agg(
        *parse_expressions(
            f"least(min(rate) + min(rate) / {_HEADROOM_DIVISOR}D, 0) AS y_min",
            f"max(rate) + max(rate) / {_HEADROOM_DIVISOR}D AS y_max",
        )
    )
    return (
        join_lookup(points, axis_limits, CHART_KEY, "inner")
        .selectExpr(
            "set_name",
            *RATE_KEY,
            "rate",
            "y_min",
            "y_max",
            "least(upper_ci, y_max) - rate AS error_plus",
            "rate - greatest(lower_ci, y_min) AS error_minus",
        )
        .orderBy("set_name", *RATE_KEY)
    )
