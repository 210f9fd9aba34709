"""Distributed quantiles and histograms for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import parse_expressions, quote_identifier
from epitally.joins import join_lookup
from epitally.sources.tables import materialise


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's value count ``n`` and one column per quantile p, interpolated at rank ``p * (n - 1)``.

    Rows are pre-aggregated to value counts, then range-partitioned so that partitions are evenly sized regardless of
    skew. Partition totals identify the few partitions that contain a target rank, and only those are ranked, so no
    task has to hold a whole group. The ``group_by`` columns must not be null.
    """
    keys = [quote_identifier(name) for name in group_by]
    keys_sql = ", ".join(keys)
    partitioned = materialise(
        _value_counts(df, keys, value_col)
        .repartitionByRange(*keys, "_value")
        .selectExpr("*", "spark_partition_id() AS _slice")
    )
    target_ranks = {name: f"{float(p)!r}D * (n - 1)" for name, p in quantiles.items()}
    contains_target_rank = " OR ".join(
        f"(ceil({rank}) >= _before AND floor({rank}) < _before + _size)"
        for rank in target_ranks.values()
    )
    target_partitions = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.expr("sum(_count) AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {keys_sql} ORDER BY _slice) - _size AS _before",
            f"sum(_size) OVER (PARTITION BY {keys_sql}) AS n",
        )
        .filter(contains_target_rank)
    )
    ranked = partitioned.join(target_partitions, [*group_by, "_slice"]).selectExpr(
        "*",
        f"_before + sum(_count) OVER (PARTITION BY {keys_sql}, _slice ORDER BY _value) - 1 AS _last_rank",
    )

    def build_interpolation_sql(rank: str) -> str:
        low, high = (
            f"min(_value) FILTER (WHERE _last_rank >= {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"({rank} - floor({rank}))"
        return (
            f"IF({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
        )

    agg_exprs = (
        f"{build_interpolation_sql(rank)} AS {quote_identifier(name)}"
        for name, rank in target_ranks.items()
    )
    return ranked.groupBy(*keys, "n").agg(*parse_expressions(*agg_exprs))


def approximate_quartiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute each group's exact ``n``, ``min`` and ``max`` and its approximate ``q1``, ``median`` and ``q3``.

    Uses a single pass and a mergeable sketch with relative error ``rank_error``, for when there are too many groups or
    rows to rank.
    """
    keys = [quote_identifier(name) for name in group_by]
    value_sql = quote_identifier(value_col)
    quartiles = f"percentile_approx({value_sql}, array(0.25, 0.5, 0.75), {round(1 / rank_error)}) AS _quartiles"
    return (
        df.filter(f"{value_sql} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *parse_expressions(
                "count(*) AS n",
                f"min({value_sql}) AS min",
                f"max({value_sql}) AS max",
                quartiles,
            )
        )
        .selectExpr(
            *keys,
            "n",
            "min",
            "_quartiles[0] AS q1",
            "_quartiles[1] AS median",
            "_quartiles[2] AS q3",
            "max",
        )
    )


def histogram(
    df: DataFrame,
    chart_cols: Sequence[str],
    series_cols: Sequence[str],
    value_col: str,
    bins: int = 30,
) -> DataFrame:
    """Count values in equal-width bins. All series in a chart share the same range and bin edges.

    The maximum value falls in the last bin, and empty bins are omitted.
    """
    chart_keys = [quote_identifier(name) for name in chart_cols]
    keys = [*chart_keys, *map(quote_identifier, series_cols)]
    counts = materialise(_value_counts(df, keys, value_col))
    ranges = counts.groupBy(*chart_keys).agg(
        *parse_expressions("min(_value) AS _low", "max(_value) - min(_value) AS _range")
    )
    bin_no = f"IF(_range = 0, 0, least(int({bins:d}D * (_value - _low) / _range), {bins - 1:d})) AS bin_no"
    return (
        join_lookup(counts, ranges, chart_cols, "inner")
        .selectExpr("*", bin_no)
        .groupBy(*keys, "bin_no", "_low", "_range")
        .agg(F.expr("sum(_count) AS n"))
        .selectExpr(
            *keys,
            "bin_no",
            f"_low + bin_no * double(_range) / {bins:d} AS bin_start",
            f"_low + (bin_no + 1) * double(_range) / {bins:d} AS bin_end",
            "n",
        )
    )


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    values = df.selectExpr(*keys, f"{quote_identifier(value_col)} AS _value")
    # Drop nulls by filtering on the count: filtering on the value would make Spark evaluate it twice per row.
    return (
        values.groupBy(*keys, "_value")
        .agg(F.expr("count(_value) AS _count"))
        .filter("_count > 0")
    )
