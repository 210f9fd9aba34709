"""Lookup files: moved practices, deprivation scores, the condition map and the standard population."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from epitally.sources import tables


@dataclass(frozen=True)
class LookupFile:
    """A Parquet table, or delimited text with a header.

    ``columns`` maps column names to zero-based positions, for files whose headers differ from the expected names.
    """

    path: str
    delimiter: str = ","
    columns: Mapping[str, int] = field(default_factory=dict)


def read_lookup(spark: SparkSession, source: LookupFile) -> DataFrame:
    """Read a lookup and normalise its headers to snake case, so 'Paper Short Name' becomes ``paper_short_name``.

    If the file has no ``line_no`` column, add one that sorts in read order.
    """
    tables.require_path(spark, source.path, "lookup")
    if tables.get_file_extension(spark, source.path) == tables.PARQUET:
        df = spark.read.parquet(source.path)
    else:
        df = spark.read.csv(source.path, sep=source.delimiter, header=True, escape='"')

    column_names = [re.sub(r"\s+", "_", name.strip().lower()) for name in df.columns]
    for name, position in source.columns.items():
        if position >= len(column_names):
            raise ValueError(f"{source.path} has no column at position {position}")
        column_names[position] = name
    if "line_no" in column_names:
        return df.toDF(*column_names)
    row_order_sql = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row)"
    return df.selectExpr("*", row_order_sql).toDF(*column_names, "line_no")


def read_census(spark: SparkSession, source: LookupFile) -> DataFrame:
    """Read the standard population, accepting 'Count' as an alias for the ``headcount`` column."""
    return read_lookup(spark, source).withColumnRenamed("count", "headcount")
