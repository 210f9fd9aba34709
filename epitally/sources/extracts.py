"""Read a wide patient table from any supported delivery or storage format."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.column_choice import ColumnChoice
from epitally.sources import delivered, tables


class Extract(NamedTuple):
    """An extract's rows and, for CSV input, the reports from its ``ParsedDelivery``."""

    rows: DataFrame
    rejected: DataFrame | None = None
    selected: DataFrame | None = None


def read_extract(
    spark: SparkSession,
    path: str,
    csv_columns: ColumnChoice = ColumnChoice(),
    store: tables.Store = tables.materialise,
) -> Extract:
    """Read CSV files with one record per line, a Parquet table of raw CSV lines, or a Parquet table of parsed rows.

    Other formats are rejected. ``csv_columns`` selects the CSV columns, and ``store`` materialises the parsed data.
    """
    if tables.detect_table_format(spark, path) == tables.CSV:
        return Extract(*delivered.parse_files(spark, path, csv_columns, store))
    df = spark.read.parquet(path)
    if set(delivered.LINE_COLUMNS) <= set(df.columns):
        return Extract(*delivered.parse_delivery(df, csv_columns, store))
    return Extract(df)
