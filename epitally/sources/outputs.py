"""Output folders for job and study results."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.columns import quote_identifier, require_columns
from epitally.sources import folders, tables


class OutputFolder:
    """Named tables under one root path. Writing a table overwrites only that table.

    The root defaults to a new folder in the cluster's shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else folders.new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker; partial output from an interrupted run does not count."""
        return folders.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        return tables.write_parquet(df, self.path(name), partition_by)

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a CSV table and return a DataFrame backed by the written files."""
        return tables.write_csv(df, self.path(name), partition_by)

    def write_sheet(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame that already contains its header rows as CSV, preserving row order."""
        tables.write_csv(df, self.path(name), header=False)

    def read_parquet(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(self.finished_path(name))

    def read_csv(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read the given columns of a CSV table by header name and cast them to the given types."""
        path = self.finished_path(name)
        # An empty partitioned table has no data files, so there is no header to read.
        has_header = folders.find_first_data_file(self.spark, path) is not None
        string_schema = ", ".join(
            f"{quote_identifier(field)} STRING" for field in column_types
        )
        df = tables.read_csv(self.spark, path, None if has_header else string_schema)
        require_columns(df, column_types, f"the table at {path}")
        cast_exprs = (
            f"CAST({quote_identifier(field)} AS {data_type}) AS {quote_identifier(field)}"
            for field, data_type in column_types.items()
        )
        return df.selectExpr(*cast_exprs)

    def finished_path(self, name: str) -> str:
        """Return the path of the named table; raise if it is missing or incomplete."""
        if not self.has(name):
            raise FileNotFoundError(
                f"no finished table at {self.path(name)}; run the stage that writes it first"
            )
        return self.path(name)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[OutputFolder]:
    """Yield a new folder in the cluster's shared checkpoint folder and delete it on exit."""
    folder = folders.WorkFolder(
        spark, folders.scratch_folder(spark).path, uuid.uuid4().hex
    )
    try:
        yield OutputFolder(spark, folder.path)
    finally:
        folder.remove()
