"""Helpers for reading and losslessly writing Parquet and CSV tables, and for materialising intermediate results."""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.functions.columns import quote_identifier
from epitally.joins import estimate_size_bytes
from epitally.sources import folders

CSV = "csv"
PARQUET = "parquet"

# Materialises a DataFrame and returns the stored copy.
Store = Callable[[DataFrame], DataFrame]

# RFC 4180 quoting with no trimming. Null is written as an empty field and the empty string as "".
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so CSV files are not splittable. Keep each one small enough for a single task.
_ROWS_PER_CSV_FILE = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.{PARQUET}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    path = table_path(data_dir, name)
    require_path(spark, path, f"table {name}")
    return spark.read.parquet(path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if the path does not exist."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")


def get_file_extension(spark: SparkSession, path: str) -> str:
    """Return the path's lowercase extension if it is CSV or Parquet, otherwise that of its first data file."""
    extension = _parse_extension(path)
    return (
        extension
        if extension in (CSV, PARQUET)
        else _parse_extension(folders.find_first_data_file(spark, path) or "")
    )


def detect_table_format(spark: SparkSession, path: str) -> str:
    """Return 'csv' or 'parquet', or raise ``ValueError`` for any other format."""
    require_path(spark, path, "input")
    extension = get_file_extension(spark, path)
    if extension not in (CSV, PARQUET):
        raise ValueError(f"{path} is neither CSV nor Parquet")
    return extension


def write_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the stored copy."""
    _replacing(table, partition_by).parquet(path)
    return _restore_column_order(
        table, table.sparkSession.read.schema(table.schema).parquet(path)
    )


def write_csv(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), header: bool = True
) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and return the stored copy. By default, each file has a header."""
    writer = _replacing(table, partition_by).options(
        **_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE
    )
    writer.csv(path, header=header, lineSep="\n")
    return _restore_column_order(
        table, read_csv(table.sparkSession, path, table.schema, header)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Losslessly read a table written by ``write_csv``. Without a schema, all columns are strings."""
    # Spark reads "" as null by default, so set nullValue to a sentinel that does not occur in the data.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema=schema, header=header)


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals and generator expressions."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def cross_join_values(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Return the Cartesian product of small value lists, e.g. the keys that a result must always contain."""
    df = single_row(spark)
    for name, column_values in values.items():
        array = (
            F.lit(list(column_values))
            if column_values
            else F.expr("CAST(array() AS ARRAY<STRING>)")
        )
        df = df.withColumn(name, F.explode(array))
    return df


def materialise(table: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint directory, for plans that use it several times.

    The stored copy survives executor loss and gives Spark accurate size statistics for choosing a join strategy.
    """
    return write_parquet(table, folders.new_scratch_path(table.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialise`` whose tables are deleted when the block exits."""
    folder = folders.WorkFolder(
        spark, folders.scratch_folder(spark).path, uuid.uuid4().hex
    )
    try:
        yield lambda table: write_parquet(table, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


def files_signature(spark: SparkSession, path: str | list[str]) -> str:
    """Return a hash that changes when a file under ``path`` is added, removed or rewritten. Reads only metadata."""
    if isinstance(path, str) and folders.is_file(spark, path):
        return fingerprint(folders.get_file_metadata(spark, path))
    return str(
        _files(spark, path)
        .agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))"))
        .first()[0]
    )


def table_signature(spark: SparkSession, path: str) -> str | None:
    """Return a hash that identifies one write of a table, stable across copies, or None if the write is incomplete.

    Spark includes the write job's ID in file names, so the names and total size are sufficient.
    """
    if not folders.exists(spark, f"{path}/_SUCCESS"):
        return None
    files = _files(spark, path)
    return fingerprint(
        sorted(name.rpartition("/")[2] for name in files.inputFiles()),
        estimate_size_bytes(files),
    )


def source_signature(table: DataFrame) -> str:
    """Return the ``files_signature`` of a DataFrame's input files, or an empty string if it has none."""
    files = [unquote(name) for name in table.inputFiles()]
    return (
        files_signature(table.sparkSession, files if len(files) > 1 else files[0])
        if files
        else ""
    )


def fingerprint(*settings: object) -> str:
    """Return a short hash of the settings, used as a cache key for a run's intermediate results."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _replacing(table: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that overwrites all partitions, even if the session uses dynamic partition overwrite."""
    return (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def _parse_extension(path: str) -> str:
    return PurePosixPath(path.removesuffix(".gz")).suffix[1:].lower()


def _restore_column_order(original: DataFrame, stored: DataFrame) -> DataFrame:
    """Restore the original column order, since Spark puts partition columns last on read."""
    return (
        stored
        if stored.columns == original.columns
        else stored.selectExpr(*map(quote_identifier, original.columns))
    )
