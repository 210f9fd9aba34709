"""Streaming ingestion into a cohort table. Each micro-batch is committed exactly once, even across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epitally.operators import versions
from epitally.session import clone_session
from epitally.sources import folders
from epitally.sources.outputs import OutputFolder
from epitally.streaming.arrivals import Schedule

COHORT = "cohort"

# RocksDB keeps keyed state on executor disks; changelog checkpointing saves only each micro-batch's changes.
_KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state."
    "RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_cohort(
    rows: DataFrame, out: OutputFolder, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Append every row of the stream to the cohort table in ``out``."""
    writer = rows.writeStream.format("parquet").option("path", out.path(COHORT))
    return schedule.start(writer, out.path(f"_progress/{COHORT}"))


def deduplicate_arrivals(
    read_stream: Callable[[SparkSession], DataFrame],
    out: OutputFolder,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append the first row for each patient and drop duplicates, however late they arrive.

    Previously seen patient IDs are kept in the state store. Each micro-batch looks up its IDs there instead of scanning
    the cohort, so its cost does not grow with cohort size. ``read_stream`` receives a session configured for RocksDB.
    """
    rows = read_stream(clone_session(out.spark, _KEYED_STATE))
    return append_to_cohort(rows.dropDuplicates([versions.PATIENT]), out, schedule)


def read_committed_rows(rows: DataFrame, out: OutputFolder) -> DataFrame:
    """Read the rows that the stream has committed to the cohort table so far."""
    if not folders.exists(out.spark, out.path(COHORT)):
        return out.spark.createDataFrame([], rows.schema)
    return out.spark.read.schema(rows.schema).parquet(out.path(COHORT))
