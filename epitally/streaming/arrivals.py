"""Helpers for reading file streams and starting streaming queries."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from epitally.sources import folders


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: run every ``interval`` (e.g. '5 minutes'), or if unset, process the available data and stop."""

    interval: str | None = None

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with the given schema."""
    # By default Spark ignores new files over a week older than the newest, which could skip a copied-in delivery.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)
