"""Checkpointing of intermediate tables for multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epitally.llm.arrays import limit_arrow_batch_size
from epitally.sources.tables import materialise, temporary_tables

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Workspace:
    """Materialises DataFrames in the cluster's shared checkpoint folder, where they survive executor loss.

    Use ``store`` for intermediate results that are needed only until the workspace is closed. Use ``keep`` for the
    table backing the operator's result, which lasts as long as the session's scratch folder.
    """

    store: Callable[[DataFrame], DataFrame]
    keep: Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace whose intermediate tables are deleted on exit.

    Storing a table truncates its lineage, so within the block each step's shuffle files are deleted when the step ends.
    """
    limit_arrow_batch_size(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_tables(spark) as store:
            yield Workspace(store, materialise)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
