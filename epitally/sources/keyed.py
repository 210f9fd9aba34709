"""A table bucketed by a key, such as a patient ID.

Reading or replacing the rows of a few keys touches only their buckets. Because the bucketing is registered with Spark,
joins and windows on the key do not shuffle the table.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epitally.functions.columns import (
    column,
    has_column,
    quote_identifier,
    require_columns,
)
from epitally.joins import estimate_size_bytes
from epitally.session import get_shuffle_partitions
from epitally.sources.folders import qualify_path
from epitally.sources.parts import (
    LOAD_COLUMN,
    PARTITION_COLUMN,
    Commit,
    PartitionedTable,
)
from epitally.sources.tables import fingerprint

BUCKET_BYTES = 128 << 20
MIN_BUCKETS = 16

# Spark's own limit, unless spark.sql.sources.bucketing.maxBuckets is raised.
MAX_BUCKETS = 100_000

_PARTITIONS_PER_STATEMENT = 1_000

# Takes the existing rows and their changes, and returns the merged rows for each key.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def estimate_bucket_count(source_df: DataFrame) -> int:
    """Estimate a suitable bucket count from the size of the source files.

    The count is a multiple of the session's shuffle partitions, so a shuffle by the key keeps each bucket in one task.
    """
    n_partitions = min(get_shuffle_partitions(source_df.sparkSession), MAX_BUCKETS)
    target_buckets = max(
        MIN_BUCKETS,
        estimate_size_bytes(source_df) / BUCKET_BYTES if source_df.inputFiles() else 0,
    )
    return n_partitions * min(
        math.ceil(target_buckets / n_partitions), MAX_BUCKETS // n_partitions
    )


class BucketedTable:
    """A bucketed table stored under ``root``. Each bucket is a partition of a ``PartitionedTable``, sorted by the key.

    Each bucket is written by a single task, so no key should be so skewed that its rows do not fit in one bucket.
    """

    def __init__(self, spark: SparkSession, root: str, key: str) -> None:
        self.parts = PartitionedTable(spark, root)
        self._spark = spark
        self._key = key

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.parts.latest() is not None

    def store(self, df: DataFrame, n_buckets: int, is_shuffled: bool = False) -> None:
        """Overwrite the table. Set ``is_shuffled`` if ``df`` was just shuffled by the key, to avoid a redundant shuffle."""
        require_columns(df, [self._key], "the table")
        previous_commit = self.parts.latest()
        if not is_shuffled or n_buckets % get_shuffle_partitions(self._spark):
            df = df.repartition(n_buckets, column(self._key))
        write_fn = partial(self._write, df, n_buckets)
        self.parts.load(
            previous_commit,
            df.schema,
            write_fn,
            previous_commit.loads if previous_commit else (),
            {"n_buckets": n_buckets},
        )

    def rows(self) -> DataFrame:
        """Read all rows as a plain scan."""
        return self.parts.read(self.parts.require_latest())

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``keys_df`` hash to."""
        commit = self.parts.require_latest()
        return self.parts.read(
            commit, self._buckets_of(self._typed(keys_df, commit), commit)
        )

    def bucketed(self) -> DataFrame:
        """Read all rows for a join or window on the key. This registers the table's partitions in Spark's catalog."""
        commit = self.parts.require_latest()
        return self._bucketed(commit, list(commit.loads))

    def merge(self, changes_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Rewrite the buckets affected by ``changes_df``, using ``merge_fn`` to merge their rows with the changes.

        ``changes_df`` is read twice and is the only side that is shuffled. ``merge_fn`` must treat keys independently.
        """
        commit = self.parts.require_latest()
        changes_df = self._typed(changes_df, commit)
        n_buckets = commit.notes["n_buckets"]
        if buckets := self._buckets_of(changes_df, commit):
            merged_df = self._combined(commit, buckets, changes_df, merge_fn)
            self.parts.load(
                commit,
                commit.schema,
                partial(self._write, merged_df, n_buckets),
                buckets,
            )

    def merged(self, changes_df: DataFrame, merge_fn: MergeFunction) -> DataFrame:
        """Return the full table as it would be after ``merge``, without writing any data."""
        commit = self.parts.require_latest()
        return self._combined(
            commit, list(commit.loads), self._typed(changes_df, commit), merge_fn
        )

    def conformed(self, changes_df: DataFrame) -> DataFrame:
        """Select the columns of ``changes_df`` that exist in the table and cast them to the table's types."""
        return _conform_to_schema(
            changes_df,
            (
                field
                for field in self.parts.require_latest().schema
                if has_column(changes_df, field.name)
            ),
        )

    def _combined(
        self,
        commit: Commit,
        buckets: Sequence[str],
        changes_df: DataFrame,
        merge_fn: MergeFunction,
    ) -> DataFrame:
        repartitioned_df = changes_df.repartition(
            commit.notes["n_buckets"], column(self._key)
        )
        return _conform_to_schema(
            merge_fn(self._bucketed(commit, buckets), repartitioned_df), commit.schema
        )

    def _typed(self, keys_df: DataFrame, commit: Commit) -> DataFrame:
        """Cast the key to its stored type, because the bucket hash depends on the type."""
        require_columns(keys_df, [self._key], "the table of changes")
        (key_field,) = (
            field for field in commit.schema if field.name.lower() == self._key.lower()
        )
        return keys_df.withColumn(
            key_field.name, column(self._key).cast(key_field.dataType)
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.hash(column(self._key)), F.lit(n_buckets))

    def _buckets_of(self, keys_df: DataFrame, commit: Commit) -> list[str]:
        return [
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket(commit.notes["n_buckets"]))
            .distinct()
            .collect()
        ]

    def _write(self, df: DataFrame, n_buckets: int, path: str) -> None:
        """Write via a temporary external table, since Spark only buckets catalog tables. Dropping it keeps the files."""
        table_name = f"epitally_load_{uuid.uuid4().hex}"
        writer = df.withColumn(
            PARTITION_COLUMN, self._bucket(n_buckets)
        ).write.partitionBy(PARTITION_COLUMN)
        writer = writer.bucketBy(n_buckets, self._key).sortBy(self._key)
        writer.saveAsTable(table_name, "parquet", path=qualify_path(self._spark, path))
        self._spark.sql(f"DROP TABLE {table_name}")

    def _bucketed(self, commit: Commit, buckets: Sequence[str]) -> DataFrame:
        """Read buckets via the catalog. It holds partitions of many commits; partition pruning selects this commit's."""
        location = qualify_path(self._spark, self.parts.data)
        n_buckets = commit.notes["n_buckets"]
        key = quote_identifier(self._key)
        table_name = f"epitally_keyed_{fingerprint(location, commit.schema.simpleString(), key, n_buckets)}"
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({commit.schema.toNullable().toDDL()}) USING parquet
                PARTITIONED BY ({LOAD_COLUMN} STRING, {PARTITION_COLUMN} INT)
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {location!r}"""
        )
        loads = {
            bucket: commit.loads[bucket] for bucket in buckets if bucket in commit.loads
        }
        partition_specs = [
            f"PARTITION ({LOAD_COLUMN} = '{load}', {PARTITION_COLUMN} = {bucket})"
            for bucket, load in loads.items()
        ]
        for start in range(0, len(partition_specs), _PARTITIONS_PER_STATEMENT):
            self._spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs[start:][:_PARTITIONS_PER_STATEMENT])}"
            )
        load_by_bucket = F.split(
            F.lit(",".join(loads.get(str(bucket), "") for bucket in range(n_buckets))),
            ",",
        )
        return _conform_to_schema(
            self._spark.table(table_name).filter(
                F.col(LOAD_COLUMN) == load_by_bucket[F.col(PARTITION_COLUMN)]
            ),
            commit.schema,
        )


def _conform_to_schema(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select the given fields, applying their stored types and metadata."""
    return df.select(
        *(
            column(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in fields
        )
    )
