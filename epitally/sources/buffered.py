"""Buffering for loads that are small relative to a bucketed table but touch nearly every bucket.

Daily corrections are a typical case: merging them immediately would rewrite the whole cohort. They are instead buffered
in a change log until enough accumulate to justify a rewrite. Until then they are merged on read, without shuffling the
buckets.
"""

from pyspark.sql import DataFrame

from epitally.joins import estimate_size_bytes
from epitally.sources.keyed import MergeFunction, BucketedTable
from epitally.sources.parts import (
    PARTITION_COLUMN,
    Commit,
    PartitionedTable,
    compaction_tiers,
)
from epitally.sources.tables import write_parquet

REWRITE_RATIO = 20.0


class BufferedTable:
    """A stored ``table`` with a log of pending changes under ``root``.

    Buckets are rewritten only if their size is at most ``rewrite_ratio`` times that of the changes merged into them.
    ``merge_fn`` is as in ``BucketedTable.merge``, and must be order-independent and idempotent. This makes an
    interruption between merging changes and clearing them from the log harmless.
    """

    def __init__(
        self,
        table: BucketedTable,
        root: str,
        merge_fn: MergeFunction,
        rewrite_ratio: float = REWRITE_RATIO,
    ) -> None:
        self._table = table
        self._log = PartitionedTable(table.parts.spark, root)
        self._combine = merge_fn
        self._ratio = rewrite_ratio

    def add(self, changes_df: DataFrame) -> None:
        """Atomically add a materialised table of changes."""
        affected_buckets_df = self._table.rows_near(changes_df)
        size_bytes = estimate_size_bytes(changes_df)
        pending_commit = self._waiting()
        # Reject incompatible changes now rather than at read time.
        self._combine(affected_buckets_df, changes_df)
        changes_df = self._table.conformed(changes_df)
        if self._is_worth(affected_buckets_df, size_bytes):
            self._table.merge(changes_df, self._combine)
        elif pending_commit and self._is_worth(
            self._table.rows(),
            size_bytes + estimate_size_bytes(self._log.read(pending_commit)),
        ):
            self._settle(
                pending_commit, changes_df.unionByName(self._log.read(pending_commit))
            )
        else:
            self._set_aside(changes_df)

    def rows(self) -> DataFrame:
        """Return the table with all changes applied. Only pending changes are shuffled."""
        # Read the log first, so that a concurrent merge causes changes to be applied twice rather than missed.
        pending_commit = self._waiting()
        return (
            self._table.merged(self._log.read(pending_commit), self._combine)
            if pending_commit
            else self._table.rows()
        )

    def settle(self) -> None:
        """Merge all pending changes, regardless of size, so that reads are plain scans again."""
        if pending_commit := self._waiting():
            self._settle(pending_commit, self._log.read(pending_commit))

    def _waiting(self) -> Commit | None:
        commit = self._log.latest()
        return commit if commit and commit.loads else None

    def _is_worth(self, target_df: DataFrame, changed_bytes: int) -> bool:
        return estimate_size_bytes(target_df) <= self._ratio * changed_bytes

    def _settle(self, pending_commit: Commit, changes_df: DataFrame) -> None:
        self._table.merge(changes_df, self._combine)
        self._log.load(
            pending_commit,
            pending_commit.schema,
            lambda path: None,
            pending_commit.loads,
        )

    def _set_aside(self, changes_df: DataFrame) -> None:
        previous_commit = self._log.latest()
        log_partitions = previous_commit.loads if previous_commit else {}
        partition_id = max(map(int, log_partitions), default=0) + 1
        to_compact = [
            partition
            for partition in log_partitions
            if int(partition) not in compaction_tiers(partition_id)
        ]
        df = (
            changes_df.unionByName(self._log.read(previous_commit, to_compact)).hint(
                "rebalance"
            )
            if to_compact
            else changes_df
        )
        self._log.load(
            previous_commit,
            df.schema,
            lambda path: write_parquet(df, f"{path}/{PARTITION_COLUMN}={partition_id}"),
            to_compact,
        )
