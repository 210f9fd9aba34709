"""Stored cohorts that support corrections, new patients and withdrawals. Write volume scales with the batch size."""

from datetime import date

from pyspark.sql import DataFrame

from epitally.operators import history, versions
from epitally.sources.buffered import REWRITE_RATIO, BufferedTable
from epitally.sources.folders import claim_folder
from epitally.sources.keyed import MergeFunction, BucketedTable, estimate_bucket_count
from epitally.sources.tables import fingerprint, source_signature, temporary_tables


class _BucketedCohort:
    """Base class for cohorts bucketed by patient. By default, ``n_buckets`` is estimated from the source file size.

    A root initialised from different source files is rejected. A batch rewrites only the buckets that contain its
    patients, and is buffered instead if those buckets exceed ``rewrite_ratio`` times the batch size.
    """

    _combine: MergeFunction

    def __init__(
        self,
        original: DataFrame,
        root: str,
        n_buckets: int | None = None,
        rewrite_ratio: float = REWRITE_RATIO,
    ) -> None:
        self.table = BucketedTable(original.sparkSession, root, versions.PATIENT)
        self._loads = BufferedTable(
            self.table, f"{root}/waiting", self._combine, rewrite_ratio
        )
        self._original = original
        self._n_buckets = n_buckets or estimate_bucket_count(original)
        source_fingerprint = fingerprint(
            type(self).__name__, original.columns, source_signature(original)
        )
        claim_folder(original.sparkSession, root, source_fingerprint)

    def settle(self) -> None:
        """Flush buffered batches to their buckets. This does not change results and is worthwhile before many reads."""
        self._loads.settle()


class UpdatedCohort(_BucketedCohort):
    """The cohort as of the latest merge. Before the first merge, it contains the distinct rows of ``original``."""

    _combine = staticmethod(versions.apply_bucketed_updates)

    def merge(self, updates_df: DataFrame) -> None:
        """Merge a batch of updates atomically. Readers see the previous table until the merge completes."""
        if not self.table.exists():
            merged_df = versions.apply_updates(
                versions.as_initial_versions(self._original), updates_df
            )
            self.table.store(
                merged_df.drop("changed"), self._n_buckets, is_shuffled=True
            )
            return
        with temporary_tables(updates_df.sparkSession) as materialise:
            self._loads.add(materialise(versions.latest_updates(updates_df)))

    def patients(self) -> DataFrame:
        """Return one row per current patient, including the ``update_id`` that produced it."""
        if not self.table.exists():
            return versions.current_patients(
                versions.as_initial_versions(
                    versions.deduplicate_patients(self._original)
                )
            )
        return versions.current_patients(self._loads.rows())


class CohortHistory(_BucketedCohort):
    """Patient history at daily granularity (SCD Type 2), so a study can be reproduced as of any date."""

    _combine = staticmethod(history.extend)

    def start(self) -> None:
        """Write the original patient rows as the initial versions, unless the table already exists."""
        if not self.table.exists():
            self.table.store(
                history.build_initial_history(self._original),
                self._n_buckets,
                is_shuffled=True,
            )

    def load(self, updates_df: DataFrame) -> None:
        """Load updates, including late or duplicate ones. Readers see the previous history until the load completes."""
        self.start()
        with temporary_tables(updates_df.sparkSession) as materialise:
            self._loads.add(
                materialise(
                    history.latest_daily_updates(updates_df, self._original.columns)
                )
            )

    def versions(self) -> DataFrame:
        """Return every version with its ``version_no``, ``valid_from`` (inclusive) and ``valid_to`` (exclusive)."""
        return self._loads.rows().drop("recorded_at")

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return the cohort as known at the end of a date, with its original columns and without withdrawn patients."""
        return history.as_of(self._loads.rows(), as_of_date)

    def changes_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the patients added, withdrawn or corrected between two end-of-day snapshots."""
        return history.changes_between(self._loads.rows(), start_date, end_date)
