"""Stored counts maintained incrementally as individual patients are corrected, added or withdrawn."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from epitally.design import WHOLE_COHORT, RateDesign, Strata
from epitally.operators import versions
from epitally.operators.counting import sum_partial_counts, count_cases
from epitally.session import run_concurrently
from epitally.sources import folders
from epitally.sources.keyed import BucketedTable, estimate_bucket_count
from epitally.sources.parts import compaction_tiers
from epitally.sources.snapshots import Snapshots
from epitally.sources.tables import fingerprint, source_signature, temporary_tables

_COUNTS_TABLE = "counts"
_LOADS = "_LOADS_"


class CorrectedCounts:
    """Counts over a cohort's distinct patients, with all updates to date applied.

    The full cohort is counted once. Later batches count only changed patients, weighting the old row -1 and the new row
    +1. Counts are integers, so the result exactly matches a full recomputation. The cohort is never rewritten either:
    it is stored once, bucketed by patient like the history of applied updates, and a batch scans only its own buckets
    in both to find the rows it supersedes. The history length is committed atomically with the counts, which makes
    duplicate or stale updates no-ops. A root initialised with different settings or from different source files is
    rejected.
    """

    def __init__(
        self,
        cohort: DataFrame,
        root: str,
        design: RateDesign,
        strata: Strata = WHOLE_COHORT,
    ) -> None:
        self._spark = cohort.sparkSession
        self._cohort = cohort
        self._by_patient = BucketedTable(
            self._spark, f"{root}/cohort", versions.PATIENT
        )
        self._snapshots = Snapshots(self._spark, root)
        self._root = root
        self._design = design
        self._strata = strata
        folders.claim_folder(
            self._spark,
            root,
            fingerprint(design, strata, cohort.columns, source_signature(cohort)),
        )

    def start(self) -> None:
        """Write the deduplicated cohort and its initial counts, unless a snapshot already exists."""
        if self._snapshots.current() is None:
            patients_df = versions.deduplicate_patients(self._cohort)
            self._by_patient.store(
                patients_df, estimate_bucket_count(self._cohort), is_shuffled=True
            )
            counts_df = count_cases(self._by_patient.rows(), self._design, self._strata)
            with self._snapshots.next_version() as new_snapshot:
                new_snapshot.write_parquet(
                    _COUNTS_TABLE, counts_df.selectExpr("*", "false AS is_correction")
                )
                folders.create_marker(self._spark, new_snapshot.path(f"{_LOADS}0"))

    def apply(self, updates_df: DataFrame) -> None:
        """Apply a batch of updates. Only rows for patients in the batch are shuffled."""
        self.start()
        snapshot = self._snapshots.require_current()
        (marker,) = (
            name
            for name in folders.list_child_names(self._spark, snapshot.root)
            if name.startswith(_LOADS)
        )
        batch_id = int(marker.removeprefix(_LOADS)) + 1
        history = {tier: self._history(tier) for tier in compaction_tiers(batch_id - 1)}
        dfs_to_compact = [
            table.rows()
            for tier, table in history.items()
            if tier not in compaction_tiers(batch_id)
        ]

        with temporary_tables(
            self._spark
        ) as materialise, self._snapshots.next_version() as new_snapshot:
            batch_df = materialise(versions.latest_updates(updates_df))
            lookups = (
                partial(table.rows_near, batch_df)
                for table in (self._by_patient, *history.values())
            )
            original_df, *history_dfs = run_concurrently(self._spark, *lookups)
            existing_df = reduce(
                DataFrame.unionByName,
                history_dfs,
                versions.as_initial_versions(original_df),
            )
            changes_df = materialise(
                versions.build_changelog(
                    versions.filter_by_patients(existing_df, batch_df), batch_df
                )
            )
            new_tier_df = reduce(
                DataFrame.unionByName,
                dfs_to_compact,
                changes_df.filter("changed").drop("changed"),
            )
            counts_df = sum_partial_counts(
                snapshot.read_parquet(_COUNTS_TABLE), self._correction(changes_df)
            )
            run_concurrently(
                self._spark,
                lambda: self._history(batch_id).store(
                    new_tier_df, estimate_bucket_count(new_tier_df)
                ),
                lambda: new_snapshot.write_parquet(_COUNTS_TABLE, counts_df),
            )
            folders.create_marker(self._spark, new_snapshot.path(f"{_LOADS}{batch_id}"))

    def original(self) -> DataFrame:
        """Return the initial counts, before any updates."""
        return self._stored_counts().filter("NOT is_correction").drop("is_correction")

    def current(self) -> DataFrame:
        """Return the current counts, excluding strata with no remaining patients."""
        counts_df = sum_partial_counts(self._stored_counts().drop("is_correction"))
        return counts_df.filter("n_rows > 0") if self._strata.keys else counts_df

    def _correction(self, changes_df: DataFrame) -> DataFrame:
        """Compute count deltas: the counts of the applied updates minus those of the rows they supersede."""
        weighted_df = versions.current_patients(
            changes_df.selectExpr("*", "IF(changed, 1, -1) AS _change")
        )
        deltas_df = count_cases(
            weighted_df, self._design, self._strata, weight="_change"
        )
        return deltas_df.selectExpr("*", "true AS is_correction")

    def _history(self, tier: int) -> BucketedTable:
        return BucketedTable(
            self._spark, f"{self._root}/history/{tier}", versions.PATIENT
        )

    def _stored_counts(self) -> DataFrame:
        return self._snapshots.require_current().read_parquet(_COUNTS_TABLE)
