"""Rate tables that are replaced atomically after each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epitally.design import RateDesign, Strata
from epitally.incremental.corrections import CorrectedCounts
from epitally.operators.counting import CaseCounter
from epitally.sources.folders import claim_folder
from epitally.sources.outputs import OutputFolder
from epitally.sources.publication import Publication
from epitally.sources.snapshots import Snapshots
from epitally.sources.tables import fingerprint
from epitally.streaming.arrivals import Schedule

_RATES = "rates"


class RunningRates:
    """A stored table that ``build_table`` recomputes from the counts whenever they change.

    Its versions are stored under ``name``. If ``published_as`` or ``view`` is set, they are written as releases of a
    ``Publication``, and the optional catalog ``view`` tracks the latest one. The query's checkpoint and its uncensored
    state are stored separately.
    """

    def __init__(
        self,
        out: OutputFolder,
        name: str,
        build_table: Callable[[DataFrame], DataFrame],
        published_as: str | None = None,
        view: str | None = None,
    ) -> None:
        self._progress = out.path(f"_progress/{name}")
        self._present = build_table
        self._table = published_as or _RATES
        self._snapshots = Snapshots(out.spark, out.path(name))
        if published_as or view:
            self._snapshots = Publication(
                out, name, {view: self._table} if view else None
            )

    def follow_cohort(
        self,
        rows: DataFrame,
        design: RateDesign,
        strata: Strata,
        schedule: Schedule = Schedule(),
    ) -> StreamingQuery:
        """Aggregate a stream of cohort rows, counting each row exactly once.

        The state holds one aggregate row per cell and condition, so it does not grow with the number of patients.
        """
        counter = CaseCounter(rows, design)
        claim_folder(
            rows.sparkSession,
            self._progress,
            fingerprint(design, counter.conditions, strata.columns),
        )
        writer = counter.tally(rows, strata.columns).writeStream.outputMode("complete")
        writer = writer.foreachBatch(
            lambda aggregated_df, _: self.replace(counter.finish(aggregated_df, strata))
        )
        return schedule.start(writer, self._progress)

    def follow_updates(
        self,
        updates: DataFrame,
        counts: CorrectedCounts,
        schedule: Schedule = Schedule(),
    ) -> StreamingQuery:
        """Apply a stream of updates to the stored counts. Replaying a micro-batch after a restart is idempotent."""

        def apply_updates(batch_df: DataFrame, _: int) -> None:
            counts.apply(batch_df)
            self.replace(counts.current())

        counts.start()
        if self._snapshots.current() is None:
            self.replace(counts.current())
        return schedule.start(
            updates.writeStream.foreachBatch(apply_updates), self._progress
        )

    def replace(self, counts: DataFrame) -> None:
        """Rebuild the table from ``counts`` and commit it as the current version."""
        with self._snapshots.next_version() as version:
            version.write_parquet(self._table, self._present(counts))

    def current(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._snapshots.require_current().read_parquet(self._table)
