"""The rates stage: computes crude rates in condition batches, so interrupted runs over very wide cohorts can resume."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.design import FollowUp, Grouping, RateDesign, Strata
from epitally.functions.columns import has_column, quote_identifier, require_columns
from epitally.operators.conditions import condition_columns, resolve_conditions
from epitally.operators.counting import count_cases
from epitally.operators.quality import require_parseable_follow_up, unreadable_follow_up
from epitally.operators.rates import build_rate_table
from epitally.operators.sparse import to_sparse
from epitally.session import run_concurrently
from epitally.sources import folders
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import (
    files_signature,
    fingerprint,
    single_row,
    write_parquet,
)
from epitally.study.gather import StoredCohort
from epitally.study.process import report_unparseable_dates
from epitally.study.results import CRUDE
from epitally.study.settings import Batching

logger = logging.getLogger(__name__)

COLUMN_FILES = "condition_batches"
SPARSE_COHORT = "sparse_cohort"
UNREADABLE_FOLLOW_UP = "unreadable_follow_up"

# Work directories of stages this process has started but not finished, keyed by output directory and fingerprint.
_unfinished: dict[tuple[str, str], folders.WorkFolder] = {}


class BatchedCohort:
    """A CSV or Parquet cohort whose conditions are processed in batches.

    ``requested`` lists the conditions, in any form that ``resolve_conditions`` accepts; by default all are used.
    CSV files are parsed once and staged in ``work``. See ``check_files`` for how malformed files are handled.
    """

    def __init__(
        self,
        out: OutputFolder,
        path: str,
        batching: Batching = Batching(),
        requested: Sequence[str] | None = None,
        work: OutputFolder | None = None,
    ) -> None:
        self._out = out
        self._stored = StoredCohort(path, work or OutputFolder(out.spark))
        self._cohort = self._stored.rows
        self._is_sparse = batching.sparse
        self._signature = files_signature(out.spark, path)
        conditions = condition_columns(self._cohort)
        if requested is not None:
            conditions = list(
                dict.fromkeys(resolve_conditions(self._cohort, requested).values())
            )
        self.batches = batching.split(conditions)

    def write_column_files(
        self, groupings: Sequence[Grouping], follow_up: FollowUp = FollowUp()
    ) -> list[DataFrame]:
        """Write one cohort projection per batch, with only the columns its rates need. Return the stored copies.

        This is worthwhile for CSV cohorts or repeated reads. Strata columns missing from the cohort are skipped.
        """
        self._stored.check_files(self._out, follow_up)
        require_columns(self._cohort, follow_up.columns, "the cohort")
        strata = [
            name
            for name in Strata.of_groupings(groupings).columns
            if has_column(self._cohort, name)
        ]
        # The projections are nested under the batch index table, so overwriting the index deletes all earlier ones.
        contents = F.posexplode(
            F.lit([", ".join(batch) for batch in self.batches]).cast("array<string>")
        )
        self._out.write_csv(
            COLUMN_FILES,
            single_row(self._out.spark).select(
                contents.alias("batch_id", "conditions")
            ),
        )

        def write(batch_id: int) -> DataFrame:
            columns = dict.fromkeys(
                [*follow_up.columns, *self.batches[batch_id], *strata]
            )
            stored = self._out.write_parquet(
                _column_file_name(batch_id),
                self._cohort.selectExpr(*map(quote_identifier, columns)),
            )
            folders.create_marker(self._out.spark, self._origin_marker(batch_id))
            return stored

        return run_concurrently(
            self._out.spark,
            *(partial(write, batch_id) for batch_id in range(len(self.batches))),
        )

    def write_crude_rates(
        self, design: RateDesign, groupings: Sequence[Grouping], typed: bool = False
    ) -> DataFrame:
        """Write the crude incidence and prevalence tables, and return the stored rates.

        Unparseable follow-up dates are counted in a report. If the design's follow-up is ``strict``, they fail the
        stage before any rate is written. For ``typed``, see ``RateTables.store``.
        """
        strata = Strata.of_groupings(groupings)
        self._stored.check_files(self._out, design.follow_up)
        require_columns(
            self._cohort, [*design.follow_up.columns, *strata.columns], "the cohort"
        )
        check_follow_up = partial(self._check_follow_up, design.follow_up)
        write_rates = partial(self._write_rates, design, strata, typed)
        if design.follow_up.strict:
            require_parseable_follow_up(check_follow_up(), design.follow_up)
            return write_rates()
        return run_concurrently(self._out.spark, write_rates, check_follow_up)[0]

    def _check_follow_up(self, follow_up: FollowUp) -> dict[str, int]:
        unparseable_counts = unreadable_follow_up(self._cohort, follow_up)
        report_unparseable_dates(self._out, unparseable_counts, UNREADABLE_FOLLOW_UP)
        return unparseable_counts

    def _write_rates(
        self, design: RateDesign, strata: Strata, typed: bool
    ) -> DataFrame:
        """Write the rates, checkpointing each batch's counts in a work directory keyed by settings and input files.

        A restarted stage resumes from that directory and deletes it once the tables are complete. If the directory
        belongs to another process, its completed batches are reused and it is left in place with a warning.
        """
        if self._is_sparse:
            self._write_sparse(design.follow_up)
        if len(self.batches) <= 1:
            return CRUDE.store(
                self._out,
                build_rate_table(self._count(0, design, strata), strata, design.scale),
                typed,
            )

        spark, root = self._out.spark, self._out.root
        prefix = (
            f"_batches_{fingerprint(self._signature, self.batches, design, strata)}"
        )
        attempts = [
            name
            for name in folders.list_child_names(spark, root)
            if name.startswith(prefix)
        ]
        if (root, prefix) not in _unfinished:
            _unfinished[root, prefix] = folders.WorkFolder(
                spark, root, f"{prefix}_{uuid.uuid4().hex[:8]}"
            )
        work = _unfinished[root, prefix]

        def get_counts(batch_id: int) -> DataFrame:
            for attempt in attempts:
                if self._out.has(f"{attempt}/batch_{batch_id}"):
                    logger.info(
                        "batch %d is taken over from %s",
                        batch_id,
                        self._out.path(attempt),
                    )
                    return self._out.read_parquet(f"{attempt}/batch_{batch_id}")
            return write_parquet(
                self._count(batch_id, design, strata), f"{work.path}/batch_{batch_id}"
            )

        batch_dfs = run_concurrently(
            spark,
            *(partial(get_counts, batch_id) for batch_id in range(len(self.batches))),
        )
        stored = CRUDE.store(
            self._out,
            build_rate_table(
                reduce(DataFrame.unionByName, batch_dfs), strata, design.scale
            ),
            typed,
        )
        _unfinished.pop((root, prefix)).remove()
        for path in sorted(set(map(self._out.path, attempts)) - {work.path}):
            logger.warning(
                "%s was left by a stopped process and is no longer needed; it may be removed",
                path,
            )
        return stored

    def _write_sparse(self, follow_up: FollowUp) -> None:
        """Write the sparse cohort if needed. Any design can reuse it until the input files or date format change."""
        marker_path = f"{self._out.path(SPARSE_COHORT)}/_FROM_{fingerprint(self._signature, follow_up)}"
        if not folders.exists(self._out.spark, marker_path):
            self._out.write_parquet(SPARSE_COHORT, to_sparse(self._cohort, follow_up))
            folders.create_marker(self._out.spark, marker_path)

    def _count(self, batch_id: int, design: RateDesign, strata: Strata) -> DataFrame:
        conditions = self.batches[batch_id] if self.batches else []
        source_df = self._cohort
        if self._is_sparse:
            source_df = self._out.read_parquet(SPARSE_COHORT)
        elif folders.exists(self._out.spark, self._origin_marker(batch_id)):
            pruned_df = self._out.read_parquet(_column_file_name(batch_id))
            if all(
                has_column(pruned_df, name)
                for name in (*design.follow_up.columns, *conditions, *strata.columns)
            ):
                source_df = pruned_df
        return count_cases(source_df, replace(design, conditions=conditions), strata)

    def _origin_marker(self, batch_id: int) -> str:
        """Return the path of the marker showing that a batch's projection was built from the current cohort files."""
        return f"{self._out.path(_column_file_name(batch_id))}/_FROM_{self._signature}"


def _column_file_name(batch_id: int) -> str:
    return f"{COLUMN_FILES}/batch_{batch_id}"
