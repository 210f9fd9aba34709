"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import re
import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from epitally import joins
from epitally.incremental.corrections import CorrectedCounts
from epitally.operators.rates import build_rate_table
from epitally.plans import standard, streams, streams_sql
from epitally.sources.extracts import read_extract
from epitally.streaming import intake
from epitally.streaming.arrivals import read_arrivals
from epitally.streaming.running_rates import RunningRates
from tests.support import assert_same_table, run_sql

STREAMED_TABLES = {
    "stream_incidence": "patients",
    "stream_prevalence": "patients",
    "stream_published_rates": "patients",
    "stream_deduplicated_cohort": "patients",
    "stream_corrected_prevalence": "patient_updates",
    "stream_process_extract": "gold_extract",
}


def assert_stream_matches_sql(spark, name, data_dir, out):
    result_df = getattr(streams, name)(
        spark, str(data_dir), out.root, files_per_batch=1
    )
    assert_same_table(
        result_df, run_sql(getattr(streams_sql, name.upper()), str(data_dir))
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarted_stream_ingests_new_files_regardless_of_mtime(
    spark, awkward_tables, out, tmp_path, name
):
    source_name = f"{STREAMED_TABLES[name]}.parquet"
    data_dir = shutil.copytree(
        awkward_tables, tmp_path / "data", ignore=shutil.ignore_patterns(source_name)
    )
    source_dir = data_dir / source_name
    source_dir.mkdir()
    *late_files, initial_file = sorted(Path(awkward_tables, source_dir.name).iterdir())
    shutil.copy(initial_file, source_dir)
    assert_stream_matches_sql(spark, name, data_dir, out)
    for path in late_files:
        os.utime(shutil.copy(path, source_dir), (1e9, 1e9))
    assert_stream_matches_sql(spark, name, data_dir, out)


@pytest.mark.parametrize("name", ["stream_incidence", "stream_corrected_prevalence"])
def test_written_but_uncommitted_batch_is_counted_exactly_once(
    spark, awkward_tables, out, monkeypatch, name
):
    original_replace = RunningRates.replace
    call_counter = count(1)

    def replace_then_fail(self, counts):
        original_replace(self, counts)
        if next(call_counter) == 2:
            raise OSError("made to fail")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patched.setattr(RunningRates, "replace", replace_then_fail)
        assert_stream_matches_sql(spark, name, awkward_tables, out)
    assert_stream_matches_sql(spark, name, awkward_tables, out)


def test_stream_supports_lookups_too_large_to_broadcast(
    spark, awkward_tables, out, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_stream_matches_sql(spark, "stream_process_extract", awkward_tables, out)
    cohort_df = read_extract(spark, out.path("cohort")).rows
    assert [dtype for name, dtype in cohort_df.dtypes if name.startswith("bd_")] == [
        "date"
    ] * 6


def test_publish_folder_contains_only_current_table_after_restarts(
    spark, awkward_tables, out, tmp_path
):
    data_dir = shutil.copytree(
        awkward_tables,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("patients.parquet"),
    )
    (data_dir / "patients.parquet").mkdir()
    for path in Path(awkward_tables, "patients.parquet").iterdir():
        shutil.copy(path, data_dir / "patients.parquet")
        published_df = streams.stream_published_rates(spark, str(data_dir), out.root)
    files = [
        path for path in Path(out.path("publish")).rglob("[!._]*") if path.is_file()
    ]
    assert {path.suffix for path in files} == {".parquet"}
    assert_same_table(spark.read.parquet(*map(str, files)), published_df)


def test_corrected_rates_are_written_before_first_update(
    spark, small_tables, out, tmp_path
):
    patients_df, updates_df = standard.read_tables(
        spark, small_tables, "patients", "patient_updates"
    )
    counts = CorrectedCounts(
        patients_df, out.path("counts"), standard.MID_YEAR_PREVALENCE
    )
    rates = RunningRates(out, "rates", build_rate_table)
    (tmp_path / "inbox").mkdir()
    rates.follow_updates(
        read_arrivals(spark, str(tmp_path / "inbox"), updates_df.schema), counts
    ).awaitTermination()
    assert rates.current().count() == 16 * 3


def test_replayed_batch_is_deduplicated_by_patient_id_only(
    spark, awkward_tables, out, monkeypatch
):
    queries = []
    original_append = intake.append_to_cohort
    monkeypatch.setattr(
        intake,
        "append_to_cohort",
        lambda *args: queries.append(original_append(*args)) or queries[-1],
    )
    assert_stream_matches_sql(spark, "stream_deduplicated_cohort", awkward_tables, out)
    for last_commit in Path(out.path("_progress/cohort/commits")).glob("*2*"):
        last_commit.unlink()
    assert_stream_matches_sql(spark, "stream_deduplicated_cohort", awkward_tables, out)

    plan = queries[0]._jsq.explainInternal(False)
    state_metrics = [
        progress.stateOperators[0] for progress in queries[0].recentProgress
    ]
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow", plan)
    assert (
        sum(metrics.numRowsUpdated for metrics in state_metrics)
        == state_metrics[-1].numRowsTotal
    )
    assert "rocksdbGetCount" in state_metrics[-1].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
