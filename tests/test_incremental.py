"""Test that incremental loads are idempotent, independent of order and batching, and unaffected by failed loads."""

import re
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from epitally import joins
from epitally.design import Strata
from epitally.incremental.cohort import UpdatedCohort
from epitally.incremental.corrections import CorrectedCounts
from epitally.incremental.deliveries import DeliveryCounts
from epitally.operators.counting import count_cases
from epitally.plans import standard, updates, updates_sql
from epitally.sources.keyed import BucketedTable
from epitally.sources.tables import read_table
from tests.support import assert_same_table, rows, run_sql, spark_settings

SPARK_FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def patients_and_updates(spark, awkward_tables):
    return standard.read_tables(spark, awkward_tables, "patients", "patient_updates")


def with_task_failure(df):
    """Add a filter that raises an error only when Spark tasks evaluate the DataFrame."""
    return df.filter("assert_true(patient_id < 0, 'made to fail') IS NULL")


def test_reloading_delivery_overwrites_only_its_own_counts(
    spark, patients_and_updates, out
):
    patients = patients_and_updates[0].filter(
        "coalesce(health_region, '') IN ('', 'null')"
    )
    null_df, empty_str_df, null_str_df = (
        patients.filter(f"health_region <=> {v}") for v in ("NULL", "''", "'null'")
    )
    store = DeliveryCounts(
        spark, out.root, standard.YEARLY_INCIDENCE, "health_region", by=("sex",)
    )
    for delivery in (null_df.filter("sex = 'F'"), null_str_df, empty_str_df, null_df):
        store.load(delivery)
    with pytest.raises(SPARK_FAILURES, match="made to fail"):
        store.load(with_task_failure(null_str_df))

    expected = count_cases(
        patients, standard.YEARLY_INCIDENCE, Strata.of_columns("sex")
    )
    assert_same_table(store.totals().select(*expected.columns), expected)
    with pytest.raises(ValueError, match="other settings"):
        DeliveryCounts(
            spark, out.root, standard.MID_YEAR_PREVALENCE, "health_region", by=("sex",)
        )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_merge_is_idempotent_and_order_independent(
    patients_and_updates, awkward_tables, out, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    patients, updates_df = patients_and_updates
    assert (
        UpdatedCohort(patients, out.root).patients().count()
        == patients.distinct().count()
    )
    for batch_filter in (
        "day(recorded_at) = 3",
        "day(recorded_at) < 3",
        "update_id < 100",
    ):
        UpdatedCohort(patients, out.root).merge(updates_df.filter(batch_filter))
    with pytest.raises(SPARK_FAILURES, match="made to fail"):
        UpdatedCohort(patients, out.root).merge(with_task_failure(updates_df))
    assert_same_table(
        UpdatedCohort(patients, out.root).patients(),
        run_sql(updates_sql.UPSERT_COHORT, awkward_tables),
    )


def test_moved_patient_is_removed_from_previous_stratum(patients_and_updates, out):
    patients, updates_df = patients_and_updates
    region_updates = updates_df.filter("health_region = 'New Shore' AND NOT withdrawn")
    update_row = region_updates.join(patients, "patient_id", "left_semi").first()
    cohort = patients.filter(f"patient_id = {update_row.patient_id}")
    counts = CorrectedCounts(
        cohort, out.root, standard.YEARLY_INCIDENCE, Strata.of_columns("health_region")
    )
    counts.apply(updates_df.filter(f"update_id = {update_row.update_id}"))
    assert set(rows(counts.current(), "health_region", "n_rows")) == {("New Shore", 1)}
    assert ("New Shore",) not in rows(counts.original(), "health_region")


def test_refresh_incidence_is_idempotent(spark, awkward_tables, out):
    updates.refresh_incidence(spark, awkward_tables, out.root)
    rerun_df = updates.refresh_incidence(spark, awkward_tables, out.root)
    assert_same_table(rerun_df, run_sql(updates_sql.REFRESH_INCIDENCE, awkward_tables))


def test_rejects_directory_initialised_from_different_cohort(
    spark, small_tables, awkward_tables, out
):
    cohort, other_cohort = (
        read_table(spark, data_dir, "patients")
        for data_dir in (small_tables, awkward_tables)
    )
    for name, open_store in (
        ("rows", UpdatedCohort),
        ("counts", partial(CorrectedCounts, design=standard.BOTH_METRICS)),
    ):
        open_store(cohort, out.path(name))
        with pytest.raises(ValueError, match="another cohort"):
            open_store(other_cohort, out.path(name))


def test_small_batch_does_not_shuffle_cohort_or_large_history(
    spark, medium_tables, out, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)
    patients, updates_df = standard.read_tables(
        spark, medium_tables, "patients", "patient_updates"
    )
    counts = CorrectedCounts(patients, out.root, standard.MID_YEAR_PREVALENCE)
    counts.apply(updates_df.filter("update_id % 400 > 0"))
    assert not joins.can_broadcast(
        BucketedTable(spark, out.path("history/1"), "patient_id").rows()
    )
    written_plans.clear()
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts.apply(updates_df.filter("update_id % 400 = 0"))

    (lookup_plan,) = (plan for plan in written_plans if "/cohort/data/" in plan)
    *above_scans, _ = re.split(r"FileScan.*(?:/cohort/data/|/history/1)", lookup_plan)
    assert len(above_scans) == 2
    assert all(
        "BroadcastHashJoin" in fragment.rpartition("Exchange hashpartitioning")[2]
        for fragment in above_scans
    )
