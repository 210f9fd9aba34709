"""Test patient deduplication on tables too large to sort within their input partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.incremental.cohort import UpdatedCohort
from epitally.operators import versions
from epitally.plans import standard, updates_sql
from tests.support import assert_same_table, physical_plan, rows, run_sql


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(versions, "SORTED_IN_PLACE_BYTES", 0, raising=False)
    monkeypatch.setattr(versions, "VALUES_PER_TASK", 2_000, raising=False)


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("n_patients", [10_000, 30_000])
def test_sort_partition_size_stays_bounded_as_cohort_grows(spark, out, n_patients):
    cohort = spark.range(n_patients + 100).selectExpr(
        f"id % {n_patients} AS patient_id", "'F' AS sex"
    )
    deduplicated_df = versions.deduplicate_patients(out.write_parquet("cohort", cohort))
    assert "Sort" not in physical_plan(deduplicated_df).partition("Exchange")[2]
    assert rows(deduplicated_df) == [
        (patient_id, "F") for patient_id in range(n_patients)
    ]
    assert get_max_partition_rows(deduplicated_df) < 1_100


def test_skewed_keys_are_partially_deduplicated_before_shuffle(spark, out):
    id_expr = "CASE WHEN id < 10000 THEN id WHEN id % 2 = 0 THEN 7 END AS patient_id"
    updates_df = spark.range(16_000).selectExpr(
        id_expr, "id AS update_id", "id % 10 AS recorded_at"
    )
    latest_df = versions.latest_updates(out.write_parquet("updates", updates_df))
    expected = [(None, 15_999), *((n, 15_998 if n == 7 else n) for n in range(10_000))]
    _, unskewed_plan, skewed_plan = physical_plan(latest_df).split("Exchange")
    assert "FileScan" in unskewed_plan and "Partial" in skewed_plan
    assert rows(latest_df, "patient_id", "update_id") == expected


def test_buckets_written_by_multiple_tasks_merge_updates_without_reshuffling(
    spark, awkward_tables, out
):
    patients, updates_df = standard.read_tables(
        spark, awkward_tables, "patients", "patient_updates"
    )
    cohort = UpdatedCohort(patients, out.root, n_buckets=8, rewrite_ratio=0)
    for batch_id in (0, 1):
        cohort.merge(updates_df.filter(f"pmod(update_id, 2) = {batch_id}"))
    plan = physical_plan(cohort.patients())
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    cohort.settle()
    expected = run_sql(updates_sql.UPSERT_COHORT, awkward_tables)
    assert_same_table(cohort.patients().select(*expected.column_names), expected)
