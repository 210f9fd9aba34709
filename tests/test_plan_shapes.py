"""Check physical plans on small tables for the properties that keep jobs fast on a cluster."""

import re
import threading
import time
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from epitally.operators import versions
from epitally.operators.counting import CaseCounter
from epitally.plans import (
    crude,
    descriptive,
    inequality,
    linkage,
    previews,
    received,
    standard,
)
from epitally.plans.processing import process_enriched_cohort
from epitally.session import run_concurrently
from epitally.sources.tables import read_table
from tests.support import physical_plan, rows, spark_settings

SINGLE_PASS_JOBS = [
    crude.monthly_incidence,
    crude.daily_prevalence,
    crude.practice_incidence,
    crude.composite_condition_incidence,
    crude.comorbidity_prevalence,
    crude.multimorbidity_incidence,
    inequality.deprivation_gap_trend,
    previews.approx_case_counts,
    standard.standardise_patients,
]
JOINING_JOBS = [
    crude.prevalence_by_source,
    crude.hospital_augmented_incidence,
    descriptive.table1_numeric,
    descriptive.table1_chi_square,
    descriptive.histogram_counts,
    inequality.practice_disparity,
    linkage.moved_practice_report,
    received.disparity_selected_groups,
]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS)
def test_cohort_is_scanned_once_and_partially_aggregated_before_shuffle(
    spark, small_tables, job
):
    above_scan, *rest = re.split(
        r"FileScan.*/patients\.parquet", physical_plan(job(spark, small_tables))
    )
    assert len(rest) == 1
    assert "partial_" in above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS + JOINING_JOBS)
def test_plans_avoid_cross_joins_single_partition_shuffles_and_python_udfs(
    spark, small_tables, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        physical_plan(job(spark, small_tables)),
    )


def test_scan_prunes_unused_columns(spark, small_tables):
    plan = physical_plan(crude.composite_condition_incidence(spark, small_tables))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    components = {
        name for names in standard.COMPOSITE_CONDITIONS.values() for name in names
    } - {"bd_cardiovascular"}
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "index_date",
        "end_date",
        "health_region",
        *components,
    }


def test_patient_join_prunes_unused_condition_columns(spark, small_tables):
    plan = physical_plan(crude.hospital_augmented_incidence(spark, small_tables))
    schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"bd_medi__\w+", str(schemas))) == {
        primary for primary, _ in crude.HOSPITAL_CONDITIONS.values()
    }


def test_case_count_shuffle_size_is_independent_of_cohort_size(spark):
    columns = [
        "IF(id % 3 = 0, 0, id % 7) AS practice",
        "'2000-01-01' AS index_date",
        "'2009-01-01' AS end_date",
    ]
    for n_patients in (100, 100_000):
        cohort = spark.range(n_patients).selectExpr(
            *columns, "string(DATE '2001-01-01' + int(id % 900)) AS bd_x"
        )
        assert (
            CaseCounter(cohort, standard.BOTH_METRICS)
            .tally(cohort, ["practice"])
            .count()
            == 7 * 2
        )


def test_patients_are_partially_deduplicated_before_shuffle(spark, small_tables):
    plan = physical_plan(
        versions.deduplicate_patients(read_table(spark, small_tables, "patients"))
    )
    assert re.search("WindowGroupLimit.*Partial", plan.partition("Exchange")[2])


@pytest.mark.parametrize(
    "job",
    [
        received.mean_ratios_overall,
        received.disparity_selected_groups,
        received.publish_standardised_counts,
    ],
)
def test_received_counts_are_scanned_once(spark, small_tables, written_plans, job):
    result = job(spark, small_tables)
    assert (
        "".join([*written_plans, physical_plan(result)]).count("/study_counts.parquet")
        == 1
    )


def test_each_table_is_shuffled_once_across_both_patient_joins(
    spark, small_tables, written_plans
):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        process_enriched_cohort(spark, small_tables)
    (plan,) = [plan for plan in written_plans if "imd_patid" in plan]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((?:coalesce\()?(\w+)", plan)
    assert sorted(key for key in shuffle_keys if "prac" not in key) == [
        "_link_id",
        "patid",
        "patient_id",
    ]


def test_disparity_scores_do_not_use_salting(spark, small_tables, written_plans):
    inequality.disparity_scores(spark, small_tables)
    assert "_salt" not in "".join(written_plans)


def test_output_files_are_range_partitioned_by_study_id(spark, medium_tables, out):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = received.publish_stored_counts(
            spark, medium_tables, out.root
        ).filter("metric = 'incidence'")
    by_file = stored_df.withColumn("file", F.input_file_name()).groupBy("file")
    id_ranges = rows(by_file.agg(F.min("study_id"), F.max("study_id")).drop("file"))
    assert len(id_ranges) > 2 and all(
        previous[1] <= current[0] for previous, current in pairwise(id_ranges)
    )


def test_run_concurrently_limits_thread_count(spark):
    def get_thread_id() -> int:
        time.sleep(0.01)
        return threading.get_ident()

    assert 1 < len(set(run_concurrently(spark, *[get_thread_id] * 40))) <= 4
