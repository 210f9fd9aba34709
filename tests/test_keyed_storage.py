"""Test tables bucketed by patient: bucket pruning, shuffles during linkage and version history."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from epitally.design import Strata
from epitally.incremental.cohort import CohortHistory, UpdatedCohort
from epitally.incremental.corrections import CorrectedCounts
from epitally.incremental.deliveries import DeliveryCounts
from epitally.incremental.linking import LinkableCohort
from epitally.operators.deprivation import link_deprivation
from epitally.operators.record_link import link_records, repeated_ids
from epitally.plans import standard
from epitally.sources.keyed import BucketedTable
from epitally.sources.parts import PARTITION_COLUMN, PartitionedTable
from tests.support import assert_same_table, physical_plan, rows, spark_settings, table

UPDATES_SCHEMA = """patient_id long, update_id long, recorded_at timestamp_ntz, received_at timestamp_ntz, withdrawn boolean,
             sex string"""


def updates(spark, *records: tuple):
    """Build an updates DataFrame, with recorded_at and received_at given as days of January 2022."""
    data = [
        (*ids, datetime(2022, 1, recorded), datetime(2022, 1, received), *rest)
        for ids, recorded, received, *rest in records
    ]
    return table(spark, UPDATES_SCHEMA, data)


def list_data_files(root: str) -> set[Path]:
    return set(Path(root).rglob("*.parquet"))


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, out, monkeypatch):
    cohort = UpdatedCohort(
        spark.range(200).selectExpr("id AS patient_id", "'F' AS sex"),
        out.root,
        n_buckets=8,
    )
    cohort.merge(updates(spark, ((1, 1), 5, 5, False, "M")))
    files_before = list_data_files(out.root)
    plans = []
    write = BucketedTable._write
    monkeypatch.setattr(
        BucketedTable,
        "_write",
        lambda *args: plans.append(physical_plan(args[1])) or write(*args),
    )

    # Temporarily corrupt all unaffected bucket files so the merge fails if it reads them.
    batch = updates(spark, ((7, 2), 6, 6, True, None))
    (affected_file,) = cohort.table.rows_near(batch).inputFiles()
    backups = {
        path: path.read_bytes()
        for path in files_before
        if not affected_file.endswith(path.name)
    }
    for path in backups:
        path.write_bytes(b"not Parquet")
    cohort.merge(batch)
    for path, content in backups.items():
        path.write_bytes(content)

    assert len(backups) == 7 and len(list_data_files(out.root) - files_before) == 1
    assert rows(cohort.patients(), "patient_id", "sex") == [
        (n, "FM"[n == 1]) for n in range(200) if n != 7
    ]
    assert "Bucketed: true" in plans[0] and plans[0].count("Exchange") == 1
    assert [
        f"{folder}/" in affected_file
        for folder in cohort.table.parts.outdated_folders()
    ] == [True]


def make_load_for_all_buckets(spark, batch_id: int, sex: str = "M"):
    """Build a batch of updates for 20 patients that spans every bucket."""
    return updates(
        spark,
        *(
            ((20 * batch_id + n, 100 * batch_id + n), 5, 5, False, sex)
            for n in range(20)
        ),
    )


def test_multi_bucket_batches_stay_pending_until_rewrite_threshold(spark, out):
    base_df = spark.range(4_000).selectExpr(
        "id AS patient_id", "md5(string(id)) AS sex"
    )
    cohort = UpdatedCohort(base_df, out.root, n_buckets=4)
    cohort.merge(make_load_for_all_buckets(spark, 0))
    bucket_files = list_data_files(out.path("data"))
    for batch in (1, 2, 3):
        cohort.merge(make_load_for_all_buckets(spark, batch))
    assert list_data_files(out.path("data")) == bucket_files

    reopened = UpdatedCohort(base_df, out.root, n_buckets=4).patients()
    plan = physical_plan(reopened)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert sum("/waiting/" in path for path in reopened.inputFiles()) == 2
    assert (
        rows(reopened.filter("sex = 'M'"), "patient_id") == [(n,) for n in range(80)]
        and reopened.count() == 4_000
    )

    cohort.settle()
    bucket_files = list_data_files(out.path("data"))
    # Each batch is about 1/30 of the cohort's size in bytes, so it takes both to trigger a rewrite.
    for start in (1_000, 2_000):
        assert list_data_files(out.path("data")) == bucket_files
        batch = updates(
            spark, *(((n, n), 5, 5, False, None) for n in range(start, start + 100))
        )
        cohort.merge(
            batch.drop("sex").selectExpr("*", "md5(string(-patient_id)) AS sex")
        )
    assert not any("/waiting/" in path for path in cohort.patients().inputFiles())
    assert cohort.patients().filter("update_id IS NOT NULL").count() == 280


def test_pending_batches_survive_interrupted_compaction_and_invalid_batch(
    spark, out, monkeypatch
):
    base_df = spark.range(60).selectExpr("id AS patient_id", "'F' AS sex")
    cohort = UpdatedCohort(base_df, out.root, n_buckets=2, rewrite_ratio=0)
    for batch in (
        make_load_for_all_buckets(spark, 0),
        make_load_for_all_buckets(spark, 1),
        updates(spark, ((21, 999), 6, 6, True, None)),
    ):
        cohort.merge(batch)
    with pytest.raises(ValueError, match="sex"):
        cohort.merge(make_load_for_all_buckets(spark, 2).drop("sex"))
    expected = [(n, "FM"[n < 40]) for n in range(60) if n != 21]

    def merge_then_interrupt(*args, merge=BucketedTable.merge):
        merge(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(BucketedTable, "merge", merge_then_interrupt)
        cohort.settle()
    assert rows(cohort.patients(), "patient_id", "sex") == expected
    cohort.settle()
    assert rows(cohort.patients(), "patient_id", "sex") == expected
    assert "Exchange" not in physical_plan(cohort.patients())


def test_corrected_counts_read_only_affected_history_buckets(spark, out):
    date_exprs = [
        "'2000-01-01' AS index_date",
        "'2030-01-01' AS end_date",
        "'' AS bd_a",
    ]
    base_df = spark.range(60).selectExpr("id AS patient_id", "'F' AS sex", *date_exprs)
    counts = CorrectedCounts(
        base_df, out.root, standard.MID_YEAR_PREVALENCE, Strata.of_columns("sex")
    )
    for batch in (0, 1):
        counts.apply(
            make_load_for_all_buckets(spark, batch).selectExpr("*", *date_exprs)
        )

    # Corrupt all unaffected history buckets so the update fails if it reads them.
    batch = updates(spark, ((7, 999), 6, 6, False, "I")).selectExpr("*", *date_exprs)
    (affected_file,) = (
        BucketedTable(spark, out.path("history/2"), "patient_id")
        .rows_near(batch)
        .inputFiles()
    )
    for path in list_data_files(out.path("history")):
        if not affected_file.endswith(path.name):
            path.write_bytes(b"not Parquet")
    counts.apply(batch)
    assert set(rows(counts.current(), "sex", "n_rows")) == {
        ("F", 20),
        ("M", 39),
        ("I", 1),
    }


def test_changes_between_excludes_reverted_updates(spark, out):
    base_df = table(
        spark,
        "patient_id long, sex string",
        [(1, "F"), (2, "F"), (3, "F"), (4, "F"), (7, "F")],
    )
    history = CohortHistory(base_df, out.root, 2)
    reverted = [((3, 3), 5, 5, False, "M"), ((3, 4), 6, 6, False, "F")]
    reverted += [((6, 6), 5, 5, False, "M"), ((6, 7), 6, 6, True, None)]
    net_changes = [
        ((1, 1), 5, 5, False, None),
        ((2, 2), 5, 9, True, None),
        ((5, 5), 5, 5, False, None),
    ]
    history.load(
        updates(
            spark,
            *reverted,
            *net_changes,
            ((4, 8), 4, 4, False, "M"),
            ((7, 9), 5, 10, False, "M"),
        )
    )
    start_date = date(2022, 1, 4)
    end_date = date(2022, 1, 9)
    expected = [(1, "corrected", "sex"), (2, "withdrawn", None), (5, "added", None)]
    assert rows(history.changes_between(start_date, end_date)) == expected
    assert history.changes_between(end_date, end_date).isEmpty()
    with pytest.raises(ValueError, match="lies before"):
        history.changes_between(end_date, start_date)


def test_linkage_does_not_shuffle_bucketed_cohort(spark, out):
    id_expr = (
        "CASE WHEN id < 100 THEN NULL WHEN id = 101 THEN 102 ELSE id END AS patient_id"
    )
    patients = spark.range(300).selectExpr(id_expr, "string(id) AS index_date")
    records = table(
        spark,
        "patid long, stay string",
        [(102, "a"), (103, "b"), (104, "c"), (104, "d"), (None, "e")],
    )
    scores = table(
        spark,
        "line_no long, patid long, imd string",
        [(1, 103, "1"), (2, 103, "2"), (3, 999, "3")],
    )
    cohort = LinkableCohort(spark, out.root)
    cohort.store(patients, n_buckets=4)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        linked_df = cohort.linked(records, [scores])
        above_scan, scan = re.match(
            r"(?s)(.*?)(FileScan[^\n]*)", physical_plan(linked_df)
        ).groups()
    assert above_scan.count("SortMergeJoin") == 2 and "Exchange" not in above_scan
    assert "index_date" in scan and "Bucketed: true" in scan
    unbucketed_df = link_records(
        patients, records, repeats=repeated_ids(patients, records)
    )
    assert_same_table(linked_df, link_deprivation(unbucketed_df, [scores]))
    assert (
        cohort.table.rows()
        .filter("patient_id IS NULL")
        .select("_metadata.file_name")
        .distinct()
        .count()
        == 4
    )


@pytest.mark.parametrize("rewrite_ratio", [0, 1_000])
def test_history_contains_only_versions_that_took_effect(spark, out, rewrite_ratio):
    base_df = table(
        spark, "patient_id long, sex string", [(1, "F"), (1, "F"), (2, "F")]
    )
    history = CohortHistory(base_df, out.root, 2, rewrite_ratio)
    late_update = ((1, 10), 2, 9, False, "newer one came first")
    history.load(
        updates(
            spark,
            late_update,
            ((1, 14), 8, 12, True, "gone"),
            ((3, 20), 1, 1, True, None),
        )
    )
    assert rows(history.as_of(date(2022, 1, 9))) == [
        (1, "newer one came first"),
        (2, "F"),
    ]
    tied_updates = [
        ((1, 11), 3, 4, False, "loses the tie"),
        ((1, 12), 3, 4, False, "M"),
    ]
    history.load(
        updates(
            spark,
            late_update,
            *tied_updates,
            *tied_updates,
            ((3, 21), 2, 20, False, "M"),
        )
    )

    day = {n: date(2022, 1, n) for n in range(1, 32)}
    assert rows(history.versions()) == [
        (1, 1, None, False, None, day[4], "F"),
        (1, 2, 12, False, day[4], day[12], "M"),
        (1, 3, 14, True, day[12], None, None),
        (2, 1, None, False, None, None, "F"),
        (3, 1, 20, True, day[1], day[20], None),
        (3, 2, 21, False, day[20], None, "M"),
    ]
    snapshots = [rows(history.as_of(day[n])) for n in (3, 11, 12)]
    assert snapshots == [[(1, "F"), (2, "F")], [(1, "M"), (2, "F")], [(2, "F")]]


def test_delivery_writes_only_its_own_aggregates(spark, out):
    columns = [
        "string(id) AS region",
        "'2000-01-01' AS index_date",
        "'2009-01-01' AS end_date",
        "'' AS bd_a",
    ]
    patients = spark.range(3).selectExpr(*columns)
    counts = DeliveryCounts(spark, out.root, standard.YEARLY_INCIDENCE, "region")
    counts.load(patients)
    files_before = list_data_files(out.root)
    counts.load(patients.union(patients).filter("region = '1'"))
    (new_file,) = list_data_files(out.root) - files_before
    assert files_before < list_data_files(out.root) and set(
        rows(spark.read.parquet(str(new_file)), "region")
    ) == {("1",)}
    assert set(rows(counts.totals(), "n_rows")) == {(4,)}


def test_writer_deletes_only_its_own_stale_partitions_and_rejects_conflicting_commit(
    spark, out
):
    def write_partition(writer: PartitionedTable, base_commit):
        return writer.load(
            base_commit,
            spark.range(0).schema,
            lambda path: Path(path, f"{PARTITION_COLUMN}=a").mkdir(),
        )

    first_commit = write_partition(PartitionedTable(spark, out.root), None)
    writer = PartitionedTable(spark, out.root)
    commits = [write_partition(writer, writer.latest()) for _ in range(4)]
    remaining_loads = {
        path.parent.name.partition("=")[2]
        for path in Path(out.root).rglob(f"{PARTITION_COLUMN}=a")
    }
    assert remaining_loads == {
        commit.loads["a"] for commit in (first_commit, *commits[2:])
    }
    with pytest.raises(FileExistsError):
        write_partition(writer, first_commit)
    assert writer.latest() == commits[-1]
