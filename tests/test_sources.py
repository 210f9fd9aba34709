"""Tests for reading extracts and lookups and writing tables. All records and malformed lines are synthetic."""

import gzip
import math
import re
from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace

import pytest

from epitally import joins
from epitally.sources import folders, tables
from epitally.sources.extracts import read_extract
from epitally.sources.gathered import ingest_csv
from epitally.sources.lookups import LookupFile, read_census, read_lookup
from epitally.sources.snapshots import Snapshots
from epitally.study.process import build_cohort
from epitally.study.settings import Processing
from tests.support import assert_same_table, rows, spark_settings, table


def test_csv_round_trip_preserves_values(spark, out):
    chars = 'é", \\\n\r\t#\0\ufeff'
    texts = [
        None,
        "null",
        "NA",
        *(
            "".join(word)
            for length in range(5)
            for word in product(chars, repeat=length)
        ),
    ]
    numbers = cycle(
        [
            None,
            0.1,
            1 / 3,
            5e-324,
            1.7976931348623157e308,
            math.nan,
            math.inf,
            -math.inf,
        ]
    )
    source_df = table(
        spark,
        "a string, x double, b string",
        [(text, next(numbers), text) for text in texts],
    )
    assert_same_table(out.write_csv("table", source_df), source_df, tolerance=0)
    assert_same_table(
        ingest_csv(out.path("table"), out).rows.drop("x"), source_df.drop("x")
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeff"ID", SEX,B.FLAG,BD_MEDI:X:1,BD_MEDI:X:2\r\n1,"",1,,lost\r\n'.encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'BD_MEDI:X:9,Id,NOTE\n7-3-2002,2," a, ""b"""\n')
    )
    extract = read_extract(spark, str(tmp_path))
    assert sorted(extract.rows.columns) == ["BD_MEDI:X", "ID", "NOTE", "SEX"]
    expected = [("1", None, None, None), ("2", None, "7-3-2002", ' a, "b"')]
    assert rows(extract.rows, "ID", "SEX", "BD_MEDI:X", "NOTE") == expected
    assert extract.rejected.isEmpty()


def test_malformed_lines_are_rejected_with_location_and_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text('A,B\n1,2\n\n1\n1,2,3\n1,"2\n1,2"\n1,2\n')
    extract = read_extract(spark, str(tmp_path / "a.csv"))
    assert rows(extract.rows) == [("1", "2")] * 2
    assert all(
        name.endswith("a.csv") for (name,) in rows(extract.rejected, "file_name")
    )
    assert rows(extract.rejected, "line_no", "reason") == [
        (3, "empty line"),
        (4, "wrong number of fields"),
        (5, "wrong number of fields"),
        (6, "stray or unclosed quote"),
        (7, "stray or unclosed quote"),
    ]


def test_processing_leaves_no_patient_data_in_scratch_folder(spark, out, tmp_path):
    (tmp_path / "a.csv").write_text("ID,SEX\n1,F\n")
    scratch_dir = Path(folders.scratch_folder(spark).path)
    before = set(scratch_dir.iterdir())
    assert rows(build_cohort(out, Processing(extract=str(tmp_path / "a.csv")))) == [
        ("1", "F")
    ]
    assert set(scratch_dir.iterdir()) == before


def test_rejects_unsupported_formats_and_missing_inputs(spark, tmp_path):
    (tmp_path / "cohort.json").write_text("{}")
    for path in (tmp_path / "cohort.json", tmp_path):
        with pytest.raises(ValueError, match="neither CSV nor Parquet"):
            read_extract(spark, str(path))
    with pytest.raises(FileNotFoundError, match="lookup not found"):
        read_lookup(spark, LookupFile(str(tmp_path / "absent.csv")))


def test_lookups_support_any_header_case_delimiter_and_column_position(spark, tmp_path):
    (tmp_path / "moves.txt").write_text(
        "Old\tLast Collection\tNew\n1\tx\t7\n2\tx\t8\n1\tx\t9\n"
    )
    moves_df = read_lookup(
        spark,
        LookupFile(
            str(tmp_path / "moves.txt"), "\t", {"gold_pracid": 0, "aurum_pracid": 2}
        ),
    )
    assert moves_df.columns == [
        "gold_pracid",
        "last_collection",
        "aurum_pracid",
        "line_no",
    ]
    assert rows(
        joins.get_last_record_per_key(moves_df, "gold_pracid", ["aurum_pracid"])
    ) == [("1", "9"), ("2", "8")]
    (tmp_path / "census.csv").write_text("Age,SEX,Count\n90+,Male,5\n")
    assert read_census(spark, LookupFile(str(tmp_path / "census.csv"))).columns[:3] == [
        "age",
        "sex",
        "headcount",
    ]


def test_overwrite_replaces_all_partitions_of_target_table_only(spark, out):
    out.write_parquet("other", spark.range(2))
    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for part in ("a", "b"):
            stored_df = out.write_csv(
                "table",
                table(spark, "part string, n int", [(part, 1)]),
                partition_by=["part"],
            )
    assert rows(stored_df) == [("b", 1)]
    assert out.read_parquet("other").count() == 2


def test_empty_table_can_be_read_back(spark, out):
    out.write_csv(
        "table", table(spark, "part string, n int", []), partition_by=["part"]
    )
    assert out.read_csv("table", {"part": "STRING", "n": "INT"}).dtypes == [
        ("part", "string"),
        ("n", "int"),
    ]


def test_reading_incomplete_table_raises(out):
    Path(out.path("table")).mkdir(parents=True)
    Path(out.path("table"), "part-0.csv").write_text("n\n1\n")
    with pytest.raises(FileNotFoundError, match="no finished table"):
        out.read_csv("table", {"n": "INT"})


def test_failed_snapshot_keeps_previous_version_current(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    assert snapshots.current() is None
    with snapshots.next_version() as version:
        version.write_parquet("table", spark.range(1))
    with pytest.raises(KeyboardInterrupt), snapshots.next_version() as version:
        version.write_parquet("table", spark.range(2))
        raise KeyboardInterrupt
    assert (
        Snapshots(spark, str(tmp_path)).require_current().read_parquet("table").count()
        == 1
    )


def test_writer_prunes_only_its_own_outdated_snapshots(spark, tmp_path):
    for n_versions in (1, 4):
        snapshots = Snapshots(spark, str(tmp_path))
        for _ in range(n_versions):
            with snapshots.next_version():
                pass
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v00000001",
        "v00000004",
        "v00000005",
    ]


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    files = tables.materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
