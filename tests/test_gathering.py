"""Test CSV cohort ingestion across multiple files and blocks. All records, including malformed ones, are synthetic."""

import gzip
from dataclasses import replace
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.types import StructType

from epitally import joins
from epitally.design import FollowUp
from epitally.plans import standard
from epitally.sources.csv_blocks import CsvBlocks
from epitally.sources.gathered import ingest_csv
from epitally.study.batches import BatchedCohort
from epitally.study.gather import ingest_cohort
from tests.support import (
    arrow_table,
    assert_same_table,
    read_csv_rows,
    rows,
    spark_settings,
)

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
FOLLOW_UP_DATES = "2000-01-01,2009-01-01"


def quote_csv_field(value: str | None) -> str:
    if value is None or (value and not set(value) & set('",\r\n')):
        return value or ""
    return '"' + value.replace('"', '""') + '"'


def write_input_files(input_dir: Path, files: dict[str, str]) -> str:
    input_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (input_dir / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(input_dir)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_preserves_values_when_file_is_split_across_tasks(
    spark, out, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = Random(broadcast_limit)

    def generate_value() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices('é", \\\n\r', k=rng.randint(0, 5)))
        )

    records = [
        (generate_value(), generate_value(), generate_value()) for _ in range(400)
    ]
    records[150] = ("spans whole blocks\n" * 200, "1,2,3\n4,5,6\n", '\n"' * 300)
    header = ("a", "b\nc", "d")

    def format_csv(column_order: list[int], batch: list[tuple], newline: str) -> str:
        return newline.join(
            ",".join(quote_csv_field(record[i]) for i in column_order)
            for record in [header, *batch]
        )

    files = {
        "large.csv": format_csv([0, 1, 2], records[:300], "\n"),
        "other.csv": "\ufeff"
        + format_csv([2, 0, 1], records[300:390], "\r\n").replace("d", " D", 1)
        + "\r\n\r\n",
        "packed.csv.gz": format_csv([1, 2, 0], records[390:], "\n") + "\n",
        "without rows.csv": "a\n",
    }
    with spark_settings(spark, SMALL_PARTITION_CONF):
        ingested = ingest_csv(write_input_files(tmp_path / "in", files), out)
    assert ingested.refused.isEmpty()
    assert_same_table(
        ingested.rows, arrow_table("a string, `b\nc` string, d string", records)
    )
    assert out.read_parquet("block_starts").filter("starts_inside").count() > 4
    assert (
        len(out.read_parquet("pieces" if broadcast_limit else "blocks").inputFiles())
        > 10
    )


def test_rejects_entire_malformed_file_and_reports_first_error(spark, out, tmp_path):
    valid_lines = "1,2\n" * 400
    files = {
        "sound.csv": 'b,a\n"",\n',
        "extra.csv": f"a,b\n{valid_lines}1,2,3\n",
        "short.csv": 'a,only_here\n"1\n",2\n1\n',
        "stray.csv": 'a,b\n1,2\n1,x"y"\n',
        "unclosed.csv": f'a,b\n1,2\n"\n{valid_lines}',
        "unclosed_for_long.csv": f'a,b\n1,"\n{valid_lines * 3}',
        "header.csv": f'a,"b\n{valid_lines}',
        "twice.csv": "a,A\n1,2\n",
    }
    with spark_settings(spark, SMALL_PARTITION_CONF):
        ingested = ingest_csv(
            write_input_files(tmp_path / "in", files), out, longest_record=900
        )
    assert [row.asDict() for row in ingested.rows.collect()] == [{"a": None, "b": ""}]
    assert [(Path(name).stem, *error) for name, *error in rows(ingested.refused)] == [
        ("extra", 402, "wrong number of fields"),
        ("header", 1, "stray or unclosed quote"),
        ("short", 4, "wrong number of fields"),
        ("stray", 3, "stray or unclosed quote"),
        ("twice", 1, "a column is named twice"),
        ("unclosed", 3, "stray or unclosed quote"),
        ("unclosed_for_long", 2, "stray or unclosed quote"),
    ]


def test_rates_stage_resolves_columns_by_name_and_reports_or_raises_on_malformed_files(
    out, tmp_path
):
    files = {
        "one.csv": "index_date,end_date,bd_a,bd_b\n"
        + f"{FOLLOW_UP_DATES},2000-06-01,\n" * 20,
        "two.csv": "INDEX_DATE,END_DATE,bd_b,bd_a\n"
        + f"{FOLLOW_UP_DATES},,2000-06-01\n" * 10,
        "cut.csv": f'index_date,end_date,bd_a,bd_b\n{FOLLOW_UP_DATES},,\n{FOLLOW_UP_DATES},",\n{FOLLOW_UP_DATES},,\n',
    }
    cohort = BatchedCohort(out, write_input_files(tmp_path / "in", files))
    design = standard.MID_YEAR_PREVALENCE
    with pytest.raises(ValueError, match="cut.csv in line 3: stray or unclosed quote"):
        cohort.write_crude_rates(replace(design, follow_up=FollowUp(strict=True)), [])
    with pytest.raises(ValueError, match=r"cut.csv lacks the column\(s\) left_on"):
        cohort.write_crude_rates(
            replace(design, follow_up=FollowUp(end_column="left_on")), []
        )
    assert not Path(out.root).exists()

    rates = cohort.write_crude_rates(design, [])
    assert set(rows(rates, "condition_name", "numerator", "denominator")) == {
        ("bd_a", 30, 30),
        ("bd_b", 0, 30),
    }
    assert read_csv_rows(out.path("refused_files"))[1][1:] == [
        "3",
        "stray or unclosed quote",
    ]


def test_ingest_cohort_applies_schema_and_requires_one_valid_file(out, tmp_path):
    input_dir = write_input_files(
        tmp_path / "in", {"cut.csv": 'index_date,end_date\n"\n'}
    )
    with pytest.raises(ValueError, match="cut.csv"):
        ingest_cohort(out, input_dir)
    write_input_files(
        tmp_path / "in",
        {"whole.csv": 'bmi,end_date,index_date,id\n"","",,9007199254740993\n'},
    )
    schema = StructType.fromDDL(
        "id long, index_date string, end_date string, bmi double, sex string"
    )
    assert rows(ingest_cohort(out, input_dir, schema)) == [
        (9007199254740993, None, "", None, None)
    ]


def test_splits_records_and_fields_in_single_map_in_arrow_pass(
    out, tmp_path, written_plans
):
    files = {
        "fits.csv": f'a,b\r\n"x\r\ny",{"z" * 12}\r\n',
        "long.csv": f"a,b\r\n1,2\r\n1,{'z' * 19}\r\n",
    }
    ingested = ingest_csv(
        write_input_files(tmp_path / "in", files), out, longest_record=20
    )
    assert rows(ingested.rows) == [("x\r\ny", "z" * 12)]
    assert rows(ingested.refused, "line_no", "reason") == [
        (3, "stray or unclosed quote")
    ]
    assert [
        plan.count("MapInArrow") for plan in written_plans if "FileScan text" in plan
    ] == [1, 1]


def test_file_listing_batches_multiple_directories_per_task(spark, out, tmp_path):
    (tmp_path / "in").mkdir()
    for source_id in range(100):
        write_input_files(tmp_path / "in" / str(source_id), {"rows.csv": "a\n1\n"})
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert CsvBlocks(str(tmp_path / "in"), out, 100).headers.count() == 100
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 50
