"""Tests for end-to-end studies, study settings and the restartable rates stage. All input files are synthetic."""

import json
import shutil
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from epitally import __main__ as command_line
from epitally.design import Calendar, FollowUp, RateDesign, Step, Strata
from epitally.operators.rates import crude_rates
from epitally.plans import standard, studies, studies_sql
from epitally.sources.folders import WorkFolder
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import read_table, table_path
from epitally.study import batches, results
from epitally.study.batches import BatchedCohort
from epitally.study.process import build_cohort
from epitally.study.runner import run_study
from epitally.study.settings import Batching, Processing
from epitally.study.settings_file import load_study, study_from_mapping
from tests.support import assert_same_table, read_csv_rows, rows, run_sql, table

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
THREE_CONDITIONS = ["bd_asthma", "bd_gout", "bd_stroke"]
MINIMAL_SETTINGS = {
    "processing": {"extract": "cohort.csv"},
    "design": {"incidence": {"start": "2001-01-01", "end": "2001-12-31"}},
    "standard_population": "census.csv",
}


class SimulatedInterruption(Exception):
    """Simulates a failure that interrupts a run."""


@pytest.fixture
def counted(monkeypatch) -> list:
    """Record the conditions and input files of each batch passed to ``count_cases``."""
    calls = []
    original_count_cases = batches.count_cases

    def spy_count_cases(cohort, design, strata):
        calls.append((design.conditions, cohort.inputFiles()))
        return original_count_cases(cohort, design, strata)

    monkeypatch.setattr(batches, "count_cases", spy_count_cases)
    return calls


def compute_expected_rates(
    spark, data_dir, design=standard.BOTH_METRICS, groupings=("sex",)
):
    design = replace(design, conditions=THREE_CONDITIONS)
    return crude_rates(
        read_table(spark, data_dir, "patients"), design, Strata.of_groupings(groupings)
    )


def run_until_interrupted(cohort, monkeypatch, before_batch):
    original_count_cases = batches.count_cases

    def count_cases_or_fail(source_df, design, strata):
        if design.conditions == cohort.batches[before_batch]:
            raise SimulatedInterruption
        return original_count_cases(source_df, design, strata)

    with monkeypatch.context() as patched, pytest.raises(SimulatedInterruption):
        patched.setattr(batches, "count_cases", count_cases_or_fail)
        cohort.write_crude_rates(standard.BOTH_METRICS, ["sex"])


@pytest.mark.parametrize("in_new_process", [False, True])
def test_interrupted_rates_stage_resumes_after_last_completed_batch(
    spark, small_tables, out, counted, monkeypatch, caplog, in_new_process
):
    cohort_args = (
        out,
        table_path(small_tables, "patients"),
        Batching(1),
        THREE_CONDITIONS,
    )
    run_until_interrupted(BatchedCohort(*cohort_args), monkeypatch, before_batch=2)
    (leftover_dir,) = Path(out.root).glob("_batches_*")
    if in_new_process:
        monkeypatch.setattr(batches, "_unfinished", {})
    rates_df = BatchedCohort(*cohort_args).write_crude_rates(
        standard.BOTH_METRICS, ["sex"]
    )
    assert sorted(conditions for conditions, _ in counted) == [
        [name] for name in THREE_CONDITIONS
    ]
    assert_same_table(rates_df, compute_expected_rates(spark, small_tables))
    assert list(Path(out.root).glob("_batches_*")) == [leftover_dir] * in_new_process
    assert (
        f"{leftover_dir} was left by a stopped process" in caplog.text
    ) == in_new_process


def test_unparseable_dates_are_reported_and_raise_in_strict_mode(spark, out, caplog):
    patients = [
        ("2001-01-01", "", "junk"),
        ("2001-01-01", "2009-01-01", None),
        ("1/1/2001", "1/1/2009", "junk"),
    ]
    out.write_parquet(
        "cohort",
        table(spark, "index_date string, end_date string, bd_a string", patients),
    )
    cohort = BatchedCohort(out, out.path("cohort"))
    for strict in (True, False):
        design = replace(
            standard.BOTH_METRICS,
            follow_up=FollowUp(date_format="d/M/yyyy", strict=strict),
        )
        with (
            pytest.raises(ValueError, match="3 follow-up date")
            if strict
            else nullcontext()
        ):
            cohort.write_crude_rates(design, [])
        assert out.has("crude") != strict
        assert read_csv_rows(out.path("unreadable_follow_up"))[1:] == [
            ["index_date", "2"],
            ["end_date", "1"],
        ]
    assert "unreadable dates" in caplog.text


def test_leftover_batches_with_different_settings_are_not_reused_or_deleted(
    spark, small_tables, out, monkeypatch
):
    cohort = BatchedCohort(
        out, table_path(small_tables, "patients"), Batching(2), THREE_CONDITIONS
    )
    run_until_interrupted(cohort, monkeypatch, before_batch=1)
    design = RateDesign(incidence=Calendar(date(2005, 1, 1), date(2007, 12, 31)))
    assert_same_table(
        cohort.write_crude_rates(design, ["sex"]),
        compute_expected_rates(spark, small_tables, design),
    )
    assert len(list(Path(out.root).glob("_batches_*"))) == 1


def test_column_files_are_used_unless_stale_or_missing_columns(
    spark, small_tables, out, counted, tmp_path
):
    path = shutil.copyfile(
        table_path(small_tables, "patients"), tmp_path / "cohort.parquet"
    )

    def reads_column_files(groupings) -> bool:
        counted.clear()
        rates_df = BatchedCohort(
            out, str(path), Batching(2), THREE_CONDITIONS
        ).write_crude_rates(design, groupings)
        assert_same_table(
            rates_df, compute_expected_rates(spark, small_tables, design, groupings)
        )
        (used_column_files,) = {
            "condition_batches" in name for _, files in counted for name in files
        }
        return used_column_files

    design = standard.MID_YEAR_PREVALENCE
    for batch_size in (1, 2):
        BatchedCohort(
            out, str(path), Batching(batch_size), THREE_CONDITIONS
        ).write_column_files(["sex", "smoking"])
    assert len(list(Path(out.path("condition_batches")).glob("batch_*"))) == 2
    assert reads_column_files(["sex"])
    assert not reads_column_files(["ethnicity"])
    path.touch()
    assert not reads_column_files(["sex"])
    assert {path.name for path in Path(out.root).iterdir()} == {
        "crude",
        "condition_batches",
        "unreadable_follow_up",
    }


def test_processing_refuses_to_overwrite_its_input(spark, out):
    out.write_parquet("cohort", spark.range(3))
    with pytest.raises(ValueError, match="would replace its own input"):
        build_cohort(out, Processing(extract=f"file://{out.root}/./cohort/"))
    assert out.read_parquet("cohort").count() == 3


def test_rates_stage_handles_multiline_csv_and_condition_name_variants(
    spark, awkward_tables, out
):
    out.write_csv("export", read_table(spark, awkward_tables, "patients"))
    cohort = BatchedCohort(
        out,
        out.path("export"),
        requested=["BD_ASTHMA", "gout", "bd_stroke", "bd_scurvy"],
    )
    rates_df = cohort.write_crude_rates(standard.BOTH_METRICS, ["ethnicity"])
    assert ("two\nlines",) in rows(rates_df, "subgroup")
    assert_same_table(
        rates_df, compute_expected_rates(spark, awkward_tables, groupings=["ethnicity"])
    )


def test_running_stages_individually_matches_full_run(spark, awkward_tables, out):
    study = studies.build_linked_sources_study(awkward_tables, out.root)
    with pytest.raises(FileNotFoundError, match="run the stage that writes it first"):
        run_study(spark, study, "rates")
    for stage in ("process", "rates", "standardise", "standardise"):
        run_study(spark, study, stage)
    assert not Path(out.path("publish")).exists()
    run_study(spark, study, "compare", onwards=True)

    expected = run_sql(studies_sql.STUDY_LINKED_SOURCES, awkward_tables)
    assert_same_table(results.PUBLISHED_STANDARDISED.load(out), expected)
    rate_tables = [
        "crude",
        "standardised",
        "disparity/scores",
        "releases/v00000001/standardised",
    ]
    assert {
        path.parent.relative_to(out.root).as_posix()
        for path in Path(out.root).rglob("_SUCCESS")
    } == {
        *rate_tables,
        *(f"{name}/_typed/rates" for name in rate_tables),
        *(
            "cohort",
            "link_counts",
            "disparity/mean_ratios_by_date",
            "disparity/mean_ratios_overall",
        ),
        *(
            "report/table1",
            "report/chart_series",
            "unreadable_follow_up",
            "releases/v00000001/crude",
        ),
    }
    column_types = dict(results.PUBLISHED_STANDARDISED.load(out).dtypes)
    assert_same_table(out.read_csv("publish/standardised", column_types), expected)


def test_cli_runs_study_from_text_files(spark, tmp_path, monkeypatch):
    header = "PATIENT_ID,PRACTICE_ID,INDEX_DATE,END_DATE,SEX,AGE_CATEGORY"
    common_fields = "1/1/2000,1/1/2009,F,0-16"
    gold_lines = [f"{n},p{1 + n % 2},{common_fields},1/6/2000" for n in range(40)]
    aurum_lines = [f"{n},p9,{common_fields}," for n in range(100, 160)]
    files = {
        "gold.csv": [f"{header},BD_MEDI:CPRD_HAY_FEVER:1", *gold_lines],
        "aurum.csv": [f"{header},BD_MEDI:CPRDAURUM_HAYFEVER:7", *aurum_lines, "short"],
        "hospital.csv": [
            "patid,hes_hay_fever",
            *(f"{n},1/1/2001" for n in range(100, 105)),
        ],
        "moves.txt": ["old\tdate\tnew", "1\t2012-01-01\t9"],
        "scores.csv": ["pracid,score", "2,1*", "9,10"],
        "map.csv": ["Paper Short Name,GOLD,aurum", "Hay fever,CPRD_HAY_FEVER,"],
        "census.csv": ["Age,Sex,Count", "3,Female,500", "Total,Female,500"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    paths = {Path(name).stem: str(tmp_path / name) for name in files}
    moves_lookup = {
        "path": paths["moves"],
        "delimiter": "\t",
        "columns": {"gold_pracid": 0, "aurum_pracid": 2},
    }
    settings = {
        "out_dir": str(tmp_path / "study"),
        "processing": {
            "linked": {
                "gold": paths["gold"],
                "aurum": paths["aurum"],
                "moves": moves_lookup,
            },
            "conditions": {"map": paths["map"]},
            "hospital": paths["hospital"],
            "merges": {"Any hay fever": ["Hay fever", "hes_hay_fever"]},
            "deprivation": [{"path": paths["scores"], "columns": {"imd": 1}}],
            "quintiles": {"source": "IMD_pracid", "output": "IMD_QUINTILE"},
        },
        "design": {
            "prevalence": {"start": "2001-07-01", "end": "2001-12-31"},
            "follow_up": {"date_format": "d/M/yyyy"},
        },
        "batching": {"column_files": True},
        "standard_population": paths["census"],
        "standardisation": {
            "breakdowns": {"Overall": [], "deprivation": "IMD_QUINTILE"}
        },
        "report": {"table_one": {"categorical": ["IMD_QUINTILE"]}},
    }
    (tmp_path / "study.json").write_text(json.dumps(settings))
    # The session is shared with other tests, whose intermediate tables must outlive this run.
    monkeypatch.setattr(
        command_line,
        "scratch_folder",
        lambda session: WorkFolder(session, str(tmp_path), "scratch"),
    )
    command_line.main([str(tmp_path / "study.json")])

    out = OutputFolder(spark, settings["out_dir"])
    assert rows(
        results.PUBLISHED_STANDARDISED.load(out), "condition_name", "subgroup", "rate"
    ) == [
        ("Any hay fever", "Overall", 100_000 * 25 / 80),
        ("Any hay fever", "Q1 (most deprived)", 100_000),
        ("Any hay fever", "Q5 (least deprived)", None),
    ]
    assert read_csv_rows(out.path("rejected_lines_of_aurum"))[1][1:] == [
        "62",
        "wrong number of fields",
        "short",
    ]
    assert not (tmp_path / "scratch").exists()


@pytest.mark.parametrize(
    "path", sorted(EXAMPLES_DIR.iterdir()), ids=lambda path: path.name
)
def test_example_settings_are_valid(path):
    assert load_study(path).out_dir


def test_settings_apply_defaults_and_add_standardisation_groupings():
    quarters = {"start": date(2001, 1, 1), "end": "2001-12-31", "step": {"months": 3}}
    design = {"incidence": quarters, "scale": {"per": 1000}}
    processing = {"extract": "cohort.csv", "recodes": {"decile": {"high": [1, 2]}}}
    breakdowns = {"Overall": [], "region": "region"}
    study = study_from_mapping(
        MINIMAL_SETTINGS
        | {
            "design": design,
            "processing": processing,
            "standardisation": {"breakdowns": breakdowns},
        }
        | {"groupings": ["SEX", ["AGE_CATEGORY", "SEX"]]}
    )
    assert study.design.incidence == Calendar(
        date(2001, 1, 1), date(2001, 12, 31), Step(months=3)
    )
    assert (study.design.scale.per, study.censoring.threshold) == (1000, 10)
    assert study.processing.recodes == {"decile": {"high": ("1", "2")}}
    assert study.crude_groupings == [
        "SEX",
        ("AGE_CATEGORY", "SEX"),
        ("age_category", "sex", "region"),
    ]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"censoring": {"treshold": 5}}, "study.censoring: unknown setting.*treshold"),
        ({"censoring": {"threshold": "ten"}}, "study.censoring.threshold: 'ten'"),
        (
            {"design": {"incidence": {"start": "2001-01-01"}}},
            "study.design.incidence: missing setting.*end",
        ),
        ({"groupings": "sex"}, "study.groupings"),
        ({"processing": {}}, "either one extract or two"),
    ],
)
def test_validation_error_identifies_invalid_setting(change, message):
    with pytest.raises(ValueError, match=message):
        study_from_mapping(MINIMAL_SETTINGS | change)
