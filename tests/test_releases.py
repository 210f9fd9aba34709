"""Tests for stale stage detection, atomic releases and shared cohorts, using a small, hand-checkable synthetic cohort."""

import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally import (
    Calendar,
    Programme,
    RateDesign,
    StaleTableError,
    Study,
    run_programme,
    run_study,
    study_status,
)
from epitally.operators.releases import compare_releases
from epitally.operators.standardise import Standardisation
from epitally.plans.publication import publish_standardised_rates
from epitally.sources.lookups import LookupFile
from epitally.sources.outputs import OutputFolder
from epitally.sources.publication import Publication
from epitally.study import results
from epitally.study.settings import Censoring, Processing
from tests.support import read_csv_rows, rows


class SimulatedInterruption(Exception):
    """Simulates a failure that interrupts a run."""


def write_extract(folder: Path, cases_by_region: dict[str, int]) -> None:
    """Write an extract with 50 female patients aged 0-16 per region and the given case counts."""
    common_fields = {
        "index_date": "2000-01-01",
        "end_date": "2009-01-01",
        "sex": "F",
        "age_category": "0-16",
    }
    patients = [
        common_fields | {"region": region, "bd_a": "2000-06-01" if n < n_cases else ""}
        for region, n_cases in cases_by_region.items()
        for n in range(50)
    ]
    pq.write_table(pa.Table.from_pylist(patients), folder / "extract.parquet")


def make_small_study(folder: Path) -> Study:
    write_extract(folder, {"North": 20, "South": 5, "West": 15})
    pq.write_table(
        pa.table({"age": ["3"], "sex": ["Female"], "headcount": [500]}),
        folder / "census.parquet",
    )
    return Study(
        processing=Processing(extract=str(folder / "extract.parquet")),
        design=RateDesign(prevalence=Calendar(date(2001, 7, 1), date(2001, 12, 31))),
        standard_population=LookupFile(str(folder / "census.parquet")),
        standardisation=Standardisation({"Overall": (), "region": "region"}),
        out_dir=str(folder / "study"),
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_stale_stages(spark, study: Study) -> list[str]:
    return [stage for stage, reasons in study_status(spark, study).items() if reasons]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Study:
    study = make_small_study(tmp_path_factory.mktemp("finished"))
    run_study(spark, study)
    return study


@pytest.fixture
def study(finished, tmp_path) -> Study:
    """Copy the completed study to a new output folder for which this process has no in-memory state."""
    return replace(
        finished,
        out_dir=str(
            shutil.copytree(finished.out_dir, tmp_path / "copy", symlinks=True)
        ),
    )


def test_full_run_recomputes_only_stale_stages(spark, study, written_plans):
    before = get_file_mtimes(study.out_dir)
    out = run_study(spark, study)
    assert get_file_mtimes(study.out_dir) == before
    manifest = json.loads(Path(out.path("standardised/_LINEAGE.json")).read_text())
    assert set(manifest["inputs"]) == {"crude", study.standard_population.path}

    lenient = replace(study, censoring=Censoring(threshold=4, view_prefix="lenient_"))
    assert get_stale_stages(spark, lenient) == ["censor", "report"]
    run_study(spark, lenient)
    changed = {
        path.relative_to(out.root).parts[0]
        for path, _ in get_file_mtimes(out.root).items() - before.items()
    }
    assert changed == {"releases", "report"}
    assert ("South", 10_000, "v00000002") in rows(
        spark.table("lenient_standardised"), "subgroup", "rate", "release"
    )
    assert "FileScan csv" not in "".join(written_plans)
    chart_df = results.read_chart_datasets(out, lenient.censoring.threshold)[
        "published_crude"
    ]
    assert rows(chart_df) == rows(results.PUBLISHED_CRUDE.load(out))


def test_censoring_never_uses_case_counts_from_another_run(
    spark, study, tmp_path, written_plans
):
    out = OutputFolder(spark, study.out_dir)
    first_release_df = results.PUBLISHED_STANDARDISED.load(out)
    write_extract(tmp_path, {"North": 10, "South": 30, "East": 11})
    revised_study = replace(
        study, processing=Processing(extract=str(tmp_path / "extract.parquet"))
    )
    with pytest.raises(
        StaleTableError, match="cohort is stale.*extract.parquet was replaced"
    ):
        run_study(spark, revised_study, "censor")
    run_study(spark, revised_study, "process")
    run_study(spark, revised_study, "rates")
    for stage in ("compare", "censor", "report"):
        with pytest.raises(
            StaleTableError, match="standardised is stale, as crude was replaced"
        ):
            run_study(spark, revised_study, stage)
    with pytest.raises(StaleTableError):
        publish_standardised_rates(spark, str(tmp_path), out.root, from_stored=True)

    run_study(spark, revised_study)
    diff_df = compare_releases(
        first_release_df, results.PUBLISHED_STANDARDISED.load(out)
    )
    rounded_df = diff_df.selectExpr(
        "subgroup", "status_before", "status_after", "round(rate_before)", "round(rate)"
    )
    assert rows(rounded_df) == [
        ("East", "absent", "shown", None, 22_000),
        ("North", "shown", "hidden", 40_000, None),
        ("Overall", "shown", "shown", 26_667, 34_000),
        ("South", "hidden", "shown", None, 60_000),
        ("West", "shown", "absent", 30_000, None),
    ]
    assert get_stale_stages(spark, revised_study) == []
    assert "FileScan csv" not in "".join(written_plans)


def test_lineage_check_rejects_altered_or_untracked_tables_but_allows_deleted_inputs(
    spark, study
):
    shutil.rmtree(Path(study.out_dir, "cohort"))
    assert study_status(spark, study)["rates"] == ["cohort is out of date"]
    Path(study.out_dir, "standardised/_LINEAGE.json").unlink()
    with pytest.raises(
        StaleTableError, match="nothing shows that it was made from crude"
    ):
        run_study(spark, study, "censor")
    next(Path(study.out_dir, "crude").rglob("*.csv")).unlink()
    with pytest.raises(StaleTableError, match="crude was altered"):
        run_study(spark, study, "standardise")


def test_staleness_propagates_through_incomplete_upstream_table(spark, study):
    Path(study.out_dir, "crude/_SUCCESS").unlink()
    Path(study.out_dir, "crude/_LINEAGE.json").unlink()
    with pytest.raises(
        StaleTableError,
        match="standardised is stale, as the setting groupings has changed",
    ):
        run_study(spark, replace(study, groupings=["sex"]), "compare")


def test_interrupted_censoring_leaves_previous_release_intact(
    spark, study, monkeypatch
):
    def read_published_rows() -> list:
        return [
            read_csv_rows(folder)
            for folder in sorted(Path(study.out_dir, "publish").glob("*/metric=*"))
        ]

    original_store = results.RateTables.store
    before = read_published_rows()

    def store_only_crude(tables, *args):
        if tables != results.CRUDE:
            raise SimulatedInterruption
        return original_store(tables, *args)

    monkeypatch.setattr(results.RateTables, "store", store_only_crude)
    with pytest.raises(SimulatedInterruption):
        run_study(spark, replace(study, censoring=Censoring(threshold=4)))
    assert read_published_rows() == before and len(before) == 2
    assert get_stale_stages(spark, study) == []


def test_symlink_and_view_expose_only_complete_releases(spark, out):
    publication = Publication(out, views={"numbers_now": "numbers"})

    def count_visible_rows() -> tuple[int, int]:
        return (
            pq.read_table(out.path("publish/numbers")).num_rows,
            spark.newSession().table("numbers_now").count(),
        )

    with publication.next_version() as release:
        release.write_parquet("numbers", spark.range(0, 10, numPartitions=2))
    with publication.next_version() as release:
        release.write_parquet("numbers", spark.range(0, 20, numPartitions=2))
        assert count_visible_rows() == (10, 10)
    assert count_visible_rows() == (20, 20)


def test_publishing_fails_if_symlink_path_is_a_directory(out):
    Path(out.path("publish")).mkdir(parents=True)
    with pytest.raises(FileExistsError, match="must be a link"), Publication(
        out
    ).next_version():
        pass


def test_adding_study_leaves_shared_cohort_and_existing_study_unchanged(
    spark, tmp_path
):
    template = make_small_study(tmp_path)
    strict = replace(template, name="strict", processing=None, out_dir=None)
    lenient = replace(strict, name="lenient", censoring=Censoring(threshold=4))
    programme = Programme(template.processing, [strict], template.out_dir)
    run_programme(spark, programme)
    before = get_file_mtimes(programme.out_dir)

    with pytest.raises(ValueError, match="share the name strict"):
        replace(programme, studies=[strict, replace(lenient, name="Strict")])
    for invalid_study, message in [
        (
            replace(lenient, out_dir=f"{programme.out_dir}/studies/./strict/"),
            "share the output folder",
        ),
        (replace(lenient, out_dir=programme.out_dir), "share the output folder"),
        (
            replace(lenient, groupings=["smoking"]),
            r"study lenient, the shared cohort lacks the column\(s\) smoking",
        ),
        (
            replace(lenient, design=replace(strict.design, conditions=["bd_b"])),
            r"lacks the column\(s\) bd_b",
        ),
    ]:
        with pytest.raises(ValueError, match=message):
            run_programme(spark, replace(programme, studies=[strict, invalid_study]))

    folders = run_programme(spark, replace(programme, studies=[strict, lenient]))
    assert before.items() <= get_file_mtimes(programme.out_dir).items()
    south_rates = (
        results.PUBLISHED_STANDARDISED.load(out).filter("subgroup = 'South'")
        for out in folders.values()
    )
    assert [rows(rates_df, "rate") for rates_df in south_rates] == [
        [(None,)],
        [(10_000,)],
    ]
