"""Test that empty inputs produce either empty results or a fixed set of zero-count rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epitally.plans import crude, descriptive, inequality, models, studies


@pytest.fixture(scope="module")
def empty_tables(awkward_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_tables).iterdir():
        pq.write_table(pq.read_table(path).slice(0, 0), data_dir / path.name)
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (crude.crude_rates_from_csv, 0),
        (crude.comorbidity_prevalence, 16 * 15),
        (descriptive.table1_chi_square, 5),
        (inequality.deprivation_gap_trend, 16 * 21),
        (models.adjusted_rate_ratios, 16 * 5),
        (models.exposure_propensity, 0),
        (studies.study_young_people, 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_tables, job, n_rows):
    assert job(spark, empty_tables).toArrow().num_rows == n_rows
