"""Tests for sparse cohorts, wide extracts and risk curves, using synthetic rows with hand-calculated results."""

from dataclasses import replace
from datetime import date, timedelta
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally.design import Strata
from epitally.operators.counting import count_cases
from epitally.operators.sparse import RECORDS_COLUMN, to_sparse
from epitally.operators.survival import risk_curves
from epitally.plans import standard, studies
from epitally.sources.tables import read_table
from tests.support import assert_same_table, approx_list, rows, table


def test_sparse_and_wide_formats_produce_same_counts(spark, awkward_tables, out):
    patients_df = read_table(spark, awkward_tables, "patients")
    by_sex = Strata.of_columns("sex")
    sparse_df = out.write_parquet("sparse", to_sparse(patients_df))
    design = replace(standard.BOTH_METRICS, conditions=["bd_stroke", "BD_ASTHMA"])
    assert_same_table(
        count_cases(sparse_df, design, by_sex), count_cases(patients_df, design, by_sex)
    )
    with pytest.raises(ValueError, match="bd_scurvy"):
        count_cases(sparse_df, replace(design, conditions=["bd_scurvy"]))


def test_sparse_format_keeps_only_parseable_dates_regardless_of_column_type(spark):
    wide_rows = [("", "", "junk", date(2001, 2, 3), "2002-03-04")]
    cohort_df = table(
        spark,
        "index_date string, end_date string, bd_a string, bd_b date, bd_c string",
        wide_rows,
    )
    assert rows(to_sparse(cohort_df), RECORDS_COLUMN) == [
        ([(1, date(2001, 2, 3)), (2, date(2002, 3, 4))],)
    ]


def test_wide_study_scores_each_subgroup_against_all_conditions(spark, tmp_path):
    """Groups A and B each have 50 female patients aged 0-16, with 20 and 5 hay fever cases and 10 gout cases each."""
    common_header = "INDEX_DATE,END_DATE,SEX,AGE_CATEGORY,ETHNICITY"
    files = {
        "A": (f"{common_header},BD_MEDI:CPRD_HAY_FEVER:1,BD_MEDI:CPRD_GOUT:2", 20, 10),
        "B": (f"{common_header},BD_MEDI:GOUT:8,BD_MEDI:CPRDAURUM_HAYFEVER:9", 10, 5),
    }
    lines = []
    for name, (header, *cases) in files.items():
        records = (
            [
                "2000-01-01,2009-01-01,F,0-16",
                name,
                *("2000-06-01" * (n < k) for k in cases),
            ]
            for n in range(50)
        )
        numbered_lines = enumerate([header, *map(",".join, records)])
        lines += [
            {"file_name": name, "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ]
    pq.write_table(pa.Table.from_pylist(lines), tmp_path / "wide_extract_lines.parquet")
    census = pa.table({"age": ["3"], "sex": ["Female"], "headcount": [7]})
    pq.write_table(census, tmp_path / "standard_population.parquet")

    scores_df = studies.study_wide_extract(spark, str(tmp_path))
    ethnicity_scores_df = scores_df.filter(
        "group_name = 'ethnicity' AND period_date = '2001-07-01'"
    )
    geometric_mean_ratio = (1 * 1 * 1.6 * 0.4) ** (1 / 4)
    assert rows(
        ethnicity_scores_df,
        "condition_name",
        "subgroup",
        "rate",
        "ratio",
        "expected_rate",
    ) == [
        (
            "BD_GOUT",
            "A",
            *approx_list([20_000, 1, 20_000 * geometric_mean_ratio], 1e-12),
        ),
        (
            "BD_GOUT",
            "B",
            *approx_list([20_000, 1, 20_000 * geometric_mean_ratio], 1e-12),
        ),
        (
            "BD_HAY_FEVER",
            "A",
            *approx_list([40_000, 1.6, 25_000 * geometric_mean_ratio], 1e-12),
        ),
        (
            "BD_HAY_FEVER",
            "B",
            *approx_list([10_000, 0.4, 25_000 * geometric_mean_ratio], 1e-12),
        ),
    ]


def test_risk_curve_accounts_for_right_censoring(spark):
    """Of five patients at risk, three become cases on days 2, 5 and 9, and two are right-censored on days 2 and 3."""
    included = [(9, 2), (2, None), (3, 4), (5, 5), (20, 9)]
    excluded = [(9, 0), (9, -1), (0, None), (None, 1)]

    def to_date(offset_days: int | None) -> date | None:
        return (
            None if offset_days is None else date(2001, 1, 1) + timedelta(offset_days)
        )

    patients = [
        (to_date(0), to_date(end_day), to_date(event_day), None)
        for end_day, event_day in included + excluded
    ]
    curves_df = risk_curves(
        table(spark, "index_date date, end_date date, bd_a date, bd_b date", patients)
    )
    assert rows(curves_df) == [
        ("bd_a", 2, 5, 1, *approx_list([0.2, 0.8 * sqrt(1 / 20)], 1e-12)),
        ("bd_a", 5, 2, 1, *approx_list([0.6, 0.4 * sqrt(1 / 20 + 1 / 2)], 1e-12)),
        ("bd_a", 9, 1, 1, 1, None),
    ]
