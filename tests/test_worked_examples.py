"""Tests of jobs on small synthetic inputs, with expected results calculated by hand from each job's requirements."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from epitally.plans import cleaning, crude, inequality, linkage, publication, received
from tests.support import arrow_table, rows

DAY = date(2005, 1, 1)
FOLLOW_UP_DATES = ("1999-01-01", "2030-01-01")
AGE_SEX = "AGE_CATEGORY, SEX"
BY_REGION = "AGE_CATEGORY, SEX, REGION"
Z_95 = 1.959963984540054


@pytest.fixture
def folder(tmp_path):
    """Return a Parquet writer for (schema, rows) tables that adds a standard population with a 1:3 female:male ratio."""

    def write_tables(**tables: tuple[str, list]) -> str:
        standard_population = (
            "age string, sex string, headcount long",
            [("5", "Female", 100), ("5", "Male", 300)],
        )
        for name, (schema, values) in {
            "standard_population": standard_population,
            **tables,
        }.items():
            pq.write_table(arrow_table(schema, values), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def texts(*column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names)


def study_counts(*counts: tuple[int, str, str, int, float]) -> tuple[str, list]:
    """Build the schema and rows for one condition and date from (study, group, subgroup, numerator, denominator)."""
    schema = f"{texts('metric', 'condition_name')}, period_date date, study_id long, {texts('group_name', 'subgroup')}"
    return f"{schema}, numerator long, denominator double", [
        ("prevalence", "A_B", DAY, *row) for row in counts
    ]


def test_moved_practice_report_and_link_stats(spark, folder):
    moves = [
        (1, "1", "8"),
        (2, "1", "9"),
        (3, "2", "9"),
        (4, "3", None),
        (5, "4", "7"),
        (6, None, "9"),
    ]
    data_dir = folder(
        practice_moves=(f"line_no long, {texts('gold_pracid', 'aurum_pracid')}", moves),
        gold_extract=("practice_id string", ["p1", "p1", "p3", None]),
        aurum_extract=("practice_id string", ["p9", "p9", "p9", "p8", None]),
    )
    assert rows(linkage.moved_practice_report(spark, data_dir)) == [
        ("p1", "p9", 2, 3, True),
        ("p2", "p9", 0, 3, False),
        ("p3", None, 1, 0, False),
        ("p4", "p7", 0, 0, False),
    ]
    assert rows(linkage.practice_link_stats(spark, data_dir)) == [(2, 1, 1, 1, 1, 1)]


def test_reports_link_key_violations(spark, folder):
    data_dir = folder(
        gold_extract=("patient_id long", [1, 2]),
        aurum_extract=("patient_id long", [2, 3]),
        hospital_records=(
            "patid long, code string",
            [(1, "a"), (3, None), (3, None), (3, ""), (9, "b"), (9, "b")],
        ),
    )
    assert rows(linkage.link_key_violations(spark, data_dir)) == [
        (2, 1, 1, 0, 0),
        (3, 0, 1, 3, 2),
        (9, 0, 0, 2, 1),
    ]


def test_missingness_counts_nulls_blanks_and_placeholders(spark, folder):
    schema = texts(
        "practice_id", "ethnicity", "index_date", "end_date", "age", "health_region"
    )
    values = [("p1", value) for value in (None, "", "MISSING", "none", "NA")] + [
        (None, "None"),
        ("", "null"),
    ]
    data_dir = folder(
        gold_extract=(schema, [(*row, *"xxxx") for row in values]),
        aurum_extract=(schema, []),
    )
    assert rows(
        cleaning.extract_missingness(spark, data_dir).filter(
            "column_name = 'ethnicity'"
        )
    ) == [
        ("gold", "null", "ethnicity", 2, 0, 0, 1, 50),
        ("gold", "p1", "ethnicity", 5, 1, 1, 2, 80),
    ]


def test_stratum_labels_and_marginal_totals_of_received_counts(spark, folder):
    strata = [
        (1, BY_REGION, f"0-16, {sex}, North Vale", n, 100.0)
        for sex, n in (("F", 1), ("M", 2), ("I", 4))
    ]
    direct_counts = [
        (1, "REGION", "North Vale", 7, 0.0),
        (1, "REGION", "null", 5, 10.0),
        (1, "Overall", "", 12, 400.0),
    ]
    mismatched_counts = [
        (1, BY_REGION, "81+, F, Fen", 3, 100.0),
        (1, "REGION", "Fen", 4, 100.0),
    ]
    data_dir = folder(
        study_counts=study_counts(
            *strata, strata[0], *direct_counts, *mismatched_counts
        )
    )
    assert rows(
        received.split_stratum_labels(spark, data_dir),
        "std_group",
        "rest_label",
        "rate",
    ) == [
        ("", "", 3000),
        ("0-16, F", "NorthVale", 1000),
        ("0-16, M", "NorthVale", 2000),
        ("81+, F", "Fen", 3000),
        ("Fen", "", 4000),
        ("NorthVale", "", 0),
        ("NotSpecified", "", 50_000),
    ]
    marginal_totals = rows(
        received.marginal_numerators(spark, data_dir),
        "group_name",
        "subgroup",
        "numerator",
    )
    assert marginal_totals == [
        ("Overall", "Overall", 12),
        ("REGION", "Fen", 3),
        ("REGION", "NorthVale", 3),
    ]
    consistency_df = received.marginal_consistency_check(spark, data_dir)
    assert rows(
        consistency_df, "subgroup", "summed_numerator", "direct_numerator", "verdict"
    ) == [
        ("Fen", 3, 4, "differs"),
        ("NorthVale", 7, 7, "equal"),
        ("null", None, 5, "unmatched"),
    ]


def test_pooling_sums_counts_instead_of_averaging_rates(spark, folder):
    counts = [(1, "Overall", "", 2, 100.0)] * 2 + [
        (2, "Overall", "", 2, 100.0),
        (3, "Overall", "", 1, 800.0),
    ]
    pooled_df = received.pool_study_counts(
        spark, folder(study_counts=study_counts(*counts))
    )
    actual = rows(
        pooled_df,
        "n_studies",
        "numerator",
        "denominator",
        "rate",
        "lower_ci",
        "upper_ci",
    )
    assert actual == [(3, 5, 1000, 500, approx(162.348639), approx(1166.833208))]


def test_suppresses_small_count_rate_and_variance_even_with_missing_strata(
    spark, folder
):
    incomplete_strata = [
        (1, "Overall", "", 40, 900.0),
        (1, AGE_SEX, "0-16, F", 2, 100.0),
    ]
    publishable_counts = [
        (2, AGE_SEX, "0-16, F", 5, 100.0),
        (2, AGE_SEX, "0-16, M", 6, 100.0),
    ]
    small_counts = [
        (2, BY_REGION, "0-16, F, Fen", 0, 50.0),
        (2, BY_REGION, "0-16, F, Moor", 10, 50.0),
    ]
    data_dir = folder(
        study_counts=study_counts(
            *incomplete_strata, *publishable_counts, *small_counts
        )
    )
    published_df = received.publish_standardised_counts(spark, data_dir)
    assert rows(published_df, "study_id", "subgroup", "rate", "dsr_var") == [
        (1, "Overall", None, None),
        (2, "Fen", None, None),
        (2, "Moor", None, None),
        (2, "Overall", approx((5000 + 3 * 6000) / 4), approx(1e6 * (5 + 9 * 6) / 16)),
    ]
    assert published_df.filter(
        "rate IS NULL AND coalesce(lower_ci, upper_ci) IS NOT NULL"
    ).isEmpty()


def test_single_suppressed_cell_is_recoverable(spark, folder):
    schema = texts(
        "index_date",
        "end_date",
        "bd_a",
        "age_category",
        "health_region",
        "sex",
        "ethnicity",
    )
    patients = [
        (
            *FOLLOW_UP_DATES,
            "2000-01-01",
            "0-16",
            "Fen",
            "F" if n < 11 else "M",
            "ab"[n % 2],
        )
        for n in range(14)
    ]
    summary_df = publication.suppression_summary(
        spark, folder(patients=(schema, patients))
    )
    filtered_df = summary_df.filter(
        "period_date = '2001-07-01' AND group_name IN ('sex', 'ethnicity', 'health_region')"
    )
    assert rows(
        filtered_df, "group_name", "n_cells", "n_hidden", "hidden_cases", "recoverable"
    ) == [
        ("ethnicity", 2, 2, 14, False),
        ("health_region", 1, 0, 0, False),
        ("sex", 2, 1, 3, True),
    ]


def test_comorbidity_prevalence_and_multimorbidity_incidence(spark, folder):
    dates = [
        ("2000-01-01", "2002-03-15"),
        ("2000-01-01", None),
        (None, "2004-01-01"),
        (None, None),
    ]
    data_dir = folder(
        patients=(
            texts("index_date", "end_date", "bd_b", "bd_a"),
            [FOLLOW_UP_DATES + pair for pair in dates],
        )
    )
    prevalence = rows(crude.comorbidity_prevalence(spark, data_dir))
    assert prevalence == [
        ("bd_a", "bd_b", 1, 1, 100_000, 2),
        ("bd_b", "bd_a", 1, 2, 50_000, 2),
    ]
    # 15 March is 73 days after 1 January, so that patient contributes 0.2 person-years in 2002.
    assert rows(
        crude.multimorbidity_incidence(spark, data_dir).drop(
            "rate", "lower_ci", "upper_ci"
        )
    ) == [
        ("bd_a", "bd_b", date(2001, 1, 1), 0, 4),
        ("bd_a", "bd_b", date(2002, 1, 1), 1, approx(3.2)),
        ("bd_a", "bd_b", date(2003, 1, 1), 0, approx(3 + 1e-8, abs=1e-12)),
    ]


def test_deprivation_gap_trend(spark, folder):
    schema = texts(
        "index_date", "end_date", "age_category", "sex", "imd_decile", "bd_a"
    )
    patients = (
        [("1", "2010-01-01")] * 2
        + [("2", None), ("5", "2010-01-01"), ("9", "2010-01-01")]
        + [("10", None)] * 2
    )
    data_dir = folder(
        patients=(
            schema,
            [(*FOLLOW_UP_DATES, "0-16", "F", *patient) for patient in patients],
        )
    )
    gaps_df = inequality.deprivation_gap_trend(spark, data_dir).filter(
        "year(period_date) IN (2009, 2010)"
    )
    error_factor = math.exp(Z_95 * math.sqrt(1 / 2 + 1 / 1))
    assert rows(gaps_df.drop("condition_name", "period_date")) == [
        (0, 0, None, None, None),
        (
            approx(200_000),
            approx(50_000),
            approx(4),
            approx(4 / error_factor),
            approx(4 * error_factor),
        ),
    ]


def test_expected_cases_adjust_for_practice_demographics(spark, folder):
    schema = texts(
        "index_date", "end_date", "age_category", "practice_id", "sex", "bd_a"
    )
    patients = [("p1", "F", "2000-01-01")] * 2 + [
        ("p1", "F", None),
        ("p2", "F", None),
        ("p2", "M", None),
    ]
    data_dir = folder(
        patients=(
            schema,
            [(*FOLLOW_UP_DATES, "0-16", *patient) for patient in patients],
        )
    )
    actual = rows(
        inequality.practice_expected_cases(spark, data_dir),
        "practice_id",
        "observed",
        "expected",
        "ratio",
    )
    assert actual == [("p1", 2, 1.5, approx(4 / 3)), ("p2", 0, 0.5, 0)]
