"""Tests for standardisation, disparity scoring, censoring and charts, using values that can be checked by hand."""

import math
from datetime import date
from pathlib import Path

import pytest

from epitally.operators import disclosure, disparity
from epitally.operators.charts import build_chart_series
from epitally.operators.received import deduplicate_counts
from epitally.operators.standardise import (
    AgeBands,
    Standardisation,
    band_population,
    standardise,
)
from epitally.plans import (
    crude,
    inequality,
    inequality_sql,
    publication,
    publication_sql,
    received,
)
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import files_signature, read_table
from tests.support import assert_same_table, read_csv_rows, rows, run_sql, table

KEY_SCHEMA = "metric string, condition_name string, period_date date, group_name string, subgroup string"
SERIES_KEY = ("prevalence", "bd_x", date(2001, 7, 1))


@pytest.fixture
def census(spark):
    census_rows = [("5", "Female", 100), ("16", "Female", 300), ("90+", "Male", 7)]
    census_rows += [("Total", "Male", 9), ("5", "Persons", 9)]
    return table(spark, "age string, sex string, headcount bigint", census_rows)


@pytest.fixture(scope="module")
def stored(spark, awkward_tables) -> OutputFolder:
    """Return an output folder in which each downstream table was built from the stored upstream tables."""
    out = OutputFolder(spark)
    crude.crude_rates_stage(spark, awkward_tables, out.root)
    inequality.standardised_rates(spark, awkward_tables, out.root, from_stored=True)
    return out


def test_age_bands_include_lower_bound_regardless_of_label(census):
    assert rows(band_population(census)) == [
        ("0-16", "F", 100),
        ("17-30", "F", 300),
        ("81+", "M", 7),
    ]
    assert rows(band_population(census, AgeBands((0, 18), ("child",)))) == [
        ("child", "F", 400)
    ]


def test_standardised_rates_match_manual_calculation(spark, census):
    strata = {
        "usual": [
            ("0-16", "F", 2, 10.0),
            ("17-30", "F", 3, 30.0),
            ("0-16", "I", 4, 0.0),
        ],
        "no cases": [("0-16", "F", 0, 10.0)],
        "no weight": [("0-16", "F", 2, 10.0), ("0-16", "M", 2, 10.0)],
        "nobody followed": [("0-16", "F", 2, 10.0), ("17-30", "F", 0, 0.0)],
        "Ireland": [("0-16", "F", 2, 10.0)],
    }
    schema = f"{KEY_SCHEMA}, age_category string, sex string, numerator bigint, denominator double"
    counts_df = table(
        spark,
        schema,
        [
            (*SERIES_KEY, "g", name, *row)
            for name, data in strata.items()
            for row in data
        ],
    )
    variance = 1e10 * (100**2 * 2 / 10**2 + 300**2 * 3 / 30**2) / 400**2
    ci_limits = [
        12_500 + math.sqrt(variance / 5) * (limit - 5)
        for limit in (1.623486390, 11.668332079)
    ]
    assert rows(
        standardise(counts_df, census),
        "subgroup",
        "n_cases",
        "rate",
        "dsr_var",
        "lower_ci",
        "upper_ci",
    ) == [
        ("no cases", 0, 0, 0, None, None),
        ("usual", 5, 12_500, *map(pytest.approx, (variance, *ci_limits))),
    ]


@pytest.mark.parametrize(
    "breakdowns", [{"region": "health_region"}, {"Overall": "health_region"}]
)
def test_breakdowns_require_ungrouped_overall(breakdowns):
    with pytest.raises(ValueError, match="Overall"):
        Standardisation(breakdowns)


@pytest.mark.parametrize(
    ("baseline", "baseline_rate"), [("overall", 100), ("expected", 100 * 4 / 2)]
)
def test_disparity_scores_match_manual_calculation(spark, baseline, baseline_rate):
    rate_rows = [("Overall", "Overall", 100.0, 25.0), ("h", "a", 1.0, 1.0)]
    rate_rows += [
        ("g", "a", 200.0, 400.0),
        ("g", "b", 800.0, 1.0),
        ("g", "c", 0.0, 0.0),
    ]
    rates_df = table(
        spark,
        f"{KEY_SCHEMA}, rate double, dsr_var double",
        [(*SERIES_KEY, *row) for row in rate_rows],
    )
    scores_df = disparity.score_subgroups(
        rates_df, disparity.Comparison(["g"], baseline)
    )
    row_a, _, row_c = rows(
        scores_df, "subgroup", "ratio", "expected_rate", *disparity.SCORE_COLUMNS
    )
    standard_error = math.sqrt(400 / 200**2 + 25 / baseline_rate**2)
    error_factor = math.exp(1.959963984540054 * standard_error)
    assert row_a[1:] == pytest.approx(
        (2, 400, math.log(2) / standard_error, 2 / error_factor, 2 * error_factor)
    )
    assert row_c[1:] == (0, pytest.approx(400), None, None, None)


def test_numerator_and_denominator_are_censored_independently(spark):
    schema = "numerator bigint, denominator double, rate double, lower_ci double, upper_ci double"
    counts = [(11, 10.5), (10, 500.0), (12, 10.0), (0, 0.0)]
    rates_df = table(spark, schema, [(*pair, 2.0, 1.0, 3.0) for pair in counts])
    censored = (None, None, None)
    expected = [
        (None, None, *censored),
        (None, 500, *censored),
        (11, 10.5, 2, 1, 3),
        (12, None, *censored),
    ]
    assert rows(disclosure.censor_crude(rates_df)) == expected


def test_standardised_rate_with_null_case_count_is_censored(spark):
    schema = "n_cases bigint, rate double, lower_ci double, upper_ci double"
    rates_df = table(spark, schema, [(n, 2.0, 1.0, 3.0) for n in (None, 10, 11)])
    assert rows(disclosure.censor_standardised(rates_df)) == [
        (None, None, None),
        (None, None, None),
        (2, 1, 3),
    ]


def test_error_bars_are_clipped_to_axis_limits(spark):
    points = [
        ("a", 65.0, None, 500.0),
        ("b", -13.0, -14.0, -12.0),
        ("c", None, 1.0, 9999.0),
    ]
    rates_df = table(
        spark,
        f"{KEY_SCHEMA}, rate double, lower_ci double, upper_ci double",
        [(*SERIES_KEY, "g", *p) for p in points],
    )
    series = rows(
        build_chart_series({"crude": rates_df}),
        "subgroup",
        "y_min",
        "y_max",
        "error_minus",
        "error_plus",
    )
    assert series == [("a", -15, 75, 80, 10), ("b", -15, 75, 1, 1)]


def test_scoring_from_stored_tables_writes_both_mean_ratio_tables(
    spark, awkward_tables, stored
):
    scores_df = inequality.disparity_scores(
        spark, awkward_tables, stored.root, from_stored=True
    )
    assert_same_table(
        scores_df, run_sql(inequality_sql.DISPARITY_SCORES, awkward_tables)
    )
    dates = [
        f"{year}-{month}-01" for year in (2001, 2002, 2003) for month in ("01", "07")
    ]
    assert read_csv_rows(stored.path("disparity/mean_ratios_by_date"))[0] == [
        "metric",
        "group_name",
        *dates,
    ]
    assert len(read_csv_rows(stored.path("disparity/mean_ratios_overall"))) == 1 + 2 * 3


def test_publishing_and_charting_from_stored_tables(
    spark, awkward_tables, stored, caplog
):
    unpublished_df = publication.report_chart_series(
        spark, awkward_tables, stored.root, from_stored=True
    )
    assert set(rows(unpublished_df, "set_name")) == {("crude",), ("standardised",)}
    assert "no charts of the set published_crude" in caplog.text

    before = [
        files_signature(spark, stored.path(name)) for name in ("crude", "standardised")
    ]
    for job, query in (
        (publication.publish_crude_rates, publication_sql.PUBLISH_CRUDE_RATES),
        (
            publication.publish_standardised_rates,
            publication_sql.PUBLISH_STANDARDISED_RATES,
        ),
        (publication.report_chart_series, publication_sql.REPORT_CHART_SERIES),
    ):
        assert_same_table(
            job(spark, awkward_tables, stored.root, from_stored=True),
            run_sql(query, awkward_tables),
        )
    assert before == [
        files_signature(spark, stored.path(name)) for name in ("crude", "standardised")
    ]

    publication.suppression_summary(spark, awkward_tables, stored.root)
    publish_dir = Path(stored.path("publish"))
    assert {
        path.parent.relative_to(publish_dir).as_posix()
        for path in publish_dir.rglob("*.csv")
    } == {
        f"{name}/metric={metric}"
        for name in ("crude", "standardised")
        for metric in ("incidence", "prevalence")
    }
    assert (
        "n_cases" not in read_csv_rows(publish_dir / "standardised/metric=incidence")[0]
    )
    sort_keys = [
        [cell.encode() for cell in row[:6]]
        for row in read_csv_rows(stored.path("report/chart_series"))[1:]
    ]
    assert sort_keys == sorted(sort_keys)


def test_scoring_stored_rates_requires_variance_column(spark, awkward_tables, out):
    out.write_csv(
        "standardised",
        table(spark, f"{KEY_SCHEMA}, rate double", [(*SERIES_KEY, "g", "a", 1.0)]),
        ["metric"],
    )
    with pytest.raises(ValueError, match="lacks the column.*dsr_var"):
        inequality.disparity_scores(spark, awkward_tables, out.root, from_stored=True)


def test_received_counts_are_schema_validated_and_partitioned_by_metric(
    spark, small_tables, out
):
    with pytest.raises(ValueError, match="lacks the column.*denominator"):
        deduplicate_counts(
            read_table(spark, small_tables, "study_counts").drop("denominator")
        )
    received.publish_stored_counts(spark, small_tables, out.root)
    incidence_df = spark.read.parquet(out.path("publish/crude/metric=incidence"))
    assert incidence_df.count() > 0
    assert incidence_df.filter("numerator <= 10 OR denominator <= 10").isEmpty()
