"""Test case counts and person-time against hand-computed values and a Python reference implementation."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from epitally.design import Calendar, FollowUp, RateDesign, RateScale, Step, Strata
from epitally.operators import period_sums
from epitally.operators.counting import sum_partial_counts, count_cases, count_pairs
from epitally.operators.rates import crude_rates
from epitally.plans import standard
from epitally.sources.tables import read_table
from tests.support import assert_same_table, rows, table

COHORT_SCHEMA = "index_date string, end_date string, bd_x string"
YEAR_2001 = Calendar(date(2001, 1, 1), date(2001, 12, 31))
COUNT_COLUMNS = ("metric", "period_date", "numerator", "exposure", "n_other")


@pytest.fixture(params=["columns", "sweep"])
def either_method(request, monkeypatch):
    monkeypatch.setattr(
        period_sums, "MOST_PERIODS_AS_COLUMNS", 100 if request.param == "columns" else 0
    )


def compute_reference_counts(spells, design):
    counts = defaultdict(lambda: np.zeros(3, int))
    for entry_date, exit_date, onset in spells:
        has_dates = entry_date is not None and exit_date is not None
        for start, stop in pairwise(design.incidence.bounds):
            if (
                has_dates
                and entry_date < stop
                and exit_date >= start
                and (onset is None or start <= onset > entry_date)
            ):
                days_at_risk = (
                    min(exit_date, stop, onset or stop) - max(entry_date, start)
                ).days
                counts["incidence", start] += (
                    onset is not None and onset < stop,
                    days_at_risk,
                    0,
                )
            else:
                counts["incidence", start] += (0, 0, 1)
        for day in design.prevalence.bounds:
            in_follow_up = has_dates and entry_date <= day <= exit_date
            counts["prevalence", day] += (
                in_follow_up and onset is not None and onset <= day,
                in_follow_up,
                0,
            )
    return sorted((*key, *values.tolist()) for key, values in counts.items())


def generate_random_spells(calendar, n):
    rng = random.Random(n)
    bounds = calendar.bounds
    dates = [
        bound + timedelta(offset)
        for bound in bounds
        for offset in (-1, 0, 1, rng.randrange(-400, 400))
    ]
    return [
        tuple(None if rng.random() < 0.1 else rng.choice(dates) for _ in range(3))
        for _ in range(n)
    ]


def test_calendar_bounds_include_day_after_study_end():
    assert standard.STUDY_YEARS.bounds == [
        date(year, 1, 1) for year in (2001, 2002, 2003, 2004)
    ]
    assert standard.MID_YEARS.bounds == [
        date(year, 7, 1) for year in (2001, 2002, 2003)
    ]


def test_calendar_bounds_keep_clamped_day_after_short_month():
    calendar = Calendar(date(2001, 1, 31), date(2001, 4, 27), Step(months=1))
    assert calendar.bounds == [
        date(2001, 1, 31),
        date(2001, 2, 28),
        date(2001, 3, 28),
        date(2001, 4, 28),
    ]


@pytest.mark.parametrize(
    "make",
    [
        Step,
        RateDesign,
        lambda: Step(years=1, days=-1),
        lambda: Calendar(date(2002, 1, 1), date(2001, 1, 1)),
        lambda: RateDesign(incidence=Calendar(date(2001, 1, 1), date(2001, 6, 1))),
        lambda: RateScale(alpha=5),
    ],
)
def test_rejects_invalid_designs(make):
    with pytest.raises(ValueError):
        make()


def test_incidence_counts_for_individual_patients(spark, either_method):
    cases = {
        "whole year": (("2000-01-01", "2005-01-01", None), (0, 365, 0)),
        "unreadable record": (("2000-01-01", "2005-01-01", "NA"), (0, 365, 0)),
        "new case": (("2000-01-01", "2005-01-01", "2001-01-11"), (1, 10, 0)),
        "case on first day": (("2000-01-01", "2005-01-01", "2001-01-01"), (1, 0, 0)),
        "case next year": (("2000-01-01", "2005-01-01", "2002-01-01"), (0, 365, 0)),
        "case after leaving": (("2000-01-01", "2001-01-06", "2001-06-01"), (1, 5, 0)),
        "earlier case": (("2000-01-01", "2005-01-01", "2000-12-31"), (0, 0, 1)),
        "case on entry": (("2001-03-01", "2005-01-01", "2001-03-01"), (0, 0, 1)),
        "leaves on first day": (("2000-01-01", "2001-01-01", None), (0, 0, 0)),
        "ends before entry": (("2001-03-10", "2001-03-01", None), (0, -9, 0)),
        "no end": (("2000-01-01", "", "2001-06-01"), (0, 0, 1)),
    }
    cohort = table(
        spark,
        f"name string, {COHORT_SCHEMA}",
        [(name, *dates) for name, (dates, _) in cases.items()],
    )
    counts = count_cases(
        cohort, RateDesign(incidence=YEAR_2001), Strata.of_columns("name")
    )
    expected = sorted(
        (name, *expected_counts) for name, (_, expected_counts) in cases.items()
    )
    assert rows(counts, "name", "numerator", "exposure", "n_other") == expected


def test_rows_not_at_risk_add_epsilon_to_incidence_denominator(spark):
    cohort = table(spark, COHORT_SCHEMA, [("2010-01-01", "2011-01-01", None)] * 3)
    design = RateDesign(YEAR_2001, Calendar(date(2001, 7, 1), date(2001, 7, 1)))
    assert rows(
        crude_rates(cohort, design), "metric", "denominator", "rate", "lower_ci"
    ) == [
        ("incidence", pytest.approx(3e-8), 0, None),
        ("prevalence", 0, None, None),
    ]


@pytest.mark.parametrize(
    "step", [Step(years=1), Step(months=5), Step(days=200), Step(months=1, days=100)]
)
def test_both_aggregation_methods_match_reference(spark, either_method, step):
    calendar = Calendar(date(2000, 1, 31), date(2003, 1, 30), step)
    design = RateDesign(calendar, calendar)
    spells = generate_random_spells(calendar, 1500)
    cohort = table(spark, COHORT_SCHEMA.replace("string", "date"), spells)
    assert rows(
        count_cases(cohort, design), *COUNT_COLUMNS
    ) == compute_reference_counts(spells, design)


@pytest.mark.parametrize(
    "step",
    [Step(months=1), Step(months=1, days=30), Step(months=1, days=335), Step(days=45)],
)
def test_counts_over_100_years_match_reference(spark, step):
    calendar = Calendar(date(1950, 1, 31), date(2050, 1, 1), step)
    design = RateDesign(calendar, calendar)
    spells = generate_random_spells(calendar, 300)
    cohort = table(spark, COHORT_SCHEMA.replace("string", "date"), spells)
    assert rows(
        count_cases(cohort, design), *COUNT_COLUMNS
    ) == compute_reference_counts(spells, design)


def test_empty_cohort_has_zero_counts_and_no_strata(spark, either_method):
    cohort = table(spark, f"{COHORT_SCHEMA}, sex string", [])
    assert (
        rows(count_cases(cohort, standard.BOTH_METRICS), "numerator", "exposure")
        == [(0, 0)] * 6
    )
    assert count_cases(
        cohort, standard.BOTH_METRICS, Strata.of_columns("sex")
    ).isEmpty()


def test_cohort_without_conditions_has_no_counts(spark):
    cohort = table(
        spark, "index_date string, end_date string", [("2000-01-01", "2005-01-01")]
    )
    assert count_cases(cohort, standard.BOTH_METRICS).isEmpty()
    assert count_pairs(cohort, standard.BOTH_METRICS).isEmpty()


def test_merges_identical_subgroup_labels_and_labels_missing_values_null(spark):
    values = [("x, y", "z"), ("x", "y, z"), (None, ""), ("null", None)]
    cohort = table(
        spark,
        f"a string, b string, {COHORT_SCHEMA}",
        [(*pair, None, None, None) for pair in values],
    )
    counts = count_cases(
        cohort, RateDesign(incidence=YEAR_2001), Strata.of_groupings([("a", "b")])
    )
    expected = [("Overall", "", 4), ("a, b", "null, null", 2), ("a, b", "x, y, z", 2)]
    assert rows(counts, "group_name", "subgroup", "n_rows") == expected


def test_grouping_columns_are_case_insensitive(spark):
    cohort = table(
        spark,
        f"Sex string, band string, {COHORT_SCHEMA}",
        [("F", "1", None, None, None)],
    )
    counts = count_cases(
        cohort,
        RateDesign(incidence=YEAR_2001),
        Strata.of_groupings(["SEX", ("band", "sex")]),
    )
    assert rows(counts, "group_name", "subgroup") == [
        ("Overall", ""),
        ("SEX", "F"),
        ("band, sex", "1, F"),
    ]


def test_supports_custom_column_names_types_date_format_and_scale(spark):
    schema = "`first day` string, `last.day` date, `BD_MEDI:A:1` string, `Heart, any` date, `band.no` int"
    cohort = table(spark, schema, [("1/1/2001", date(2009, 1, 1), "2/1/2001", None, 3)])
    follow_up = FollowUp("first day", "last.day", "d/M/yyyy")
    design = RateDesign(
        YEAR_2001, None, ["BD_MEDI:A:1", "Heart, any"], follow_up, RateScale(per=1000)
    )
    rates = crude_rates(cohort, design, Strata.of_columns("band.no"))
    assert rows(rates, "condition_name", "`band.no`", "rate") == [
        ("BD_MEDI:A:1", "3", 365_000),
        ("Heart, any", "3", 0),
    ]


def test_missing_follow_up_column_raises_with_column_name(spark):
    with pytest.raises(ValueError, match="lacks the column.*end_date"):
        count_cases(
            table(spark, "index_date string, bd_x string", []), standard.BOTH_METRICS
        )


def test_partial_counts_sum_to_full_cohort_counts(spark, awkward_tables):
    patients = read_table(spark, awkward_tables, "patients")
    strata = Strata.of_groupings(["ethnicity"])
    subsets = [
        patients.filter(predicate).repartition(5)
        for predicate in ("sex = 'F'", "sex <> 'F'")
    ]
    totals = sum_partial_counts(
        *(count_cases(subset, standard.BOTH_METRICS, strata) for subset in subsets)
    )
    assert_same_table(
        totals,
        count_cases(patients, standard.BOTH_METRICS, strata).select(*totals.columns),
    )


def test_counts_300_conditions_in_one_plan(spark):
    condition_exprs = (
        f"IF(id = {n}, '2001-02-01', NULL) AS bd_{n}" for n in range(300)
    )
    cohort = spark.range(300).selectExpr(
        "'2000-01-01' AS index_date", "'2009-01-01' AS end_date", *condition_exprs
    )
    counts = count_cases(cohort, RateDesign(incidence=YEAR_2001))
    assert rows(counts, "numerator", "exposure") == [(1, 299 * 365 + 31)] * 300
