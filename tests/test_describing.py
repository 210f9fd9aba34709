"""Test descriptive statistics, two-group hypothesis tests and the Table 1 report."""

import numpy as np
import pytest

from epitally.operators import describe
from epitally.operators.distributions import exact_quantiles, histogram
from epitally.operators.table_one import TableOne
from epitally.study.results import write_table_one
from tests.support import read_csv_rows, rows, spark_settings, table

PEOPLE_SCHEMA = "arm string, colour string, size double"


@pytest.fixture
def people(spark):
    treated = [
        ("treated", "red, dark", 1.0),
        ("treated", "red, dark", 2.0),
        ("treated", "MISSING", 6.0),
    ]
    return table(
        spark,
        PEOPLE_SCHEMA,
        [*treated, ("control", "blue", 4.0), ("control", "red, dark", None)],
    )


@pytest.mark.parametrize("n_slices", ["1", "37"])
def test_quantiles_are_exact_regardless_of_partition_count(spark, n_slices):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.lognormal(0, 8, 2000),
        "clustered": 25 + rng.random(1001) * 1e-9,
        "heaped": np.r_[np.zeros(700), rng.normal(size=700)],
        "pair": np.array([1.0, 2.0]),
        "single": np.array([0.1]),
    }
    values = [(name, float(x)) for name, xs in groups.items() for x in xs] + [
        ("pair", None),
        ("nothing", None),
    ]
    quantiles = {f"q{n}": p for n, p in enumerate((0, 0.25, 0.5, 0.9, 1))}
    conf = {
        "spark.sql.shuffle.partitions": n_slices,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, conf):
        actual = rows(
            exact_quantiles(
                table(spark, "name string, x double", values), ["name"], "x", quantiles
            )
        )
    assert [row[:2] for row in actual] == sorted(
        (name, len(xs)) for name, xs in groups.items()
    )
    for name, _, *results in actual:
        assert results == pytest.approx(
            np.quantile(groups[name], list(quantiles.values())), rel=1e-12
        )


def test_histogram_series_share_bins_within_chart(spark):
    values = [("a", "F", 0), ("a", "F", 4), ("a", "M", 5), ("a", "M", 10)]
    values += [("b", "F", 7), ("b", "F", 7), ("b", "F", None)]
    counts = histogram(
        table(spark, "chart string, sex string, x int", values),
        ["chart"],
        ["sex"],
        "x",
        bins=2,
    )
    assert rows(counts) == [
        ("a", "F", 0, 0, 5, 2),
        ("a", "M", 1, 5, 10, 2),
        ("b", "F", 0, 7, 7, 2),
    ]


def test_histogram_of_floats_matches_numpy(spark):
    values = np.random.default_rng(5).normal(26, 5, 500)
    counts = histogram(
        table(spark, "chart int, x double", [(1, x) for x in values]),
        ["chart"],
        [],
        "x",
        bins=7,
    )
    expected, edges = np.histogram(values, 7)
    assert rows(counts, "bin_start", "n") == list(
        zip(map(pytest.approx, edges), expected, strict=False)
    )


def test_chi_square_applies_yates_correction_and_handles_degenerate_tables(spark):
    cells = {("a", "yes"): 12, ("a", "no"): 5, ("b", "yes"): 7, ("b", "no"): 9}
    cohort = table(
        spark,
        "arm string, answer string",
        [cell for cell, n in cells.items() for _ in range(n)],
    )
    cohort = cohort.selectExpr(
        "*",
        "'same' AS constant",
        "'none' AS absent",
        "IF(arm = 'a', answer, '') AS one_sided",
    )
    variables = cohort.columns[1:]
    statistic = 33 * (abs(12 * 9 - 5 * 7) - 33 / 2) ** 2 / (17 * 16 * 19 * 14)
    assert rows(
        describe.chi_square_tests(
            describe.level_counts(cohort, variables, "arm"), variables
        )
    ) == [
        ("absent", 0, 0, None, None),
        ("answer", 33, 1, pytest.approx(statistic), pytest.approx(0.2276, abs=1e-4)),
        ("constant", 33, 0, 0, 1),
        ("one_sided", 17, 1, None, None),
    ]


def test_t_test_handles_single_observation_and_zero_variance(spark, people):
    assert rows(
        describe.t_tests(
            describe.moments(people, ["size"], "arm"), ["size"], ["treated"]
        )
    ) == [
        (
            "size",
            3,
            1,
            pytest.approx(-1 / (7 * 4 / 3) ** 0.5),
            2,
            pytest.approx(0.7745, abs=1e-4),
        )
    ]
    zero_variance_df = spark.range(0, 1000, 1, 7).selectExpr(
        "id % 2 AS arm", "0.1D + id % 2 AS size"
    )
    assert rows(
        describe.t_tests(describe.moments(zero_variance_df, ["size"], "arm"), ["size"])
    ) == [("size", 500, 500, None, None, None)]


def test_rejects_more_than_two_groups(people):
    with pytest.raises(ValueError, match="exactly two groups"):
        describe.chi_square_tests(
            describe.level_counts(people, ["arm"], "colour"), ["arm"]
        )
    with pytest.raises(ValueError, match="exactly two groups"):
        describe.t_tests(describe.moments(people, ["size"], "colour"), ["size"])


def test_table_one_labels_each_variable_once(people, out):
    write_table_one(out, people, TableOne(["colour", "arm"], ["size"]))
    assert read_csv_rows(out.path("report/table1")) == [
        ["Group", "Subgroup", "Missing", "Count"],
        ["colour", "blue", "1 (20.0%)", "1 (25.0%)"],
        ["", "red, dark", "", "3 (75.0%)"],
        ["arm", "control", "0 (0.0%)", "2 (40.0%)"],
        ["", "treated", "", "3 (60.0%)"],
        ["size", "mean std", "1 (20.0%)", "3.25 2.22"],
        ["", "median min max", "", "3.0 1.0 6.0"],
    ]


def test_table_one_comparison_writes_group_names_above_headers(people, out):
    write_table_one(
        out, people, TableOne(["colour"], ["size"], "arm", ("treated", "control"))
    )
    assert read_csv_rows(out.path("report/table1")) == [
        ["", "", "Group_treated", "", "Group_control", "", ""],
        ["Group", "Subgroup", "Missing", "Count", "Missing", "Count", "pvalue"],
        ["colour", "blue", "1 (33.33%)", "0 (0.0%)", "0 (0.0%)", "1 (50.0%)", "1.0"],
        ["", "red, dark", "", "2 (100.0%)", "", "1 (50.0%)", ""],
        ["size", "mean std", "0 (0.0%)", "3.0 2.65", "1 (50.0%)", "", "0.77"],
        ["", "median min max", "", "2.0 1.0 6.0", "", "4.0 4.0 4.0", ""],
    ]


def test_table_one_groups_default_to_sorted_order(people, out):
    write_table_one(out, people, TableOne(["colour"], group="arm"))
    assert read_csv_rows(out.path("report/table1"))[0] == [
        "",
        "",
        "Group_control",
        "",
        "Group_treated",
        "",
        "",
    ]


def test_table_one_cells_are_null_for_empty_group(people, out):
    layout = TableOne(["colour"], ["size"], "arm", ("treated", "control"))
    comparison = write_table_one(out, people.filter("arm = 'control'"), layout)
    assert (
        rows(comparison, "first_missing", "first_count", "p_value")
        == [(None, None, None)] * 4
    )
