"""Test that approximate results match exact results within their stated error bounds."""

import math

import pytest

from epitally.operators.distributions import approximate_quartiles
from epitally.operators.previews import estimate_patient_counts, sample_patients
from epitally.plans import previews
from epitally.plans import standard_sql as sql
from tests.support import assert_same_table, rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_sql_rows(query, data_dir) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(query, data_dir).to_pylist())


def test_practice_quartiles_have_rank_error_within_one_percent(spark, data_dir):
    query = f"""SELECT {sql.stratum_label("practice_id")}, list(bmi ORDER BY bmi)
                    FROM patients WHERE isfinite(bmi) GROUP BY 1"""
    actual = rows(previews.approx_practice_quartiles(spark, data_dir))
    expected = collect_sql_rows(query, data_dir)
    for (name, n, min_bmi, *quartiles, max_bmi), (practice, values) in zip(
        actual, expected, strict=True
    ):
        assert (name, n, min_bmi, max_bmi) == (
            practice,
            len(values),
            values[0],
            values[-1],
        )
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = max(1, math.floor((p - 0.01) * n))
            max_rank = min(n, math.ceil((p + 0.01) * n) + 1)
            assert values[min_rank - 1] <= quartile <= values[max_rank - 1]


def test_quartiles_remain_accurate_when_many_sketches_are_merged(spark):
    df = spark.range(0, 1_000_000, 1, 50).selectExpr(
        "'all' AS name", "double(id * 7919 % 1000000) AS x"
    )
    (quartiles,) = rows(approximate_quartiles(df, ["name"], "x"), "q1", "median", "q3")
    assert quartiles == pytest.approx((250_000, 500_000, 750_000), abs=1000)


def test_case_counts_are_exact_below_sketch_capacity(spark, data_dir):
    source = "FROM patients UNION ALL BY NAME FROM patient_updates WHERE NOT withdrawn"
    query = f"""
        SELECT condition_name, group_name, subgroup, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients
        FROM ({sql.follow_up_spells(sql.explode_groups(["health_region"], source))}) WHERE recorded IS NOT NULL GROUP BY ALL"""
    assert_same_table(
        previews.approx_case_counts(spark, data_dir), run_sql(query, data_dir)
    )


def test_estimates_above_sketch_capacity_are_accurate_and_ignore_duplicates_and_order(
    spark,
):
    columns = [
        "id * 977 AS patient_id",
        "string(id % 3) AS region",
        "'2001-01-01' AS bd_x",
    ]
    cohort = spark.range(300_000).selectExpr(*columns)
    estimates = rows(
        estimate_patient_counts(cohort, "region"), "subgroup", "n_patients"
    )
    assert dict(estimates) == pytest.approx(
        {"": 300_000, "0": 100_000, "1": 100_000, "2": 100_000}, rel=0.03
    )
    assert (
        rows(
            estimate_patient_counts(cohort.union(cohort).repartition(3), "region"),
            "subgroup",
            "n_patients",
        )
        == estimates
    )


def test_patient_sampling_is_independent_of_duplicates_and_partitioning(spark):
    cohort = spark.range(50_000).selectExpr("id * 10 AS patient_id")
    sample = rows(sample_patients(cohort, 0.1))
    assert len(sample) == pytest.approx(5000, abs=4 * math.sqrt(4500))
    assert rows(sample_patients(cohort.union(cohort).repartition(3), 0.1)) == sample
    assert len(
        set(rows(sample_patients(cohort, 0.1, seed=1))) & set(sample)
    ) == pytest.approx(500, abs=90)


def test_prevalence_preview_matches_stored_sample_and_approximates_ten_percent_of_cohort_counts(
    spark, data_dir, out
):
    preview = previews.sampled_prevalence_preview(spark, data_dir, out.root)
    sample_query = f"FROM read_parquet('{out.path('sampled_cohort')}/*.parquet')"
    assert_same_table(
        preview,
        run_sql(
            sql.with_rate(
                sql.prevalence(sql.follow_up_spells(sample_query), "condition_name")
            ),
            data_dir,
        ),
    )
    cohort_prevalence = collect_sql_rows(
        sql.prevalence(
            sql.follow_up_spells("SELECT DISTINCT * FROM patients"), "condition_name"
        ),
        data_dir,
    )
    for sample_row, cohort_row in zip(rows(preview), cohort_prevalence, strict=True):
        for count, total in zip(sample_row[2:4], cohort_row[2:4], strict=True):
            assert abs(count - total / 10) <= 6 * math.sqrt(0.09 * total) + 3
