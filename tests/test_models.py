"""Test fitted models against simple reference implementations and held-out patients."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from epitally.functions import poisson_fit
from epitally.operators.derive import QuintileRule
from epitally.operators.propensity import Covariates, fit_propensity, score_propensity
from epitally.operators.regression import fit_rate_ratios
from epitally.plans import models
from epitally.plans import standard_sql as sql
from epitally.sources.tables import read_table
from tests.support import assert_same_table, approx_list, rows, run_sql, table


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fit_trend_by_bisection(cases, person_days, years):
    low, high = -20.0, 20.0
    for _ in range(100):
        slope = (low + high) / 2
        weights = person_days * np.exp(slope * years)
        slope_too_high = np.average(years, weights=weights) > np.average(
            years, weights=cases
        )
        low, high = (low, slope) if slope_too_high else (slope, high)
    baseline_rate = cases.sum() / weights.sum()
    fisher_information = (
        baseline_rate * weights * (years - np.average(years, weights=weights)) ** 2
    ).sum()
    return np.exp(slope), 100_000 * 365 * baseline_rate, fisher_information**-0.5


def fit_ratios_by_iterative_scaling(cases, person_days):
    """Fit rate ratios by alternately scaling to the case totals per stratum and per level.

    Return None if the fit does not converge to positive ratios.
    """
    if not cases.sum(axis=0).all():
        return None
    ratios = np.ones(cases.shape[1])
    for _ in range(20_000):
        prev_ratios = ratios
        ratios = cases.sum(axis=0) / (
            cases.sum(axis=1) / (person_days @ ratios) @ person_days
        )
        if np.allclose(prev_ratios, ratios, rtol=1e-13, atol=0):
            return ratios / ratios[-1]
    return None


def log_loss(exposed, probability):
    return -np.log(np.where(exposed, probability, 1 - probability)).mean()


def test_trends_match_bisection(spark, data_dir):
    spells = sql.follow_up_spells(sql.with_stratum_label("health_region"))
    sums = run_sql(
        sql.incidence_sums(spells, "condition_name, health_region", sql.TREND_YEARS),
        data_dir,
    ).to_pandas()
    fits = rows(models.incidence_trend_fit(spark, data_dir))
    for fit, (key, series) in zip(
        fits, sums.groupby(["condition_name", "health_region"]), strict=True
    ):
        observed = series[series.person_days > 0]
        years = np.array(
            [period_date.year - 2010 for period_date in observed.period_date]
        )
        expected = [None] * 3
        if np.count_nonzero(observed.numerator) >= 2:
            expected = fit_trend_by_bisection(
                observed.numerator.to_numpy(), observed.person_days.to_numpy(), years
            )
        assert fit == (*key, observed.numerator.sum(), *approx_list(expected, 1e-9))
    assert {fit[3] is None for fit in fits} == {True, False}


def test_rate_ratios_match_iterative_scaling(spark, data_dir):
    cohort_query = f"""SELECT *, {sql.quintile("imd_decile")} AS fifth FROM patients
                 WHERE sex IN ('F', 'M') AND fifth IS NOT NULL"""
    query = sql.incidence_sums(
        sql.follow_up_spells(cohort_query), "condition_name, age_category, sex, fifth"
    )
    sums = run_sql(query, data_dir).to_pandas()
    cells = sums.groupby(["condition_name", "age_category", "sex", "fifth"])[
        ["numerator", "person_days"]
    ].sum()
    expected = []
    for condition, crosstab in (
        cells[cells.person_days > 0].unstack(fill_value=0).groupby("condition_name")
    ):
        ratios = fit_ratios_by_iterative_scaling(
            crosstab.numerator.to_numpy(), crosstab.person_days.to_numpy()
        )
        for i, label in enumerate(QuintileRule().labels):
            ratio = None if ratios is None else pytest.approx(ratios[i])
            expected.append((condition, label, crosstab.numerator[label].sum(), ratio))
    assert rows(models.adjusted_rate_ratios(spark, data_dir)) == expected
    assert {row[3] is None for row in expected} == {True, False}


def test_non_estimable_rate_ratios_are_null(spark):
    scenarios = {
        "determined": [("s", "a", 6), ("s", "b", 2)],
        "never in one stratum": [("s", "a", 6), ("t", "b", 2)],
        "infinite": [("s", "a", 6), ("s", "b", 0), ("t", "b", 2)],
    }
    schema = (
        "name string, stratum string, level string, numerator bigint, exposure bigint"
    )
    counts = table(
        spark,
        schema,
        [(name, *cell, 100) for name, cells in scenarios.items() for cell in cells],
    )
    fits = fit_rate_ratios(counts, ["name"], "level", ["a", "b"], ["stratum"]).where(
        "level = 'a'"
    )
    assert rows(fits, "name", "rate_ratio", "status") == [
        ("determined", pytest.approx(3), "fitted"),
        ("infinite", None, "too sparse"),
        ("never in one stratum", None, "too sparse"),
    ]


@pytest.mark.parametrize(
    ("cases", "exposure"), [([1, 10**9], [10**12, 1]), ([10**12, 10**12], [1, 10**15])]
)
def test_poisson_solver_converges_for_extreme_ratios(cases, exposure):
    fit = poisson_fit.fit_poisson(
        np.array(cases), np.array(exposure), np.zeros(2), np.array([[9.0], [10.0]])
    )
    assert np.exp(fit.slopes[0]) == pytest.approx(
        cases[1] / exposure[1] / (cases[0] / exposure[0])
    )


def test_convergence_failures_are_reported(
    spark, small_tables, out, monkeypatch, caplog
):
    monkeypatch.setattr(poisson_fit, "_MOST_STEPS", 1)
    assert (
        models.adjusted_rate_ratios(spark, small_tables, out.root)
        .where("rate_ratio IS NOT NULL")
        .isEmpty()
    )
    assert "did not converge" in caplog.text
    assert ("not converged",) in rows(out.read_parquet("rate_ratios"), "status")


def test_propensity_scores_are_calibrated_and_match_saved_model(spark, data_dir, out):
    result = models.exposure_propensity(spark, data_dir, out.root)
    has_diabetes = f"{sql.day('bd_type_2_diabetes')} IS NOT NULL"
    query = f"SELECT DISTINCT patient_id, age_category, {has_diabetes} AS truth FROM patients"
    scores = (
        run_sql(query, data_dir)
        .to_pandas()
        .merge(result.toArrow().to_pandas(), how="outer", validate="1:1")
    )
    assert (scores.exposed == scores.truth).all()
    assert scores.propensity.between(0, 1, inclusive="neither").all()
    assert scores.propensity.mean() == pytest.approx(scores.exposed.mean(), abs=1e-3)
    age_baseline = scores.groupby("age_category").exposed.transform("mean")
    assert log_loss(scores.exposed, scores.propensity) < log_loss(
        scores.exposed, age_baseline
    )

    covariate_columns = [
        *models.BASELINE_COVARIATES.categorical,
        *models.BASELINE_COVARIATES.banded,
    ]
    patients = (
        read_table(spark, data_dir, "patients")
        .select("patient_id", *covariate_columns)
        .distinct()
    )
    rescored_df = score_propensity(
        PipelineModel.load(out.path("propensity_model")), patients
    )
    assert_same_table(
        rescored_df.select("patient_id", "propensity"),
        result.drop("exposed"),
        tolerance=0,
    )


def test_holdout_propensity_scores_approximate_true_probabilities(spark):
    patients = (
        spark.range(60_000)
        .selectExpr("id", "string(id % 3) AS colour", "double(id % 40) AS size")
        .selectExpr(
            "*", "1 / (1 + exp(2 - int(colour) - 0.5 * floor(size / 10))) AS chance"
        )
        .selectExpr("*", "pmod(xxhash64(id), 10000) < 10000 * chance AS exposed")
    )
    model = fit_propensity(
        patients.where("id < 50000"), "exposed", Covariates(["colour"], {"size": 10})
    )
    holdout_scores = score_propensity(model, patients.where("id >= 50000"))
    assert holdout_scores.selectExpr("max(abs(propensity - chance))").first()[0] < 0.02


@pytest.mark.parametrize("exposed", ["true", "false", "colour = '1'"])
def test_propensity_scores_stay_within_bounds_for_deterministic_exposure(
    spark, exposed
):
    patients = (
        spark.range(3000)
        .selectExpr("string(id % 3) AS colour")
        .selectExpr("*", f"{exposed} AS exposed")
    )
    scores = (
        score_propensity(
            fit_propensity(patients, "exposed", Covariates(["colour"])), patients
        )
        .toArrow()
        .to_pandas()
    )
    assert scores.propensity.between(0, 1, inclusive="neither").all()
    assert log_loss(scores.exposed, scores.propensity) < 0.01


def test_propensity_model_fits_dominant_level_of_high_cardinality_covariate(spark):
    patients = spark.range(20_000).selectExpr(
        "IF(id < 11000, 'large', string(id % 3000)) AS colour",
        "id % 2 * int(id >= 11000) AS shape",
        "id < 11000 OR id % 11 = 0 AS exposed",
    )
    model = fit_propensity(patients, "exposed", Covariates(["colour", "shape"]))
    scores = score_propensity(model, patients).toArrow().to_pandas()
    assert scores.propensity[scores.colour == "large"].min() > 0.99
    assert scores.propensity.mean() == pytest.approx(scores.exposed.mean(), abs=1e-3)
