"""Jobs that fit statistical models for analyses where directly computed rates are insufficient."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.design import RateDesign, Strata
from epitally.functions.parsing import parse_date
from epitally.operators import regression
from epitally.operators.conditions import condition_columns
from epitally.operators.counting import count_cases
from epitally.operators.derive import QuintileRule, with_quintile
from epitally.operators.propensity import Covariates, fit_propensity, score_propensity
from epitally.operators.versions import deduplicate_patients
from epitally.plans import standard
from epitally.session import run_concurrently
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import cross_join_values, materialise, read_table

logger = logging.getLogger(__name__)

BASELINE_COVARIATES = Covariates(
    categorical=("age_category", "sex", "ethnicity", "health_region", "imd_decile"),
    banded={"age": 10, "bmi": 5},
)


def incidence_trend_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit 2000-2020 incidence trends by condition and region, returning the average annual change and 2010 rate."""
    design = RateDesign(incidence=standard.TREND_YEARS)
    counts = count_cases(
        read_table(spark, data_dir, "patients"),
        design,
        Strata.of_columns("health_region"),
    )
    fits = regression.fit_trends(
        counts, ["condition_name", "health_region"], base_year=2010
    )
    fits = fits.withColumnRenamed("base_rate", "rate_2010")
    return _write_fits(OutputFolder(spark, out_dir), "incidence_trends", fits)


def adjusted_rate_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate age- and sex-adjusted incidence rate ratios by deprivation quintile, relative to the least deprived.

    Uses Poisson regression, which, unlike direct standardisation, does not require every quintile to have time at
    risk in every age-sex stratum.
    """
    cohort = with_quintile(
        read_table(spark, data_dir, "patients").filter("sex IN ('F', 'M')")
    )
    strata = Strata.of_columns(*standard.AGE_SEX, "imd_quintile", as_given=True)
    counts = count_cases(cohort, standard.YEARLY_INCIDENCE, strata)
    # Add placeholder rows so that every condition appears in the output even if the filtered cohort is empty.
    counts = counts.unionByName(
        cross_join_values(spark, condition_name=condition_columns(cohort)),
        allowMissingColumns=True,
    )
    fits = regression.fit_rate_ratios(
        counts,
        ["condition_name"],
        "imd_quintile",
        QuintileRule().labels,
        standard.AGE_SEX,
    )
    return _write_fits(OutputFolder(spark, out_dir), "rate_ratios", fits)


def exposure_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each patient's type 2 diabetes propensity score from baseline covariates, for weighting or matching."""
    out = OutputFolder(spark, out_dir)
    exposed = F.isnotnull(parse_date("bd_type_2_diabetes")).alias("exposed")
    covariate_columns = [*BASELINE_COVARIATES.categorical, *BASELINE_COVARIATES.banded]
    baseline_df = read_table(spark, data_dir, "patients").select(
        "patient_id", exposed, *covariate_columns
    )
    patients = materialise(deduplicate_patients(baseline_df))
    if patients.isEmpty():
        return patients.selectExpr(
            "patient_id", "exposed", "double(NULL) AS propensity"
        )
    model = fit_propensity(patients, "exposed", BASELINE_COVARIATES)
    scores = score_propensity(model, patients).select(
        "patient_id", "exposed", "propensity"
    )
    return run_concurrently(
        spark,
        lambda: out.write_parquet("propensity_scores", scores),
        lambda: model.write().overwrite().save(out.path("propensity_model")),
    )[0]


def _write_fits(out: OutputFolder, name: str, fits: DataFrame) -> DataFrame:
    """Write the fit results, log a warning if any failed to converge, and return them without the status column."""
    written_df = out.write_parquet(name, fits)
    if n_rows := written_df.filter(
        F.expr("status") == regression.NOT_CONVERGED
    ).count():
        logger.warning(
            "%d row(s) of %s come from fits that did not converge; see their status",
            n_rows,
            out.path(name),
        )
    return written_df.drop("status")
