"""Jobs that compute age-sex-standardised rates and compare them across subgroups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.design import RateDesign, Strata
from epitally.operators import disparity
from epitally.operators.conditions import condition_columns
from epitally.operators.derive import QuintileRule, with_quintile
from epitally.operators.indirect import observed_to_expected
from epitally.operators.standardise import (
    Standardisation,
    band_population,
    standardise,
    standardise_cohort,
    parse_crude_strata,
)
from epitally.operators.survival import risk_curves
from epitally.plans import standard
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import cross_join_values, materialise, read_table
from epitally.study import results


def standard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the standard population into age-sex weights for direct standardisation."""
    return band_population(read_table(spark, data_dir, "standard_population"))


def standardised_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Compute age-sex-standardised incidence and prevalence with variance and CIs, overall and by ethnicity and region.

    With ``from_stored``, read the crude tables in ``out_dir`` instead of the cohort.
    """
    out = OutputFolder(spark, out_dir)
    if not from_stored:
        return results.STANDARDISED.store(
            out, standard.standardise_patients(spark, data_dir)
        )
    strata = parse_crude_strata(results.CRUDE.load(out), standard.BREAKDOWNS)
    census = read_table(spark, data_dir, "standard_population")
    return results.STANDARDISED.store(
        out, standardise(strata, census, standard.BREAKDOWNS)
    )


def disparity_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Compare each subgroup's standardised rate with the overall rate: rate ratio with CI, expected rate and z-score.

    With ``from_stored``, read the standardised tables in ``out_dir`` instead of the cohort.
    """
    out = OutputFolder(spark, out_dir)
    rates = (
        results.STANDARDISED.load(out)
        if from_stored
        else standard.standardise_patients(spark, data_dir)
    )
    return results.write_scores(
        out, materialise(rates), disparity.Comparison(), standard.BOTH_METRICS.dates
    )


def mean_ratios_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the subgroup-to-overall rate ratios across conditions for each metric, grouping and date."""
    ratios = disparity.ratios_to_overall(
        materialise(standard.standardise_patients(spark, data_dir))
    )
    means = disparity.mean_ratios(ratios)
    results.write_mean_ratios(
        OutputFolder(spark, out_dir), means, standard.BOTH_METRICS.dates
    )
    return means


def practice_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each practice's standardised prevalence on 1 July 2003 against the overall rate to identify outliers."""
    design = RateDesign(prevalence=standard.LAST_MID_YEAR)
    standardisation = Standardisation({"Overall": (), "practice": "practice_id"})
    rates = materialise(
        standard.standardise_patients(spark, data_dir, design, standardisation)
    )
    scores = disparity.with_scores(disparity.ratios_to_overall(rates))
    return scores.selectExpr(
        "condition_name",
        "subgroup AS practice_id",
        "rate",
        "dsr_var",
        "ratio",
        "z_score",
    )


def practice_expected_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected cases per practice on 1 July 2003, using indirect age-sex standardisation.

    This also covers the many practices that are too small for direct standardisation in ``practice_disparity``.
    """
    design = RateDesign(prevalence=standard.LAST_MID_YEAR)
    ratios = observed_to_expected(
        read_table(spark, data_dir, "patients"), design, "practice_id", standard.AGE_SEX
    )
    return ratios.drop("metric", "period_date")


def deprivation_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly ratio of standardised incidence in the most vs. least deprived quintile for 2000-2020."""
    patients, census = standard.read_tables(
        spark, data_dir, "patients", "standard_population"
    )
    q1, *_, q5 = QuintileRule().labels
    q1_q5_cohort = with_quintile(patients).filter(F.expr("imd_quintile").isin(q1, q5))
    design = RateDesign(incidence=standard.TREND_YEARS)
    rates = standardise_cohort(
        q1_q5_cohort,
        census,
        design,
        Standardisation({"Overall": (), "fifth": "imd_quintile"}),
    )
    # Emit a row for every condition and year, even when neither quintile has a rate.
    date_spine = cross_join_values(
        spark, condition_name=condition_columns(patients), period_date=design.dates
    )
    key_cols = date_spine.columns
    contrasts = disparity.contrast_subgroups(
        rates.unionByName(date_spine, allowMissingColumns=True), q1, q5, key_cols
    )
    measure_exprs = [
        "first_rate AS rate_most",
        "second_rate AS rate_least",
        "ratio",
        "ratio_lower",
        "ratio_upper",
    ]
    return contrasts.selectExpr(*key_cols, *measure_exprs)


def cumulative_risk_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier cumulative risk by days since cohort entry, for each condition and deprivation quintile."""
    return risk_curves(
        with_quintile(read_table(spark, data_dir, "patients")),
        Strata.of_columns("imd_quintile"),
    )
