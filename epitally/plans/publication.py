"""Jobs that prepare rates for publication: tables with small counts suppressed, and chart series.

With ``from_stored``, a job reads the existing rate tables in ``out_dir`` instead of recomputing them from the cohort.
"""

from pyspark.sql import DataFrame, SparkSession

from epitally.design import Strata
from epitally.operators.counting import CaseCounter, count_cases
from epitally.operators.disclosure import summarise_suppression
from epitally.operators.rates import crude_rates, build_rate_table, with_denominator
from epitally.operators.standardise import (
    Standardisation,
    standardise,
    with_case_counts,
)
from epitally.plans import standard
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import materialise, read_table
from epitally.study import results
from epitally.study.settings import Report

CHARTED_GROUPINGS = ("age_category", "sex", "ethnicity", "health_region")
CHARTED_BREAKDOWNS = Standardisation(
    {"Overall": (), "ethnicity": "ethnicity", "region": "health_region"}
)


def publish_crude_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Publish the crude rate tables, suppressing counts of ten or fewer and the rates that would disclose them."""
    out = OutputFolder(spark, out_dir)
    if from_stored:
        crude_df = results.CRUDE.load(out)
    else:
        crude_df = crude_rates(
            read_table(spark, data_dir, "patients"),
            standard.BOTH_METRICS,
            standard.ALL_GROUPS,
        )
    return results.PUBLISHED_CRUDE.store(out, results.censor_crude_rates(crude_df))


def publish_standardised_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Publish the standardised rate tables, suppressing rates based on ten or fewer cases."""
    out = OutputFolder(spark, out_dir)
    if from_stored:
        results.require_same_run(out)
        rates = with_case_counts(
            results.STANDARDISED.load(out), results.CRUDE.load(out), standard.BREAKDOWNS
        )
    else:
        rates = standard.standardise_patients(spark, data_dir)
    return results.PUBLISHED_STANDARDISED.store(
        out, results.censor_standardised_rates(rates)
    )


def suppression_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise suppression per breakdown, flagging cells recoverable by differencing. Written outside ``publish/``."""
    counts = count_cases(
        read_table(spark, data_dir, "patients"),
        standard.BOTH_METRICS,
        standard.ALL_GROUPS,
    )
    return OutputFolder(spark, out_dir).write_csv(
        "not_for_publication/suppression", summarise_suppression(counts)
    )


def report_chart_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Write trend chart points, axis limits and error bars for crude and standardised rates, full and suppressed."""
    out = OutputFolder(spark, out_dir)
    datasets = (
        results.read_chart_datasets(out)
        if from_stored
        else _build_chart_datasets(spark, data_dir)
    )
    if not datasets:
        raise FileNotFoundError(f"{out.root} holds no rate tables to chart")
    report = Report(
        None, ("Overall", *CHARTED_GROUPINGS), tuple(CHARTED_BREAKDOWNS.breakdowns)
    )
    return results.write_chart_series(out, datasets, report)


def _build_chart_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build all four rate datasets by rolling up a single aggregation of the cohort."""
    patients, standard_population = standard.read_tables(
        spark, data_dir, "patients", "standard_population"
    )
    strata = Strata.of_groupings(CHARTED_GROUPINGS)
    counter = CaseCounter(patients, standard.BOTH_METRICS)
    partial_counts = materialise(counter.tally(patients, strata.columns))
    crude_df = build_rate_table(counter.finish(partial_counts, strata), strata)
    stratum_counts = with_denominator(
        counter.finish(partial_counts, CHARTED_BREAKDOWNS.strata)
    )
    standardised_df = standardise(
        stratum_counts, standard_population, CHARTED_BREAKDOWNS
    )
    return {
        "crude": crude_df,
        "published_crude": results.censor_crude_rates(crude_df),
        "standardised": standardised_df,
        "published_standardised": results.censor_standardised_rates(standardised_df),
    }
