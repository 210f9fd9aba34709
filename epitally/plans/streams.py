"""Structured Streaming jobs that read a table as a file stream.

Each job processes the available files, stops, and returns the stored result. Rerunning with the same ``out_dir``
processes only new files. ``files_per_batch`` limits the size of each micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.design import INCIDENCE, PREVALENCE, RateDesign, Strata
from epitally.incremental.corrections import CorrectedCounts
from epitally.operators import conditions, derive, practice_moves, quality
from epitally.operators.counting import filter_by_follow_up_overlap
from epitally.operators.deprivation import link_deprivation
from epitally.operators.rates import (
    CI_COLUMNS,
    build_rate_table,
    select_metric,
    with_denominator,
)
from epitally.operators.standardise import Standardisation, standardise
from epitally.plans import standard
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import materialise, read_table, table_path
from epitally.streaming import intake
from epitally.streaming.arrivals import read_arrivals
from epitally.streaming.running_rates import RunningRates
from epitally.study.results import censor_standardised_rates


def stream_incidence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute yearly incidence from the cohort stream: overall, by sex, and by age and sex."""
    stream_df = _read_table_stream(spark, data_dir, "patients", files_per_batch)
    groups = Strata.of_groupings(["sex", standard.AGE_SEX])
    return _stream_crude_rates(
        stream_df,
        OutputFolder(spark, out_dir),
        INCIDENCE,
        standard.YEARLY_INCIDENCE,
        groups,
    )


def stream_prevalence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute mid-year prevalence from the cohort stream: overall, by ethnicity, region and both."""
    stream_df = _read_table_stream(spark, data_dir, "patients", files_per_batch)
    groups = Strata.of_groupings(
        ["ethnicity", "health_region", ("ethnicity", "health_region")]
    )
    return _stream_crude_rates(
        stream_df,
        OutputFolder(spark, out_dir),
        PREVALENCE,
        standard.MID_YEAR_PREVALENCE,
        groups,
    )


def stream_published_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    view: str | None = None,
) -> DataFrame:
    """Republish overall and regional standardised rates after each micro-batch, with small-count suppression.

    Readers of ``publish/standardised`` or the catalog ``view`` always see a complete snapshot.
    """
    population_df = read_table(spark, data_dir, "standard_population")
    standardisation = Standardisation({"Overall": (), "region": "health_region"})

    def build_published_rates(counts_df: DataFrame) -> DataFrame:
        return censor_standardised_rates(
            standardise(with_denominator(counts_df), population_df, standardisation)
        ).drop("dsr_var")

    rates = RunningRates(
        OutputFolder(spark, out_dir),
        "censored_versions",
        build_published_rates,
        "standardised",
        view,
    )
    stream_df = _read_table_stream(spark, data_dir, "patients", files_per_batch)
    rates.follow_cohort(
        stream_df, standard.BOTH_METRICS, standardisation.strata
    ).awaitTermination()
    return rates.current()


def stream_corrected_prevalence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update mid-year prevalence from corrections and withdrawals, which may be late, duplicated or out of order."""
    out = OutputFolder(spark, out_dir)
    patients_df = filter_by_follow_up_overlap(
        read_table(spark, data_dir, "patients"), standard.MID_YEARS
    )
    counts = CorrectedCounts(
        patients_df, out.path("prevalence_counts"), standard.MID_YEAR_PREVALENCE
    )

    def compute_prevalence(counts_df: DataFrame) -> DataFrame:
        return select_metric(build_rate_table(counts_df), PREVALENCE).drop(*CI_COLUMNS)

    rates = RunningRates(out, "corrected_prevalence", compute_prevalence)
    rates.follow_updates(
        _read_table_stream(spark, data_dir, "patient_updates", files_per_batch), counts
    ).awaitTermination()
    return rates.current()


def stream_process_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean the streamed GOLD extract, parse its dates and enrich it with practice-level deprivation.

    Rows from practices that migrated to Aurum are excluded. All columns are stored; only the main ones are returned.
    """
    out = OutputFolder(spark, out_dir)
    static_tables = ("aurum_extract", "practice_moves", "practice_deprivation")
    aurum_df, migrations_df, deprivation_df = standard.read_tables(
        spark, data_dir, *static_tables
    )
    # A stream-static join re-evaluates its static side in every micro-batch, so materialise it to scan Aurum only once.
    superseded_df = materialise(
        practice_moves.find_superseded_practices(aurum_df, migrations_df)
    )

    stream_df = derive.blanks_to_null(
        conditions.clean_export_columns(
            _read_table_stream(spark, data_dir, "gold_extract", files_per_batch)
        )
    )
    stream_df = quality.with_typed_dates(
        conditions.harmonise_conditions(
            practice_moves.exclude_practices(stream_df, superseded_df)
        )
    )
    stream_df = derive.with_age_group(
        derive.with_quintile(
            link_deprivation(stream_df, [deprivation_df]),
            derive.QuintileRule("imd_pracid"),
        )
    )
    intake.append_to_cohort(stream_df, out).awaitTermination()
    return intake.read_committed_rows(stream_df, out).select(
        "patient_id",
        "practice_id",
        "index_date",
        "end_date",
        "bd_asthma",
        "imd_pracid",
        "imd_quintile",
        "age_binary",
    )


def stream_deduplicated_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the patient stream into a cohort table so that redelivered patients are not double-counted."""
    out = OutputFolder(spark, out_dir)
    read_stream = partial(
        _read_table_stream,
        data_dir=data_dir,
        name="patients",
        files_per_batch=files_per_batch,
    )
    intake.deduplicate_arrivals(read_stream, out).awaitTermination()
    return intake.read_committed_rows(read_stream(spark), out)


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read a table as a file stream, applying the schema of its existing files to all later files."""
    return read_arrivals(
        spark,
        table_path(data_dir, name),
        read_table(spark, data_dir, name).schema,
        files_per_batch,
    )


def _stream_crude_rates(
    stream_df: DataFrame,
    out: OutputFolder,
    metric: str,
    design: RateDesign,
    groups: Strata,
) -> DataFrame:
    rates = RunningRates(
        out,
        metric,
        lambda counts_df: select_metric(build_rate_table(counts_df, groups), metric),
    )
    rates.follow_cohort(stream_df, design, groups).awaitTermination()
    return rates.current()
