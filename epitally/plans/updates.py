"""Jobs that incrementally update stored tables from new deliveries and corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.design import PREVALENCE, Strata
from epitally.incremental.cohort import CohortHistory, UpdatedCohort
from epitally.incremental.corrections import CorrectedCounts
from epitally.incremental.deliveries import DeliveryCounts
from epitally.incremental.linking import LinkableCohort
from epitally.operators.derive import blanks_to_null
from epitally.operators.practice_moves import link_sources
from epitally.operators.rates import (
    CI_COLUMNS,
    crude_rates,
    select_metric,
    with_denominator,
    with_rates,
)
from epitally.plans import standard
from epitally.sources.folders import claim_folder
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import fingerprint, read_table, source_signature

LOAD_DAYS = (date(2022, 9, 30), date(2022, 10, 31), date(2022, 11, 30))


def merge_partial_sums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute yearly incidence by age by merging partial aggregates from one delivery per region.

    Aggregates are stored separately per region, so a redelivery overwrites only that region. The source table is
    scanned once for all regions.
    """
    counts_path = OutputFolder(spark, out_dir).path("delivery_sums")
    delivery_counts = DeliveryCounts(
        spark,
        counts_path,
        standard.YEARLY_INCIDENCE,
        "health_region",
        by=("age_category",),
    )
    delivery_counts.load(read_table(spark, data_dir, "patients"))
    measure_exprs = [
        "numerator",
        "exposure AS person_days",
        "n_other",
        "denominator",
        "rate",
    ]
    totals_df = with_rates(with_denominator(delivery_counts.totals()))
    return totals_df.selectExpr(
        "condition_name", "age_category", "period_date", *measure_exprs
    )


def upsert_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections, new patients and withdrawals into the cohort and return each patient's latest version."""
    patients_df, updates_df = standard.read_tables(
        spark, data_dir, "patients", "patient_updates"
    )
    cohort = UpdatedCohort(
        patients_df, OutputFolder(spark, out_dir).path("updated_cohort")
    )
    cohort.merge(updates_df)
    return cohort.patients()


def upsert_monthly_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_dates: Sequence[date] = LOAD_DAYS,
) -> DataFrame:
    """Build the same cohort as ``upsert_cohort`` with one merge per cutoff date and one for the remaining updates.

    A month's updates touch every bucket of the cohort, so they are buffered until a rewrite is worth the cost.
    """
    patients_df, pending_df = standard.read_tables(
        spark, data_dir, "patients", "patient_updates"
    )
    cohort = UpdatedCohort(
        patients_df, OutputFolder(spark, out_dir).path("updated_cohort")
    )
    for cutoff_date in sorted(cutoff_dates):
        is_received = (F.to_date("received_at") <= cutoff_date).eqNullSafe(True)
        cohort.merge(pending_df.filter(is_received))
        pending_df = pending_df.filter(~is_received)
    cohort.merge(pending_df)
    return cohort.patients()


def refresh_incidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute yearly incidence by region before and after the patient updates, recounting only changed patients."""
    out = OutputFolder(spark, out_dir)
    patients_df, updates_df = standard.read_tables(
        spark, data_dir, "patients", "patient_updates"
    )
    region_strata = Strata.of_columns("health_region")
    counts = CorrectedCounts(
        patients_df,
        out.path("incidence_counts"),
        standard.YEARLY_INCIDENCE,
        region_strata,
    )
    counts.apply(updates_df)

    join_keys = ["condition_name", "health_region", "period_date"]
    before_df = with_denominator(counts.original()).selectExpr(
        *join_keys, "numerator AS numerator_before", "denominator AS denominator_before"
    )
    after_df = with_denominator(counts.current()).select(
        *join_keys, "numerator", "denominator"
    )
    revised_df = with_rates(before_df.join(after_df, join_keys, "full").fillna(0)).drop(
        *CI_COLUMNS
    )
    return out.write_parquet("revised_incidence", revised_df)


def cohort_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the daily-grain SCD Type 2 history of each patient, including withdrawals, with validity dates."""
    return _load_cohort_history(spark, data_dir, out_dir).versions()


def prevalence_as_known(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_date: date = date(2022, 6, 30),
) -> DataFrame:
    """Compute mid-year prevalence by region from the cohort snapshot at ``as_of_date``, ignoring later corrections."""
    snapshot_df = _load_cohort_history(spark, data_dir, out_dir).as_of(as_of_date)
    rates_df = crude_rates(
        snapshot_df, standard.MID_YEAR_PREVALENCE, Strata.of_columns("health_region")
    )
    return select_metric(rates_df, PREVALENCE)


def cohort_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_date: date = date(2022, 1, 2),
    to_date: date = date(2022, 12, 31),
) -> DataFrame:
    """Return the patients added, withdrawn or corrected between two snapshot dates, with the changed columns."""
    return _load_cohort_history(spark, data_dir, out_dir).changes_between(
        from_date, to_date
    )


def relink_stored_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join patients from both source systems to the current hospital records and deprivation scores.

    The first run in an output directory stores the cohort bucketed by patient. Later runs join new deliveries without
    reshuffling it.
    """
    cohort_path = OutputFolder(spark, out_dir).path("cohort_by_patient")
    lookup_tables = ("hospital_records", "patient_deprivation")
    *source_dfs, hospital_df, deprivation_df = standard.read_tables(
        spark, data_dir, *standard.LINKED_TABLES, *lookup_tables
    )
    claim_folder(spark, cohort_path, fingerprint(*map(source_signature, source_dfs)))
    cohort = LinkableCohort(spark, cohort_path)
    if not cohort.table.exists():
        cohort.store(blanks_to_null(link_sources(*source_dfs)))
    linked_cols = [
        "link_status",
        "hes_stroke",
        "hes_heart_failure",
        "hes_type_2_diabetes",
        "imd_patid",
    ]
    return cohort.linked(hospital_df, [deprivation_df]).select(
        "source_name", "patient_id", "practice_id", *linked_cols
    )


def _load_cohort_history(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> CohortHistory:
    patients_df, updates_df = standard.read_tables(
        spark, data_dir, "patients", "patient_updates"
    )
    history = CohortHistory(
        patients_df, OutputFolder(spark, out_dir).path("cohort_history")
    )
    history.load(updates_df)
    return history
