"""Jobs that compute crude incidence and prevalence. See ``operators.counting`` for the inclusion rules."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.design import (
    INCIDENCE,
    PREVALENCE,
    Calendar,
    FollowUp,
    Grouping,
    RateDesign,
    Step,
    Strata,
)
from epitally.functions.column_choice import ColumnChoice
from epitally.functions.parsing import DAY_FIRST_DATE
from epitally.operators import conditions, derive
from epitally.operators.comorbidity import conditional_prevalence, pair_incidence
from epitally.operators.counting import count_cases
from epitally.operators.practice_moves import link_sources
from epitally.operators.quality import DateParser, count_unparseable_by_stratum
from epitally.operators.rates import (
    MEASURE_COLUMNS,
    CI_COLUMNS,
    RATE_KEY,
    crude_rates,
    select_metric,
    with_denominator,
    with_rates,
)
from epitally.operators.record_link import link_records
from epitally.plans import standard
from epitally.session import run_concurrently
from epitally.sources.extracts import read_extract
from epitally.sources.outputs import OutputFolder, temporary_folder
from epitally.sources.tables import read_table, table_path
from epitally.study.batches import BatchedCohort
from epitally.study.process import REJECTED_LINES, report_unparseable_dates
from epitally.study.results import CRUDE
from epitally.study.settings import Batching

# Conditions recorded in both the Aurum extract and the hospital records, mapped to their date column in each.
HOSPITAL_CONDITIONS = {
    "stroke": ("bd_medi__cprdaurum_stroke__4", "hes_stroke"),
    "type_2_diabetes": ("bd_medi__cprdaurum_type2diabetes__2", "hes_type_2_diabetes"),
}


def crude_incidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute yearly incidence per 100,000 person-years for 2001-2003, with 95% CIs, overall and by standard group."""
    rates = crude_rates(
        read_table(spark, data_dir, "patients"),
        standard.YEARLY_INCIDENCE,
        standard.ALL_GROUPS,
    )
    return OutputFolder(spark, out_dir).write_csv(
        "crude_incidence", select_metric(rates, INCIDENCE)
    )


def crude_prevalence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute prevalence per 100,000 patients on 1 July of 2001-2003, with 95% CIs, overall and by standard group."""
    rates = crude_rates(
        read_table(spark, data_dir, "patients"),
        standard.MID_YEAR_PREVALENCE,
        standard.ALL_GROUPS,
    )
    return OutputFolder(spark, out_dir).write_csv(
        "crude_prevalence", select_metric(rates, PREVALENCE)
    )


def crude_rates_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: RateDesign = standard.BOTH_METRICS,
    groupings: Sequence[Grouping] = standard.GROUPINGS,
    batch_size: int = 10,
) -> DataFrame:
    """Compute crude incidence and prevalence in batches of conditions. A resumed run skips completed batches."""
    out = OutputFolder(spark, out_dir)
    cohort = BatchedCohort(
        out, table_path(data_dir, "patients"), Batching(batch_size), design.conditions
    )
    return cohort.write_crude_rates(design, groupings)


def crude_rates_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str = DAY_FIRST_DATE,
) -> DataFrame:
    """Compute crude rates directly from raw CSV extracts, reporting malformed lines and unparseable follow-up dates."""
    out = OutputFolder(spark, out_dir)
    design = replace(standard.BOTH_METRICS, follow_up=FollowUp(date_format=date_format))
    columns = ColumnChoice.of_columns(standard.CSV_COHORT_COLUMNS)
    rows, rejected, _ = read_extract(
        spark, table_path(data_dir, "extract_lines"), columns
    )
    date_parser = DateParser(rows, design.follow_up.columns, date_format)
    rates = crude_rates(
        date_parser.table,
        design,
        Strata.of_groupings(["sex", "ethnicity", standard.AGE_SEX]),
    )
    stored, _ = run_concurrently(
        spark,
        lambda: CRUDE.store(out, rates),
        lambda: out.write_csv(REJECTED_LINES, rejected),
    )
    report_unparseable_dates(out, date_parser.unreadable())
    return stored


def export_and_check_rates(
    cohort: DataFrame,
    out_dir: str | None = None,
    follow_up: FollowUp = FollowUp(),
    groupings: Sequence[Grouping] = ("ethnicity",),
) -> DataFrame:
    """Export a cohort as CSV and run the rates stage on those files.

    Each rate includes its subgroup's ``n_rows`` and ``n_unreadable``, which show whether the export contains every
    patient and how many of them lack parseable follow-up dates.
    """
    out = OutputFolder(cohort.sparkSession, out_dir)
    exported = out.write_csv("cohort_csv", cohort)
    design = replace(standard.BOTH_METRICS, follow_up=follow_up)
    with temporary_folder(out.spark) as work_dir:
        rates = BatchedCohort(
            out, out.path("cohort_csv"), work=work_dir
        ).write_crude_rates(design, groupings)
    counts = count_unparseable_by_stratum(
        exported, Strata.of_groupings(groupings), follow_up
    )
    return rates.join(counts, ["group_name", "subgroup"]).select(
        *RATE_KEY, "n_rows", "n_unreadable", *MEASURE_COLUMNS
    )


def monthly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly incidence per 100,000 person-months by sex for 2000-2020."""
    design = RateDesign(incidence=replace(standard.TREND_YEARS, step=Step(months=1)))
    rates = crude_rates(
        read_table(spark, data_dir, "patients"), design, Strata.of_columns("sex")
    )
    return select_metric(rates, INCIDENCE)


def daily_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily point prevalence from 1 January 2000 to 1 January 2021 inclusive."""
    design = RateDesign(prevalence=replace(standard.TREND_YEARS, step=Step(days=1)))
    return select_metric(
        crude_rates(read_table(spark, data_dir, "patients"), design), PREVALENCE
    )


def month_end_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly incidence from 31 August 2000. Short months shift the period bounds, so rows include both."""
    design = RateDesign(
        incidence=Calendar(date(2000, 8, 31), date(2003, 12, 31), Step(months=3))
    )
    return with_rates(
        with_denominator(count_cases(read_table(spark, data_dir, "patients"), design))
    ).selectExpr(
        "condition_name",
        "period_date",
        "period_date + period_days AS next_date",
        "numerator",
        "denominator",
        "rate",
    )


def practice_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly incidence by practice. Map-side aggregation handles skew from very large practices."""
    patients = read_table(spark, data_dir, "patients")
    return select_metric(
        crude_rates(
            patients, standard.YEARLY_INCIDENCE, Strata.of_columns("practice_id")
        ),
        INCIDENCE,
    )


def prevalence_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's prevalence in the linked cohort and its ratio to the pooled rate, as a pre-pooling check."""
    gold, aurum, moves = standard.read_tables(spark, data_dir, *standard.LINKED_TABLES)
    cohort = conditions.harmonise_conditions(
        link_sources(
            conditions.clean_export_columns(gold),
            conditions.clean_export_columns(aurum),
            moves,
        )
    )
    rates = crude_rates(
        cohort, standard.MID_YEAR_PREVALENCE, Strata.of_columns("source_name")
    )
    pooled_window = "OVER (PARTITION BY condition_name, period_date)"
    pooled_prevalence = (
        f"try_divide(sum(numerator) {pooled_window}, sum(denominator) {pooled_window})"
    )
    ratio = f"try_divide(try_divide(numerator, denominator), {pooled_prevalence}) AS ratio_to_linked"
    return select_metric(rates, PREVALENCE).drop(*CI_COLUMNS).selectExpr("*", ratio)


def hospital_augmented_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence from primary care dates (basis 'primary') and the earliest including hospital ('combined')."""
    linked = link_records(
        *standard.read_tables(spark, data_dir, "aurum_extract", "hospital_records")
    )
    combined = {
        f"{name} combined": columns for name, columns in HOSPITAL_CONDITIONS.items()
    }
    primary = {
        columns[0]: f"{name} primary" for name, columns in HOSPITAL_CONDITIONS.items()
    }
    cohort = derive.merge_earliest_dates(linked, combined).withColumnsRenamed(primary)
    rates = crude_rates(
        cohort,
        replace(standard.YEARLY_INCIDENCE, conditions=[*primary.values(), *combined]),
    )
    return rates.selectExpr(
        "split_part(condition_name, ' ', 1) AS condition_name",
        "split_part(condition_name, ' ', 2) AS basis",
        "period_date",
        "numerator",
        "denominator",
        "rate",
    )


def composite_condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly incidence of the composite conditions by combined region."""
    cohort = derive.merge_earliest_dates(
        read_table(spark, data_dir, "patients"), standard.COMPOSITE_CONDITIONS
    )
    cohort = derive.recode(cohort, {"health_region": standard.COMBINED_REGIONS})
    design = replace(
        standard.YEARLY_INCIDENCE, conditions=list(standard.COMPOSITE_CONDITIONS)
    )
    return select_metric(
        crude_rates(cohort, design, Strata.of_columns("health_region")), INCIDENCE
    )


def comorbidity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition's prevalence on 1 July 2003 given another condition, and its ratio to the overall rate."""
    return conditional_prevalence(
        read_table(spark, data_dir, "patients"), standard.LAST_MID_YEAR
    ).drop("period_date")


def multimorbidity_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly incidence of every pair of conditions, using the later diagnosis as the event date."""
    return pair_incidence(read_table(spark, data_dir, "patients"), standard.STUDY_YEARS)
