"""Study design defaults and table-loading helpers shared by the built-in jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.design import Calendar, RateDesign, Strata
from epitally.operators.standardise import Standardisation, standardise_cohort
from epitally.session import run_concurrently
from epitally.sources.lookups import LookupFile
from epitally.sources.tables import read_table, table_path
from epitally.study.settings import LinkedSources

STUDY_YEARS = Calendar(date(2001, 1, 1), date(2003, 12, 31))
MID_YEARS = Calendar(date(2001, 7, 1), date(2003, 12, 31))
LAST_MID_YEAR = Calendar(date(2003, 7, 1), date(2003, 12, 31))
TREND_YEARS = Calendar(date(2000, 1, 1), date(2020, 12, 31))

YEARLY_INCIDENCE = RateDesign(incidence=STUDY_YEARS)
MID_YEAR_PREVALENCE = RateDesign(prevalence=MID_YEARS)
BOTH_METRICS = RateDesign(incidence=STUDY_YEARS, prevalence=MID_YEARS)

AGE_SEX = ("age_category", "sex")
GROUPINGS = (
    "ethnicity",
    "health_region",
    "age_category",
    "sex",
    AGE_SEX,
    (*AGE_SEX, "ethnicity"),
    (*AGE_SEX, "health_region"),
    (*AGE_SEX, "ethnicity", "health_region"),
)
ALL_GROUPS = Strata.of_groupings(GROUPINGS)
BREAKDOWNS = Standardisation(
    {
        "Overall": (),
        "ethnicity": "ethnicity",
        "region": "health_region",
        "both": ("ethnicity", "health_region"),
    }
)

LINKED_TABLES = ("gold_extract", "aurum_extract", "practice_moves")

# Columns selected from CSV extracts: the full list for narrow extracts, and the non-condition columns for wide ones.
_PATIENT_COLUMNS = (
    "patient_id",
    "practice_id",
    "index_date",
    "end_date",
    "sex",
    "age",
    "age_category",
    "ethnicity",
)
CSV_COHORT_COLUMNS = (
    *_PATIENT_COLUMNS,
    "imd_decile",
    "bd_asthma",
    "bd_dyslexia",
    "bd_hay_fever",
    "bd_gout",
)
WIDE_CSV_COLUMNS = (*_PATIENT_COLUMNS, "health_region", "imd_decile")

COMPOSITE_CONDITIONS = {
    "bd_mood": ("bd_depression", "bd_anxiety"),
    "bd_cardiovascular": ("bd_atrial_fibrillation", "bd_heart_failure", "bd_stroke"),
    "bd_cardiometabolic": ("bd_cardiovascular", "bd_type_2_diabetes"),
}
PAIRED_REGIONS = {
    "Uplands": ("North Vale", "West Moor"),
    "Coast": ("East Fen", "South Reach"),
}
COMBINED_REGIONS = {**PAIRED_REGIONS, "Inland": ("Uplands", "Mid Wold")}


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from ``data_dir``, listing their files and reading their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in table_names)
    )


def lookup_file(data_dir: str, name: str) -> LookupFile:
    """Return a ``LookupFile`` for a table in ``data_dir``, for use in study settings."""
    return LookupFile(table_path(data_dir, name))


def linked_sources(data_dir: str) -> LinkedSources:
    """Return the source config for the GOLD and Aurum extracts and the practice migration lookup in ``data_dir``."""
    gold_path, aurum_path, moves_path = (
        table_path(data_dir, name) for name in LINKED_TABLES
    )
    return LinkedSources(gold_path, aurum_path, LookupFile(moves_path))


def standardise_patients(
    spark: SparkSession,
    data_dir: str,
    design: RateDesign = BOTH_METRICS,
    method: Standardisation = BREAKDOWNS,
) -> DataFrame:
    """Compute standardised rates and case counts for the patients table without writing them."""
    return standardise_cohort(
        *read_tables(spark, data_dir, "patients", "standard_population"), design, method
    )
