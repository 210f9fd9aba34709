"""Jobs that derive analysis columns and run data quality checks on extracts before rates are computed."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import derive, quality
from epitally.operators.practice_moves import union_sources
from epitally.plans import standard
from epitally.session import run_concurrently
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import read_table
from epitally.study.process import COHORT, write_merged_cohort

DEPRIVATION_BANDS = {
    "high": ("1", "2", "3"),
    "middle": ("4", "5", "6", "7"),
    "low": ("8", "9", "10"),
}
PROFILED_COLUMNS = ("index_date", "end_date", "age", "ethnicity", "health_region")


def earliest_condition_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_inputs: bool = True,
) -> DataFrame:
    """Return the earliest component date for each composite condition. Gout has one component and is left unchanged."""
    merges = {**standard.COMPOSITE_CONDITIONS, "bd_gout": ("bd_gout",)}
    patients = read_table(spark, data_dir, "patients")
    cohort = write_merged_cohort(
        OutputFolder(spark, out_dir), patients, merges, drop_inputs=drop_inputs
    )
    return cohort.select("patient_id", *merges)


def recode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each patient's region and deprivation decile into broader categories."""
    mappings = {
        "health_region": standard.COMBINED_REGIONS,
        "imd_decile": DEPRIVATION_BANDS,
    }
    recoded = derive.recode(read_table(spark, data_dir, "patients"), mappings)
    return recoded.selectExpr("patient_id", "health_region", "imd_decile AS imd_band")


def derive_quintile_and_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each patient's deprivation quintile and age group (child or adult) at cohort entry."""
    derived = derive.with_age_group(
        derive.with_quintile(read_table(spark, data_dir, "patients"))
    )
    return derived.select("patient_id", "imd_quintile", "age_binary")


def validate_cohort_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Report every missing, unparseable or inconsistent date in the cohort.

    Rows without valid follow-up are written to ``quarantine``; the rest are written to ``cohort`` with typed dates.
    With ``strict``, an unparseable follow-up date fails the job before anything is written.
    """
    patients = read_table(spark, data_dir, "patients")
    valid_rows, quarantined_rows = quality.split_by_follow_up(patients)
    if strict:
        quality.require_parseable_follow_up(quality.unreadable_follow_up(patients))
    out = OutputFolder(spark, out_dir)
    return run_concurrently(
        spark,
        lambda: out.write_parquet("date_faults", quality.find_date_errors(patients)),
        lambda: out.write_parquet(COHORT, valid_rows),
        lambda: out.write_parquet("quarantine", quarantined_rows),
    )[0]


def extract_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per core column and practice in both extracts, to find practices with poor data quality."""
    extracts = union_sources(
        *standard.read_tables(spark, data_dir, "gold_extract", "aurum_extract")
    )
    return quality.count_missing_values(
        extracts, ["source_name", "practice_id"], PROFILED_COLUMNS
    )
