"""Jobs that link extracts to each other and to external records, and report on linkage quality."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import practice_moves
from epitally.operators.deprivation import link_deprivation
from epitally.operators.record_link import find_key_violations
from epitally.plans import standard
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import read_table, table_path
from epitally.study.process import COHORT, LINK_COUNTS, join_linked_records
from epitally.study.settings import RecordLink


def moved_practice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each migrated practice's GOLD and Aurum patient counts, and whether linkage drops its GOLD rows."""
    return practice_moves.build_move_report(
        *standard.read_tables(spark, data_dir, *standard.LINKED_TABLES)
    )


def practice_link_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a single-row summary of how many migrated practices were found in each extract."""
    counts = practice_moves.link_counts(moved_practice_report(spark, data_dir))
    return OutputFolder(spark, out_dir).write_csv(LINK_COUNTS, counts)


def hospital_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Left-join Aurum patients to their hospital record where exactly one record matches.

    Duplicate IDs are written to the ``repeated_ids`` output. With ``strict``, duplicates fail the job before the
    linked table is written.
    """
    out = OutputFolder(spark, out_dir)
    link = RecordLink(table_path(data_dir, "hospital_records"), strict=strict)
    linked_df = out.write_parquet(
        COHORT,
        join_linked_records(out, read_table(spark, data_dir, "aurum_extract"), link),
    )
    hospital_columns = [
        "hes_stroke",
        "hes_heart_failure",
        "hes_type_2_diabetes",
        "diagnosis_codes",
    ]
    return linked_df.select(
        "patient_id", "practice_id", "link_status", *hospital_columns
    )


def link_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient IDs that prevent a one-to-one join between the unioned extracts and the hospital records."""
    return find_key_violations(
        *standard.read_tables(
            spark, data_dir, "gold_extract", "aurum_extract", "hospital_records"
        )
    )


def deprivation_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join patient-level and practice-level deprivation scores to the Aurum extract."""
    table_names = ("aurum_extract", "patient_deprivation", "practice_deprivation")
    extract, *lookups = standard.read_tables(spark, data_dir, *table_names)
    linked_df = OutputFolder(spark, out_dir).write_parquet(
        COHORT, link_deprivation(extract, lookups)
    )
    return linked_df.select("patient_id", "practice_id", "imd_patid", "imd_pracid")
