"""Jobs that build a cohort table from raw extracts and export it in other formats."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.column_choice import ColumnChoice
from epitally.functions.columns import parse_expressions
from epitally.operators.conditions import condition_columns_by_name, unpivot_non_empty
from epitally.operators.derive import AgeGroupRule, QuintileRule
from epitally.operators.quality import profile_columns
from epitally.plans import standard
from epitally.sources.delivered import parse_delivery
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import read_table, table_path
from epitally.study.batches import BatchedCohort
from epitally.study.process import build_cohort
from epitally.study.settings import Batching, ConditionChoice, Processing, RecordLink


def process_csv_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one cohort table from CSV files with differing headers, writing malformed lines to ``rejected_lines``."""
    config = Processing(
        extract=table_path(data_dir, "extract_lines"),
        csv_columns=standard.CSV_COHORT_COLUMNS,
    )
    return build_cohort(OutputFolder(spark, out_dir), config)


def process_mapped_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_threshold: int = 65,
) -> DataFrame:
    """Build a cohort from a wide extract, parsing only the mapped conditions and giving them their report names.

    Files with no match in the condition map keep all their condition columns. Returns one row per patient and
    non-empty condition value, or a single row for a patient with none.
    """
    config = Processing(
        extract=table_path(data_dir, "wide_extract_lines"),
        csv_columns=standard.WIDE_CSV_COLUMNS,
        conditions=ConditionChoice(
            map=standard.lookup_file(data_dir, "condition_map"),
            keep_unmapped_files=True,
        ),
        age_split=AgeGroupRule(threshold=age_threshold),
    )
    cohort = build_cohort(OutputFolder(spark, out_dir), config)
    id_columns = [
        "patient_id",
        "practice_id",
        "index_date",
        "end_date",
        "sex",
        "ethnicity",
        "age_binary",
    ]
    value_columns = condition_columns_by_name(cohort)
    return unpivot_non_empty(
        cohort,
        id_columns,
        value_columns,
        "condition_name",
        "event_text",
        keep_unfilled_rows=True,
    )


def rejected_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by file and reason, with the first line number, for follow-up with the data provider."""
    rejected_df = parse_delivery(
        read_table(spark, data_dir, "extract_lines"), ColumnChoice.of_columns(())
    ).rejected
    return rejected_df.groupBy("file_name", "reason").agg(
        *parse_expressions("count(*) AS n_lines", "min(line_no) AS first_line_no")
    )


def process_parquet_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a cohort with blanks converted to nulls, adding deprivation quintile and age group for stratification."""
    config = Processing(
        extract=table_path(data_dir, "patients"),
        quintiles=QuintileRule(),
        age_split=AgeGroupRule(),
    )
    return build_cohort(OutputFolder(spark, out_dir), config)


def process_linked_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine GOLD and Aurum into a single cohort with one column per condition, deduplicating migrated practices."""
    cohort = build_cohort(
        OutputFolder(spark, out_dir),
        Processing(linked=standard.linked_sources(data_dir)),
    )
    id_columns = ["source_name", "patient_id", "practice_id", "practice_patient_id"]
    return cohort.select(
        *id_columns, *(name for name in cohort.columns if name not in id_columns)
    )


def process_enriched_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich the linked cohort with hospital dates, combined regions, deprivation scores and age groups.

    Writes the full cohort, but returns only the ID and derived columns.
    """
    config = build_enrichment_config(data_dir)
    cohort = build_cohort(OutputFolder(spark, out_dir), config)
    derived_columns = [
        "health_region",
        *config.merges,
        "imd_patid",
        "imd_pracid",
        "imd_quintile",
        "age_binary",
    ]
    return cohort.select("source_name", "patient_id", "practice_id", *derived_columns)


def build_enrichment_config(data_dir: str) -> Processing:
    """Build the processing config for ``process_enriched_cohort``."""
    return Processing(
        linked=standard.linked_sources(data_dir),
        hospital=RecordLink(table_path(data_dir, "hospital_records")),
        merges={
            "bd_any_stroke": ("bd_stroke", "hes_stroke"),
            "bd_any_heart_failure": ("bd_heart_failure", "hes_heart_failure"),
        },
        recodes={"health_region": standard.PAIRED_REGIONS},
        deprivation=[
            standard.lookup_file(data_dir, name)
            for name in ("patient_deprivation", "practice_deprivation")
        ],
        quintiles=QuintileRule(source="imd_pracid"),
        age_split=AgeGroupRule(),
    )


def condition_batch_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_size: int = 10
) -> DataFrame:
    """Split the wide cohort into one narrow dataset per batch of conditions, and profile each dataset's columns."""
    cohort = BatchedCohort(
        OutputFolder(spark, out_dir),
        table_path(data_dir, "patients"),
        Batching(batch_size),
    )
    datasets = cohort.write_column_files(
        ["sex", standard.AGE_SEX, (*standard.AGE_SEX, "ethnicity"), "smoking"]
    )
    profiles = (
        profile_columns(df).selectExpr(f"{batch_id} AS batch_id", "*")
        for batch_id, df in enumerate(datasets)
    )
    return reduce(DataFrame.unionByName, profiles)


def export_cohort_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the patients table losslessly to CSV for other tools, and return the exported data."""
    return OutputFolder(spark, out_dir).write_csv(
        "cohort_csv", read_table(spark, data_dir, "patients")
    )
