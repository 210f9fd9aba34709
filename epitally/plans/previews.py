"""Approximate and sample-based jobs that trade a stated error for speed when exploring very large cohorts."""

from pyspark.sql import DataFrame, SparkSession

from epitally.design import PREVALENCE
from epitally.functions.labels import stratum_label
from epitally.functions.parsing import parse_finite_double
from epitally.operators.distributions import approximate_quartiles
from epitally.operators.previews import estimate_patient_counts, sample_patients
from epitally.operators.rates import CI_COLUMNS, crude_rates, select_metric
from epitally.plans import standard
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import read_table


def approx_practice_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min and max and approximate quartiles (0.001 relative rank error) of BMI per practice."""
    patients = read_table(spark, data_dir, "patients")
    parsed_df = patients.withColumns(
        {"practice_id": stratum_label("practice_id"), "bmi": parse_finite_double("bmi")}
    )
    quartiles = approximate_quartiles(parsed_df, ["practice_id"], "bmi")
    return quartiles.withColumnsRenamed(
        {name: f"{name}_bmi" for name in ("min", "q1", "median", "q3", "max")}
    )


def approx_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts by condition and region across all deliveries, to assess study feasibility."""
    patients, updates = standard.read_tables(
        spark, data_dir, "patients", "patient_updates"
    )
    all_records_df = patients.unionByName(
        updates.filter("NOT withdrawn").select(*patients.columns)
    )
    return estimate_patient_counts(all_records_df, by="health_region")


def sampled_prevalence_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Compute mid-year prevalence on a deterministic patient sample, and save the sample for further trial runs."""
    sample_df = sample_patients(read_table(spark, data_dir, "patients"), fraction)
    written_df = OutputFolder(spark, out_dir).write_parquet("sampled_cohort", sample_df)
    return select_metric(
        crude_rates(written_df, standard.MID_YEAR_PREVALENCE), PREVALENCE
    ).drop(*CI_COLUMNS)
