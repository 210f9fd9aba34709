"""Sampling and approximate counts for previewing a cohort cheaply before a full run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import (
    parse_expressions,
    get_name_by_index,
    quote_identifier,
)
from epitally.functions.labels import OVERALL, stratum_label
from epitally.functions.parsing import ISO_DATE
from epitally.operators.conditions import condition_columns, has_record_flags
from epitally.operators.versions import PATIENT, deduplicate_patients

# Sketches with 2^14 entries are exact up to that many patients, and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def sample_patients(cohort: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample patients with probability ``fraction``, returning one row per sampled patient.

    Sampling hashes only the patient ID and the seed, so it is deterministic across runs and partitionings, and
    duplicate rows do not increase a patient's probability of selection.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    hash_bucket = f"pmod(xxhash64({PATIENT}, {seed:d}), {2**32})"
    return deduplicate_patients(
        cohort.filter(f"{hash_bucket} < {round(fraction * 2**32)}")
    )


def estimate_patient_counts(
    df: DataFrame, by: str, date_format: str = ISO_DATE
) -> DataFrame:
    """Compute each condition's exact ``n_rows`` and approximate distinct ``n_patients``, overall and by one column.

    Only fixed-size sketches are shuffled, never patient IDs. A theta sketch depends only on the set of IDs, so
    duplicate or reordered rows do not affect the estimate.
    """
    flags = has_record_flags(df, date_format)
    condition_aggs = (
        f"""struct(count_if({flag}) AS n_rows,
                   theta_sketch_agg({PATIENT}, {_SKETCH_BITS}) FILTER (WHERE {flag}) AS _sketch)"""
        for flag in flags
    )
    # Spark falls back to sort-based aggregation above 128 sketch keys, so conditions are columns, not grouping keys.
    sketches = (
        df.withColumns(flags)
        .groupBy(quote_identifier(by))
        .agg(F.array(*parse_expressions(*condition_aggs)).alias("_conditions"))
        .selectExpr(
            quote_identifier(by),
            "posexplode_outer(_conditions) AS (_position, _condition)",
        )
        .withColumn(
            "condition_name", get_name_by_index(condition_columns(df), "_position")
        )
        .selectExpr(quote_identifier(by), "condition_name", "_condition.*")
        .filter("n_rows > 0")
    )
    groups = F.stack(F.lit(2), F.lit(OVERALL), F.lit(""), F.lit(by), stratum_label(by))
    return (
        sketches.select(
            "condition_name",
            "n_rows",
            "_sketch",
            groups.alias("group_name", "subgroup"),
        )
        .groupBy("condition_name", "group_name", "subgroup")
        .agg(
            *parse_expressions(
                "sum(n_rows) AS n_rows",
                f"theta_sketch_estimate(theta_union_agg(_sketch, {_SKETCH_BITS})) AS n_patients",
            )
        )
    )
