"""Maintain one current row per patient through deduplication, upserts and soft deletes.

An update is a full row with ``update_id``, ``recorded_at`` and ``withdrawn``. The latest ``recorded_at`` takes
precedence, with ties broken by the highest ``update_id``. A *versions* table retains these columns and keeps withdrawn
patients as tombstones, so that late-arriving stale updates are ignored. Updates are therefore idempotent, and can be
applied in any order and across multiple loads.
"""

import math
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, quote_identifier, require_columns
from epitally.joins import estimate_size_bytes, can_broadcast
from epitally.session import get_shuffle_partitions

PATIENT = "patient_id"

NEWEST_FIRST = "recorded_at DESC NULLS LAST, update_id DESC NULLS LAST"

# Sorting takes about 20x the Parquet size in memory. Inputs up to this size can be sorted without repartitioning.
SORTED_IN_PLACE_BYTES = 16 << 20

# Target task size in rows times columns. Sorting this many values takes about 120 MB.
VALUES_PER_TASK = 8_000_000

_ID_SLOTS = 4096


def deduplicate_patients(cohort: DataFrame) -> DataFrame:
    """Return one row per patient, assuming that rows with the same id are exact duplicates."""
    require_columns(cohort, [PATIENT], "the cohort")
    return _first_per_patient(cohort, PATIENT)


def as_initial_versions(cohort: DataFrame) -> DataFrame:
    """Convert cohort rows to initial versions that rank as older than any update."""
    require_columns(cohort, [PATIENT], "the cohort")
    return cohort.selectExpr(
        "*", "bigint(NULL) AS update_id", "NULL AS recorded_at", "false AS withdrawn"
    )


def apply_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates and return each patient's latest version. ``changed`` flags rows taken from ``updates``."""
    return _first_per_patient(
        _union_versions_and_updates(versions, updates), f"{NEWEST_FIRST}, changed"
    )


def apply_bucketed_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert like ``apply_updates`` for two tables bucketed identically by patient, preserving their bucketing."""
    return _first_by_row_number(
        _union_versions_and_updates(versions, updates), f"{NEWEST_FIRST}, changed"
    )


def build_changelog(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each update that takes effect (``changed`` true) and any version that it replaces (``changed`` false).

    ``updates`` must have at most one row per patient.
    """
    over_clause = f"OVER (PARTITION BY {PATIENT} ORDER BY {NEWEST_FIRST}, changed)"
    return (
        _union_versions_and_updates(versions, updates)
        .selectExpr("*", f"row_number() {over_clause} AS _rank")
        .filter("_rank <= 2")
        .selectExpr("*", f"first(changed) {over_clause} AS _update_wins")
        .filter("_update_wins")
        .drop("_rank", "_update_wins")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each patient."""
    return _first_per_patient(updates, NEWEST_FIRST)


def filter_by_patients(
    df: DataFrame, patients: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose patient is in the stored ``patients`` table, or exclude them with 'left_anti'.

    The ids are broadcast to avoid a shuffle if that table is small enough. Otherwise, the ids partition evenly.
    """
    ids = patients.select(PATIENT)
    filtered = df.join(
        F.broadcast(ids) if can_broadcast(patients) else ids, PATIENT, how
    )
    return filtered.select(*map(column, df.columns))


def current_patients(versions: DataFrame) -> DataFrame:
    """Return the patients who have not withdrawn, each with the ``update_id`` that produced their row."""
    return versions.filter("NOT withdrawn").drop("recorded_at", "withdrawn", "changed")


def _union_versions_and_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    columns = [name for name in versions.columns if name != "changed"]
    require_columns(updates, columns, "the table of updates")
    quoted_columns = [quote_identifier(name) for name in columns]
    return versions.selectExpr(*quoted_columns, "false AS changed").unionByName(
        updates.selectExpr(*quoted_columns, "true AS changed")
    )


def _first_per_patient(df: DataFrame, order_by: str) -> DataFrame:
    """Return the first row per patient. Large file inputs are counted eagerly to bound the sort size of each task.

    Ids are counted in a fixed number of hash buckets. An unusually large bucket indicates a hot key, so its rows are
    deduplicated before repartitioning to avoid skew.
    """
    if (
        df.isStreaming
        or not df.inputFiles()
        or estimate_size_bytes(df) <= SORTED_IN_PLACE_BYTES
    ):
        return _first_by_row_number(df, order_by)
    hash_bucket = F.pmod(F.xxhash64(PATIENT), F.lit(_ID_SLOTS))
    row_counts = dict.fromkeys(range(_ID_SLOTS), 0) | dict(
        df.groupBy(hash_bucket).count().collect()
    )
    rows_per_task = VALUES_PER_TASK / len(df.columns)
    median_rows = median(row_counts.values())
    if skewed := [
        bucket
        for bucket, n_rows in row_counts.items()
        if n_rows - median_rows > rows_per_task / 4
    ]:
        df = df.filter(~hash_bucket.isin(skewed)).union(
            _first_by_row_number(df.filter(hash_bucket.isin(skewed)), order_by)
        )

    # Use a multiple of the shuffle partition count, as bucketed tables do, so that each task spans few table buckets.
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    n_partitions = shuffle_partitions * max(
        1, math.ceil(sum(row_counts.values()) / rows_per_task / shuffle_partitions)
    )
    return _first_by_row_number(df.repartition(n_partitions, PATIENT), order_by)


def _first_by_row_number(df: DataFrame, order_by: str) -> DataFrame:
    """Keep each patient's first row. Unless partitioned by patient, Spark sorts and limits locally before shuffling."""
    rank_sql = (
        f"row_number() OVER (PARTITION BY {PATIENT} ORDER BY {order_by}) AS _rank"
    )
    return df.selectExpr("*", rank_sql).filter("_rank = 1").drop("_rank")
