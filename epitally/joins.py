"""Helpers for joining a large table to a lookup table on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import (
    column,
    parse_expressions,
    has_column,
    quote_identifier,
)
from epitally.session import get_shuffle_partitions

# Applies to the compressed file size, so a lookup at this limit may need a few hundred megabytes of memory.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# The bucketing column of a cohort that is bucketed by patient.
ID_KEY = "_id_key"

_ROWS_PER_SALT = 128
_SALTS_OF_A_STREAM = 32

# Any key beyond this limit has less than 1/100,000 of the rows, which a single task can handle.
_MOST_SALTED_KEYS = 100_000

# High-cardinality patient columns that are not modified by linking or recoding.
_PATIENT_TRAITS = ("practice_id", "index_date", "end_date")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its source files.

    The estimate is accurate for a stored table but far too high after a filter or join, so write such results first.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, according to ``estimate_size_bytes``."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table. Supports inner, left, semi and anti joins.

    A lookup within the size limit is broadcast to avoid a shuffle. Larger lookups fall back to ``join_salted``,
    which also documents ``counted_in``.
    """
    if not can_broadcast(lookup):
        return join_salted(df, lookup, keys, how, counted_in)
    return _restore_column_order(df, df.join(F.broadcast(lookup), list(keys), how))


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to distribute their rows across tasks.

    Only hot keys are salted, in proportion to their row counts. The salt is a hash of the row, so partitioning is
    deterministic across task retries. ``df`` is scanned twice, unless ``counted_in`` names a lookup column with the
    approximate row count per key. A stream cannot be counted in advance, so all of its keys are salted.
    """
    key_hash = F.xxhash64(*map(column, keys))
    if counted_in:
        counts = lookup.select(
            key_hash.alias("_key"), column(counted_in).alias("_rows")
        )
        counts = (
            counts.filter(F.col("_rows") > _ROWS_PER_SALT)
            .groupBy("_key")
            .agg(F.max("_rows").alias("_rows"))
        )
    else:
        counts = df.groupBy(key_hash.alias("_key")).agg(F.count("*").alias("_rows"))
    max_salts = 2 * get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        counts.filter(F.col("_rows") > _ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), "_key")
        .limit(_MOST_SALTED_KEYS)
        .selectExpr(
            "_key", f"int(least(ceil(_rows / {_ROWS_PER_SALT}), {max_salts})) AS _salts"
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        if df.isStreaming:
            with_salt_count = side.withColumn("_salts", F.lit(_SALTS_OF_A_STREAM))
        else:
            with_salt_count = side.withColumn("_key", key_hash).join(
                F.broadcast(hot_keys), "_key", "left"
            )
        return with_salt_count.withColumn("_salt", salt).drop("_key", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(_row_hash(df), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _restore_column_order(
        df, salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
    )


def join_by_id(
    left_df: DataFrame, right_df: DataFrame, left_id: Column, right_id: Column
) -> DataFrame:
    """Left join two tables of similar scale by ID. Null IDs never match and are spread across tasks to avoid skew.

    Rows with a null ID get a surrogate key: a hash of practice and follow-up dates, or of all columns if those are
    absent. The key is stable, so a cohort is shuffled only once across joins, and ``right_df`` keeps the partitioning
    it got from being grouped by ID. A cohort bucketed by ``ID_KEY`` is not shuffled at all.
    """
    (id_field,) = left_df.select(left_id).schema
    key_field = left_df.schema[ID_KEY] if ID_KEY in left_df.columns else None
    if key_field and (key_field.metadata.get("id"), key_field.dataType) == (
        id_field.name.lower(),
        id_field.dataType,
    ):
        join_key = left_df[ID_KEY]
        right_df = right_df.repartition(key_field.metadata["n_buckets"], right_id)
    else:
        join_key = _null_safe_shuffle_key(left_df, left_id)
    return left_df.join(right_df, (join_key == right_id) & left_id.isNotNull(), "left")


def with_id_key(df: DataFrame, id_column: str, n_buckets: int) -> DataFrame:
    """Add the ``ID_KEY`` bucketing column to a DataFrame that will be written to ``n_buckets`` buckets."""
    metadata = {"id": id_column.lower(), "n_buckets": n_buckets}
    return df.select(
        "*",
        _null_safe_shuffle_key(df, column(id_column)).alias(ID_KEY, metadata=metadata),
    )


def get_last_record_per_key(
    lookup: DataFrame, key: str, value_columns: Sequence[str], order_by: str = "line_no"
) -> DataFrame:
    """Return the values of the last record for each non-null key, even if those values are null."""
    agg_exprs = (
        f"max_by({quote_identifier(name)}, {quote_identifier(order_by)}) AS {quote_identifier(name)}"
        for name in value_columns
    )
    return (
        lookup.filter(f"{quote_identifier(key)} IS NOT NULL")
        .groupBy(quote_identifier(key))
        .agg(*parse_expressions(*agg_exprs))
    )


def _null_safe_shuffle_key(df: DataFrame, row_id: Column) -> Column:
    hash_columns = [df[name] for name in _PATIENT_TRAITS if has_column(df, name)]
    (id_field,) = df.select(row_id).schema
    surrogate_key = (
        (F.hash(*hash_columns) if hash_columns else _row_hash(df))
        .cast("string")
        .try_cast(id_field.dataType)
    )
    return F.coalesce(row_id, surrogate_key)


def _row_hash(df: DataFrame) -> Column:
    return F.hash(
        *(
            df[quote_identifier(name)]
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def _restore_column_order(df: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Restore the original column order after a join has moved the join keys to the front."""
    added_columns = joined_df.columns[len(df.columns) :]
    return joined_df.selectExpr(*map(quote_identifier, [*df.columns, *added_columns]))
