"""Pass extra input columns through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, require_columns

# Composite join key that distinguishes documents even when an ID is null or shared by different texts.
ROW_KEY = ["id_hash", "text_hash"]


def add_row_keys(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``ROW_KEY`` columns and a ``carried`` struct of all columns except ``text``."""
    require_columns(docs, ["doc_id", "text"], "the document table")
    return docs.select(
        "doc_id",
        "text",
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
        F.struct(
            *(column(name) for name in docs.columns if name.lower() != "text")
        ).alias("carried"),
    )


def restore_columns(
    keyed_df: DataFrame, columns: Sequence[str], **results: Column
) -> DataFrame:
    """Select the original ``columns`` of keyed documents, followed by ``results``, which must include ``text``."""
    original_columns = [
        results.pop(name.lower(), F.col("carried")[name]).alias(name)
        for name in columns
    ]
    return keyed_df.select(
        *original_columns, *(value.alias(name) for name, value in results.items())
    )
