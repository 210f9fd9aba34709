"""Line-level deduplication of boilerplate such as menus and notices, using only built-in DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.joins import join_salted
from epitally.llm.carrying import ROW_KEY, add_row_keys, restore_columns
from epitally.llm.words import WHITESPACE
from epitally.llm.workspace import workspace

# Use two 64-bit hashes, since a single hash would collide in a corpus with billions of lines.
_LINE_KEY = ["line_high", "line_low"]


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines duplicated across documents, adding ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line is
    dropped if it has at least ``min_length`` characters and appears in at least ``min_documents`` documents. With
    ``keep_first``, it is kept in the document with the smallest id. Other lines keep their content and order.

    A null or empty text counts as one empty line and is returned as an empty string. Texts may have any length. Rows
    with the same id count as one document, but all are returned. Rows with a null id are not counted and keep their
    lines. Other columns pass through, and empty input produces empty output.
    """
    keyed_docs = add_row_keys(docs)
    with workspace(docs.sparkSession) as ws:
        line_hashes = ws.store(
            _hash_lines(keyed_docs.filter("doc_id IS NOT NULL"), min_length)
        )
        shared_lines = ws.store(
            line_hashes.groupBy(*_LINE_KEY)
            .agg(
                F.count_distinct("doc_id").alias("n_documents"),
                F.min("doc_id").alias("first_doc_id"),
            )
            .filter(F.col("n_documents") >= min_documents)
        )
        duplicates = join_salted(
            line_hashes, shared_lines, _LINE_KEY, "inner", counted_in="n_documents"
        )
        if keep_first:
            duplicates = duplicates.filter("doc_id != first_doc_id")
        dropped_positions = ws.keep(
            duplicates.groupBy(*ROW_KEY).agg(F.collect_set("position").alias("dropped"))
        )

    annotated_docs = keyed_docs.join(dropped_positions, ROW_KEY, "left").withColumn(
        "lines", _lines()
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.col("lines")[position]), "\n"
    )
    return restore_columns(
        annotated_docs,
        docs.columns,
        text=F.coalesce(cleaned_text, "text", F.lit("")),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but also changes non-ASCII letters, so it is limited to ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length`` characters to a narrow row, so counting lines does not shuffle text."""
    return (
        keyed_docs.select(
            "doc_id", *ROW_KEY, F.posexplode(_lines()).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length(F.left("line", F.lit(min_length))) >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .withColumns(
            {"line_high": F.xxhash64("line"), "line_low": F.xxhash64(F.lit(1), "line")}
        )
        .drop("line")
    )
