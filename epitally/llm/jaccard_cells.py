"""Block documents into cells so that every similar pair shares at least one cell and few dissimilar pairs do.

This uses prefix filtering: under any fixed global ordering of shingles, the prefixes of two similar sets share at least
one shingle (Bayardo et al., 2007). A cell is one prefix shingle within one band of set sizes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.joins import join_salted
from epitally.llm.arrays import list_column, lengths_to_offsets, split_batches
from epitally.llm.shingles import SimilarityConfig, build_bitmap, build_shingle_sets
from epitally.llm.workspace import Workspace

# Ratio of the largest to the smallest set size in a band.
BAND_RATIO = 1.25


def build_set_prefixes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, set hash (``set_key``) and prefix of smallest fingerprints (``head``).

    The prefix is extended beyond the minimum length, so the prefixes of similar sets overlap in several shingles. At
    most ``most_unshared`` of its shingles can be missing from the prefix of a similar set.
    """

    def prefix_margin(size: int) -> int:
        return 1 + size // 16

    def compute_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], config.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        lengths = np.minimum(
            sizes, sizes - config.least_overlap(sizes) + prefix_margin(sizes)
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths, strict=True)]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_key": [_set_key(shingles) for shingles in sets],
                "most_unshared": lengths - prefix_margin(config.least_overlap(sizes)),
                "head": list_column(prefixes, lengths_to_offsets(lengths)),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(compute_prefixes, split_batches(batches, "text")),
        "doc_id long, n_shingles long, set_key binary, most_unshared long, head array<long>",
    )


def filter_by_prefix(prefixes: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``set_key`` for the distinct sets that pass the prefix filter."""
    unshared_counts = (
        prefixes.join(representatives, ["doc_id", "set_key"], "left_semi")
        .select("doc_id", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc_id"))
        .filter("doc_id = last_doc_id")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_unshared"))
    )
    candidates = representatives.join(unshared_counts, "doc_id", "left").filter(
        "coalesce(n_unshared, 0) <= most_unshared"
    )
    return candidates.select("doc_id", "set_key")


def build_full_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, size, shingles, bitmap`` for each candidate ``doc_id`` and ``set_key``.

    The candidate table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """

    def compute_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], config.shingle_words)
        sizes = [len(shingles) for shingles in sets]
        matches_key = [
            _set_key(shingles) == key
            for shingles, key in zip(sets, batch["set_key"].to_pylist(), strict=True)
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "shingles": list_column(
                    np.concatenate(sets), lengths_to_offsets(sizes)
                ),
                "bitmap": [build_bitmap(shingles) for shingles in sets],
            }
        ).filter(matches_key)

    return (
        texts.join(candidates.hint("shuffle_hash"), "doc_id")
        .mapInArrow(
            lambda batches: map(compute_sets, split_batches(batches, "text")),
            "doc_id long, size long, shingles array<long>, bitmap binary",
        )
        .dropDuplicates(["doc_id"])
    )


def build_cell_entries(
    sets: DataFrame, config: SimilarityConfig, ws: Workspace
) -> DataFrame:
    """Assign each set to the cells of its rarest shingles, returning ``cell, band, doc_id, is_anchor, centrality``.

    A set is an anchor in those cells of its own band where it could be the smaller set of a pair. It also probes the
    bands that could contain a smaller match. Because prefixes are ordered rarest first, a passage shared by many
    documents creates no cell unless it makes up most of a document. ``centrality`` is highest for the set that a group
    of near-duplicates derives from.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = ws.store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("n_sets"), "shingle")
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percent = config.percent

    def band_sql(size_sql: str) -> str:
        return f"int(floor(log({BAND_RATIO}D, {size_sql})))"

    return (
        join_salted(
            postings, shared_shingles, ["shingle"], "inner", counted_in="n_sets"
        )
        .withColumns(
            {
                "remaining": F.row_number().over(frequency_window).cast("long"),
                "centrality": F.sum(F.log("n_sets")).over(full_set_window)
                / F.col("size"),
            }
        )
        .filter(f"100 * remaining >= {percent} * size")
        .withColumn(
            "band",
            F.expr(
                f"explode(sequence({band_sql(f'({percent} * size + 99) DIV 100')}, {band_sql('size')}))"
            ),
        )
        .selectExpr(
            "xxhash64(shingle, band) AS cell",
            "band",
            "doc_id",
            f"band = {band_sql('size')} AND {100 + percent} * remaining >= {2 * percent} * size AS is_anchor",
            "centrality",
        )
    )


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())
