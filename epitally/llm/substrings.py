"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus (Lee et al., 2022).

Repeats are found with a prefix-partitioned suffix tree. Two lossless pruning steps keep most suffixes out of the tree.
First, identical windows share an anchor (their n-gram with the minimum hash), so an anchor that occurs only once proves
all its windows unique. Second, the remaining windows are merged into passages, which are deduplicated before insertion.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.joins import join_salted
from epitally.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    expand_ranges,
    slice_bounds,
    split_batches,
)
from epitally.llm.carrying import ROW_KEY, add_row_keys, restore_columns
from epitally.llm.suffix_tree import find_maximal_repeats
from epitally.llm.words import WHITESPACE, NgramHasher, hash_words
from epitally.llm.workspace import workspace

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, suffixes_per_group: int = 500_000
) -> DataFrame:
    """Remove repeated word sequences and add ``n_words`` (before removal), ``n_removed`` and ``repeats`` columns.

    A word is removed if it is in a sequence of ``window`` words that also occurs at another position, in the same or
    another document. All occurrences are removed, including the first. ``repeats`` lists the maximal repeats, which may
    overlap, as ``start`` and ``stop`` word offsets. Whitespace between retained words is preserved.
    ``suffixes_per_group`` controls memory per task, at roughly 250 bytes per suffix.

    Null text has zero words and stays null. There is no limit on text length. Each row counts as a separate occurrence
    regardless of its id, so duplicate rows match each other. Other columns pass through, and empty input produces
    empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed = add_row_keys(docs)
    texts = keyed.select(*ROW_KEY, "text")
    with workspace(docs.sparkSession) as work:
        unique_windows = work.store(_find_unique_windows(texts, window))
        candidates = work.store(
            _find_candidate_passages(
                texts.join(unique_windows, ROW_KEY, "left"), window
            )
        )
        passages = work.store(
            candidates.groupBy("digest")
            .agg(F.count("*").alias("copies"), F.first("words").alias("words"))
            .withColumn("passage", F.monotonically_increasing_id())
        )
        passage_repeats = find_maximal_repeats(
            passages.drop("digest"), window, suffixes_per_group
        )
        spans = work.store(passage_repeats.join(passages.drop("words"), "passage"))
        repeats = work.keep(
            join_salted(
                candidates.drop("words"),
                spans,
                ["digest"],
                "inner",
                counted_in="copies",
            )
            .select(*ROW_KEY, "first_word", F.inline("spans"))
            .selectExpr(
                *ROW_KEY,
                "struct(first_word + start AS start, first_word + stop AS stop) AS span",
            )
            .groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_set("span")).alias("repeats"))
        )

    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batches,
        "struct<text: string, n_words: long, n_removed: long>",
    )
    annotated = keyed.join(repeats, ROW_KEY, "left").withColumn(
        "repeats", F.coalesce("repeats", F.array().cast(_SPANS_TYPE))
    )
    return restore_columns(
        annotated.withColumn("cut", remove_spans_udf("text", "repeats")),
        docs.columns,
        text=F.col("cut.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        repeats=F.col("repeats"),
    )


def _find_unique_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's runs of windows with a globally unique anchor, packed as ``start << 32 | length``."""
    return (
        texts.mapInArrow(
            lambda batches: (
                _group_windows_by_anchor(batch, window)
                for batch in split_batches(batches, "text")
            ),
            "anchor long, id_hash long, text_hash long, run long",
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("places"),
            *(F.min(name).alias(name) for name in (*ROW_KEY, "run")),
        )
        .filter("places = 1")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("run").alias("cleared"))
    )


def _group_windows_by_anchor(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one row per run of consecutive windows that share an anchor position."""
    hashes, offsets = hash_words(batch["text"])
    starts, doc_indices = _get_window_starts(offsets, window)
    ngram_size = max(1, window // 3)
    ngram_hashes = NgramHasher(hashes).every(ngram_size)
    anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts]

    is_run_start = np.ones(len(starts), bool)
    anchor_exits_window = (ngram_hashes[starts] == anchors)[:-1]
    is_run_start[1:] = (
        (anchors[1:] != anchors[:-1])
        | (doc_indices[1:] != doc_indices[:-1])
        | anchor_exits_window
    )
    run_starts = np.flatnonzero(is_run_start)
    runs = (starts[run_starts] - offsets[doc_indices[run_starts]]) << 32 | np.diff(
        run_starts, append=len(starts)
    )
    keys = {name: batch[name].take(doc_indices[run_starts]) for name in ROW_KEY}
    return pa.record_batch(
        {"anchor": anchors[run_starts].view(np.int64), **keys, "run": runs}
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per maximal run of potentially repeated windows, with its word hashes."""

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = hash_words(batch["text"])
        unique_runs = batch["cleared"].flatten().to_numpy()
        run_offsets = np.repeat(
            offsets[:-1], batch["cleared"].value_lengths().fill_null(0).to_numpy()
        )
        is_candidate = np.ones(len(hashes), bool)
        is_candidate[
            expand_ranges(run_offsets + (unique_runs >> 32), unique_runs & 0xFFFFFFFF)
        ] = False

        starts, doc_indices = _get_window_starts(offsets, window)
        starts, doc_indices = (
            starts[is_candidate[starts]],
            doc_indices[is_candidate[starts]],
        )
        run_starts, run_lengths = _find_consecutive_runs(starts, doc_indices)
        starts, doc_indices, lengths = (
            starts[run_starts],
            doc_indices[run_starts],
            run_lengths + window - 1,
        )
        return pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in ROW_KEY},
                "first_word": (starts - offsets[doc_indices]).astype(np.int32),
                "words": binary_column(
                    hashes[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(extract_passages, split_batches(batches, "text")),
        "id_hash long, text_hash long, first_word int, words binary",
    ).withColumn("digest", F.unhex(F.md5("words")))


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, repeats in batches:
        for start, stop in slice_bounds(texts):
            encoded = texts[start:stop].cast(pa.large_binary()).to_pylist()
            cleaned, n_words, n_removed = zip(
                *map(_remove_spans, encoded, repeats[start:stop].to_pylist()),
                strict=True,
            )
            columns = [
                pa.array(cleaned, pa.binary()).view(pa.string()),
                pa.array(n_words),
                pa.array(n_removed),
            ]
            yield pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]]
) -> tuple[bytes | None, int, int]:
    """Remove the words in ``spans`` and their trailing whitespace, returning ``(text, n_words, n_removed)``."""
    data = np.frombuffer(text or b"", np.uint8)
    is_word_start = _IS_WORD_BYTE[data]
    is_word_start[1:] &= ~is_word_start[:-1]
    n_words = np.count_nonzero(is_word_start)
    if not spans:
        return text, n_words, 0
    is_removed = np.zeros(n_words + 1, bool)
    for span in spans:
        is_removed[span["start"] + 1 : span["stop"] + 1] = True
    return (
        data[~is_removed[np.cumsum(is_word_start, dtype=np.int32)]].tobytes(),
        n_words,
        np.count_nonzero(is_removed),
    )


def _get_window_starts(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start offset in the flattened word array and its document index."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    return expand_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _find_consecutive_runs(
    positions: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions within a document."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(positions) != 1) | (np.diff(doc_indices) != 0)
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(positions))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
