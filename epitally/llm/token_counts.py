"""Exact token counts for every prefix of a text, and column expressions that query them without re-tokenizing."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import require_columns
from epitally.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    limit_arrow_batch_size,
    iter_values,
)
from epitally.llm.bpe_prefixes import PrefixCounter
from epitally.llm.chunks import ChunkCache, read_tokenizer


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``prefix_counts`` array whose element k is the token count of the text's first k characters.

    Each count matches tokenizing that prefix on its own, without added special tokens, so counts can decrease when a
    word is completed. ``tokenizer_path`` is any path accepted by ``read_tokenizer``. No shuffle is required. Persist
    the result to query it repeatedly with ``token_count``, ``max_prefix_length`` and ``truncate_to_budget``.

    Null or empty text produces ``[0]``. There is no limit on text length. Each row is counted independently, regardless
    of its id. Other columns pass through, and empty input produces empty output.
    """
    require_columns(docs, ["text"], "the document table")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("array<int>")
    def prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _counts_by_slice(PrefixCounter(tokenizer_broadcast.value), batches)

    return docs.withColumn("prefix_counts", prefix_counts(F.make_valid_utf8("text")))


def token_count(n_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text by default."""
    counts = F.col("prefix_counts")
    last_index = F.size("prefix_counts") - 1
    return counts[
        (
            last_index
            if n_chars is None
            else F.greatest(F.lit(0), F.least(F.lit(n_chars), last_index))
        )
    ]


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    lengths = F.transform(
        "prefix_counts",
        lambda count, length: F.when(count <= budget, length).otherwise(0),
    )
    return F.array_max(lengths)


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget))


def _counts_by_slice(
    counter: PrefixCounter, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    cache = ChunkCache(counter.chunker, partial(_compute_count_deltas, counter))
    for texts in batches:
        for data, byte_offsets in cache.expand(texts):
            yield _running_counts(data.view(np.int32), byte_offsets // 4)


def _compute_count_deltas(counter: PrefixCounter, chunks: pa.Array) -> pa.Array:
    """Return each chunk's per-character token count deltas as packed int32 bytes."""
    sort_order = pc.sort_indices(chunks)
    sorted_chunks = chunks.take(sort_order)
    counts = np.array(counter.counts(iter_values(sorted_chunks)), np.int32)
    offsets = lengths_to_offsets(pc.utf8_length(sorted_chunks).to_numpy())
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return binary_column(deltas, offsets).take(pc.sort_indices(sort_order))


def _running_counts(deltas: np.ndarray, offsets: np.ndarray) -> pa.Array:
    counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
    offsets += np.arange(len(offsets))
    counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
    return list_column(counts, offsets)
