"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, require_columns
from epitally.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    expand_ranges,
    limit_arrow_batch_size,
    iter_values,
)
from epitally.llm.chunks import ChunkCache, Chunker, read_tokenizer
from epitally.sources.tables import materialise

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator_id: int = 0
) -> DataFrame:
    """Tokenise documents and split those longer than ``capacity``, returning ``doc_id, piece, start, length, ids``.

    ``separator_id`` is appended to each document's tokens. The first piece holds the remainder and all later pieces are
    full. ``ids`` holds a piece's tokens as little-endian 32-bit integers, and ``start`` is its token offset in the
    document. ``tokenizer_path`` is any path accepted by ``read_tokenizer``.

    Each row is split independently, even if its id is null or duplicated. Null or empty text produces one piece with
    only the separator. Texts may have any length. Other columns are dropped, and an empty table produces no pieces.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = Chunker(tokenizer_broadcast.value)
        cache = ChunkCache(chunker, partial(_encode_chunks, chunker))
        for batch in batches:
            row_offset = 0
            for data, byte_offsets in cache.expand(batch["text"]):
                offsets = byte_offsets // _TOKEN_ID_DTYPE.itemsize
                ids = np.insert(data.view(_TOKEN_ID_DTYPE), offsets[1:], separator_id)
                lengths = np.diff(offsets) + 1
                yield _pieces(
                    batch["doc_id"][row_offset : row_offset + len(lengths)],
                    ids,
                    lengths,
                    capacity,
                )
                row_offset += len(lengths)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(
        tokenise_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity`` tokens, adding each piece's ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into shards, and each shard is packed by one task, longest piece first. Lengths are
    shuffled to that task, but tokens are not. Sequence ids are unique but not consecutive. Every row is placed exactly
    once, including duplicates. Other columns pass through, and empty input produces empty output. Raises ``ValueError``
    if a ``length`` is not between 1 and ``capacity``.
    """
    require_columns(pieces, ["length"], "the piece table")
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in _PLACEMENT_COLUMNS
    ]
    # Materialise the row numbers so that they are stable across task retries.
    numbered = materialise(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.col("length").cast("long").alias("size"),
            F.struct(*map(column, passthrough_columns)).alias("carried"),
        )
    )
    n_total, n_valid = numbered.agg(
        F.count("*"), F.count_if(F.col("size").between(1, capacity))
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} piece(s) have no length between 1 and {capacity}"
        )
    n_shards = max(1, math.ceil(n_total / pieces_per_shard))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("size", "descending"), ("number", "ascending")])
        bins, offsets = pack_sum_of_squares(shard["size"].to_pylist(), capacity)
        return pa.table(
            {
                "number": shard["number"],
                "sequence_id": bins * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    placements = (
        numbered.select(
            "number",
            "size",
            F.pmod(F.xxhash64("number"), F.lit(n_shards)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    return numbered.join(placements, "number").select("carried.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids``, total ``length`` and ordered ``doc_ids``."""
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
        )
    )


def pack_sum_of_squares(
    sizes: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and its offset within that bin.

    Let N(g) be the number of open bins with gap (remaining capacity) g. Each item goes into the open bin that minimises
    the sum of N(g) squared, with ties broken by best fit. A new bin is opened only if the item fits in no open bin.
    Keeping spare gaps helps with an ongoing stream of mixed sizes, but not with a finite list in descending size order.
    """
    infeasible_cost = 1 << 60
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares when a bin is removed from or added to each gap's list. Full bins are excluded.
    remove_cost = np.full(capacity + 1, infeasible_cost)
    add_cost = np.ones(capacity, np.int64)
    add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else infeasible_cost
        ), 2 * count + 1

    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    n_bins = 0
    for item, size in enumerate(sizes):
        gap = size + int(
            np.argmin(remove_cost[size:] + add_cost[: capacity + 1 - size])
        )
        if remove_cost[gap] == infeasible_cost:
            gap, bin_id, n_bins = capacity, n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        bins[item], offsets[item] = bin_id, capacity - gap
        if gap > size:
            bins_by_gap[gap - size].append(bin_id)
            update_costs(gap - size)
    return bins, offsets


def _encode_chunks(chunker: Chunker, chunks: pa.Array) -> pa.Array:
    """Return the token ids of each chunk as bytes."""
    tokenizer = chunker.tokenizer
    tokenize = chunker.tokenizer.model.tokenize
    ids, offsets = array("I"), array("q", [0])
    for chunk in iter_values(chunks):
        if word := chunker.as_one_word(chunk):
            ids.extend([token.id for token in tokenize(word)])
        else:
            ids.extend(tokenizer.encode(chunk, add_special_tokens=False).ids)
        offsets.append(len(ids))
    return binary_column(np.array(ids, _TOKEN_ID_DTYPE), np.array(offsets))


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // capacity)
    doc_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = (lengths - (piece_counts - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": binary_column(ids, lengths_to_offsets(stop - start)),
        }
    )
