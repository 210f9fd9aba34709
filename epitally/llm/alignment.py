"""Align two tokenisations of the same texts to transfer labels or logits between vocabularies.

Tokenizers A and B must both reproduce the space-prefixed text byte for byte. Their common token boundaries split both
id lists into *groups* that decode to the same bytes. A *link* is an A token and a B token whose byte ranges overlap,
which can only happen within a group. Aggregated over a corpus, links show which B ids usually align with each A id.
"""

from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, parse_expressions, require_columns
from epitally.joins import join_lookup
from epitally.llm import arrays
from epitally.llm.arrays import list_column, lengths_to_offsets, expand_ranges
from epitally.llm.encoders import Encoder, make_encoder_factory
from epitally.llm.workspace import workspace

_SUMMARY_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
              id_pairs array<long>, pair_links array<int>"""
_TOKENS_SCHEMA = ", ".join(
    f"{side}_{name} array<int>"
    for side in "ab"
    for name in ("ids", "ends", "group_ends", "links")
)
_PAIR_COLUMNS = ("id_pairs", "pair_links")
_SUPPORT_COLUMNS = ("n_best", "count_sum")

# An id pair is packed into one integer, with the B id in this many low bits and the A id above them.
_ID_BITS = 21

# Limit the text per batch so that the hash table of end offsets fits in the CPU cache.
_ALIGNMENT_BATCH_SIZE = 1 << 16


def align_tokens(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, with_tokens: bool = True
) -> DataFrame:
    """Return each row's token alignment with its ``doc_id`` and counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``id_pairs`` holds the distinct pairs of linked ids, which
    ``count_token_pairs`` unpacks, and ``pair_links`` holds the link count of each pair. ``with_tokens`` adds four arrays
    for A, and likewise for B: ``a_ids``, ``a_ends`` (byte offsets), ``a_group_ends`` (token offsets) and ``a_links``
    (the token index of each link). Tokenizers are paths accepted by ``make_encoder_factory``. Special token strings
    are encoded as plain text.

    A text that is null, empty or invalid UTF-8, or that does not round-trip through both tokenizers, yields zero counts,
    empty arrays and empty ``groups``. Texts may have any length. Each row is aligned independently, even if its id is
    null or duplicated. Other columns are dropped, and an empty input returns an empty DataFrame.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    arrays.limit_arrow_batch_size(docs.sparkSession)
    encoder_factories = make_encoder_factory(tokenizer_a), make_encoder_factory(
        tokenizer_b
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*(factory() for factory in encoder_factories), with_tokens)
        for batch in batches:
            yield from aligner.align(batch)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "' ' || nullif(try_validate_utf8(text), '') AS text"
    )
    return texts.mapInArrow(
        align_partition,
        f"{_SUMMARY_SCHEMA}, {_TOKENS_SCHEMA}" if with_tokens else _SUMMARY_SCHEMA,
    )


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return ``a_id``, ``b_id``, the document frequency ``n_documents`` and ``is_best`` for each linked ``id_pair``.

    ``is_best`` is true if no other pair with the same A id occurs in more documents. Each row counts as one document.
    """
    return (
        aligned.select(F.explode("id_pairs").alias("id_pair"))
        .groupBy("id_pair")
        .agg(F.count("*").alias("n_documents"))
        .selectExpr(
            "*",
            f"int(id_pair >> {_ID_BITS}) AS a_id",
            f"int(id_pair % {1 << _ID_BITS}) AS b_id",
        )
        .withColumn(
            "is_best", F.expr("n_documents = max(n_documents) OVER (PARTITION BY a_id)")
        )
    )


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace the pair columns with two metrics of how frequent each row's links are across the corpus.

    ``n_best`` counts the links whose pair has ``is_best`` set, and ``count_sum`` sums ``n_documents`` over all links.
    Both are 0 for rows without links. Other columns are materialised too, so drop unneeded large ones first.
    """
    require_columns(aligned, _PAIR_COLUMNS, "the table of alignments")
    passthrough_columns = [
        name
        for name in aligned.columns
        if name.lower() not in (*_PAIR_COLUMNS, *_SUPPORT_COLUMNS)
    ]
    passthrough_struct = F.struct(
        F.lit(0).alias("n_best"), *map(column, passthrough_columns)
    ).alias("carried")
    with workspace(aligned.sparkSession) as ws:
        # Materialise once so that row ids stay stable across task retries and nothing is tokenised twice.
        indexed = ws.keep(
            aligned.select(
                F.monotonically_increasing_id().alias("row"),
                passthrough_struct,
                *_PAIR_COLUMNS,
            )
        )
        pair_counts = ws.store(count_token_pairs(indexed).drop("a_id", "b_id"))
        exploded_pairs = indexed.selectExpr(
            "row", "inline(arrays_zip(id_pairs, pair_links)) AS (id_pair, n_links)"
        )
        support = ws.keep(
            join_lookup(
                exploded_pairs,
                pair_counts,
                ["id_pair"],
                "inner",
                counted_in="n_documents",
            )
            .groupBy("row")
            .agg(
                *parse_expressions(
                    "sum(IF(is_best, n_links, 0)) AS n_best",
                    "sum(n_documents * n_links) AS count_sum",
                )
            )
        )
    return indexed.join(support, "row", "left").select(
        *(F.col("carried")[name].alias(name) for name in passthrough_columns),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _SUPPORT_COLUMNS),
    )


def project_labels(labels: str, source: Literal["a", "b"] = "a") -> Column:
    """Project an array of per-token labels from the ``source`` tokenisation onto the other one.

    Each target token takes the label of the source token containing its first byte, so loss masks and span tags need
    no re-encoding. Rows must be aligned ``with_tokens``. Where the array is null or too short, the label is null.
    """
    source_links = F.col(f"{source}_links")
    target_links = F.col({"a": "b_links", "b": "a_links"}[source])
    first_links = F.filter(
        source_links,
        lambda _, i: ~F.get(target_links, i).eqNullSafe(F.get(target_links, i - 1)),
    )
    return F.transform(
        first_links, lambda token_index: F.get(column(labels), token_index)
    )


def sum_by_group(values: str, source: Literal["a", "b"] = "a") -> Column:
    """Sum an array of per-token values from the ``source`` tokenisation over each alignment group.

    Both sides of a group decode to the same bytes, so two models' log-probabilities can be compared per group. Rows
    must be aligned ``with_tokens``. A group containing a null sums to null, and the whole result is null if the array
    length differs from the token count.
    """
    group_ends = F.col(f"{source}_group_ends")
    token_values = column(values)

    def sum_group(stop: Column, group_index: Column) -> Column:
        start = F.coalesce(F.get(group_ends, group_index - 1), F.lit(0))
        return F.aggregate(
            F.sequence(start, stop - 1),
            F.lit(0.0),
            lambda acc, i: acc + F.get(token_values, i),
        )

    return F.when(
        F.array_size(token_values) == F.col(f"n_{source}"),
        F.transform(group_ends, sum_group),
    )


class _Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: token ``ids``, cumulative byte ``ends`` and per-text ``offsets``."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, id_lists: pa.Array, encoder: Encoder, valid_mask: np.ndarray
    ) -> "_Tokens":
        ids = id_lists.filter(valid_mask).flatten()
        lengths = pc.binary_length(encoder.token_bytes).take(ids).to_numpy()
        return cls(
            ids.to_numpy(),
            np.cumsum(lengths),
            lengths_to_offsets(id_lists.value_lengths().to_numpy() * valid_mask),
        )


class _Aligner:
    """Vectorised aligner for batches of texts. Each text ends on a common boundary, so no group or link spans texts."""

    def __init__(self, a: Encoder, b: Encoder, with_tokens: bool) -> None:
        self._a = a
        self._b = b
        self._with_tokens = with_tokens
        self._n_ids = max(len(a.token_bytes), len(b.token_bytes))
        self._numerals = pa.array(
            [
                f"{token_id}{sep}"
                for sep in (",", "|", ";", "")
                for token_id in range(self._n_ids)
            ]
        )

    def align(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded_a = self._a.encode(batch["text"])
        encoded_b = self._b.encode(batch["text"])
        for start, stop in arrays.slice_bounds(batch["text"], _ALIGNMENT_BATCH_SIZE):
            texts = batch["text"][start:stop].cast(pa.binary())
            a = encoded_a[start:stop]
            b = encoded_b[start:stop]
            is_lossless = pc.and_(
                pc.equal(self._a.decode(a), texts), pc.equal(self._b.decode(b), texts)
            )
            valid_mask = is_lossless.fill_null(False).to_numpy(zero_copy_only=False)
            columns = self._columns(
                _Tokens.of(a, self._a, valid_mask), _Tokens.of(b, self._b, valid_mask)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][start:stop], **columns})

    def _columns(self, a: _Tokens, b: _Tokens) -> dict[str, pa.Array | np.ndarray]:
        a_bounds, b_bounds = _find_common_boundaries(a.ends, b.ends)
        a_links, b_links = _links(a.ends, b.ends, a_bounds, b_bounds)
        group_offsets = np.searchsorted(a_bounds, a.offsets)
        link_offsets = a.offsets + b.offsets - group_offsets
        columns = {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(link_offsets),
            "groups": self._written_groups(a, b, a_bounds, b_bounds),
            **_distinct_pairs(a.ids[a_links], b.ids[b_links], link_offsets),
        }
        sides = (
            {"a": (a, a_bounds, a_links), "b": (b, b_bounds, b_links)}
            if self._with_tokens
            else {}
        )
        for side, (tokens, bounds, links) in sides.items():
            columns[f"{side}_ids"] = list_column(tokens.ids, tokens.offsets)
            columns[f"{side}_ends"] = _to_relative_positions(
                tokens.ends, tokens.offsets, np.r_[0, tokens.ends][tokens.offsets]
            )
            columns[f"{side}_group_ends"] = _to_relative_positions(
                bounds[1:], group_offsets, tokens.offsets
            )
            columns[f"{side}_links"] = _to_relative_positions(
                links, link_offsets, tokens.offsets
            )
        return columns

    def _written_groups(
        self, a: _Tokens, b: _Tokens, a_bounds: np.ndarray, b_bounds: np.ndarray
    ) -> pa.Array:
        """Serialise groups by looking up each id with its separator: ``,``, ``|``, ``;`` or none at the end of a text."""
        group_starts = a_bounds + b_bounds
        text_starts = a.offsets + b.offsets
        b_starts = a_bounds[1:] + b_bounds[:-1]
        lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        lookup_indices[expand_ranges(group_starts[:-1], np.diff(a_bounds))] = a.ids
        lookup_indices[expand_ranges(b_starts, np.diff(b_bounds))] = b.ids
        lookup_indices[b_starts - 1] += self._n_ids
        lookup_indices[group_starts[1:] - 1] += 2 * self._n_ids
        lookup_indices[np.unique(text_starts)[1:] - 1] += self._n_ids
        data, offsets = arrays.flatten_bytes(self._numerals.take(lookup_indices))
        return arrays.binary_column(data, offsets[text_starts]).view(pa.string())


def _find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group boundaries of each id list by looking up A's ascending end offsets in a hash index of B's."""
    b_index = pc.index_in(pa.array(a_ends), value_set=pa.array(b_ends))
    a_index = np.flatnonzero(b_index.is_valid().to_numpy(zero_copy_only=False))
    return np.r_[0, a_index + 1], np.r_[0, b_index.drop_null().to_numpy() + 1]


def _links(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> list[np.ndarray]:
    """Return the A and B token indices of every link, in group order.

    A group of m A tokens and n B tokens has no interior common boundary, so it has m + n - 1 links. As in a two-pointer
    merge, the side whose token ends first advances after each link, and both advance after the group's last link.
    """
    m, n = np.diff(a_bounds), np.diff(b_bounds)
    link_offsets = lengths_to_offsets(m + n - 1)
    a_interior = expand_ranges(a_bounds[:-1], m - 1)
    group_ids = np.repeat(np.arange(len(m)), m - 1)
    rank_in_group = (
        a_interior
        - a_bounds[group_ids]
        + np.searchsorted(b_ends, a_ends[a_interior])
        - b_bounds[group_ids]
    )
    a_advances = np.zeros(link_offsets[-1], bool)
    a_advances[link_offsets[group_ids] + rank_in_group] = True
    b_advances = ~a_advances
    a_advances[link_offsets[1:] - 1] = True
    return [np.cumsum(advances) - advances for advances in (a_advances, b_advances)]


def _distinct_pairs(
    a_ids: np.ndarray, b_ids: np.ndarray, link_offsets: np.ndarray
) -> dict[str, pa.Array]:
    text_keys = np.arange(len(link_offsets)) << 2 * _ID_BITS
    keys = (
        np.repeat(text_keys[:-1], np.diff(link_offsets))
        | a_ids.astype(np.int64) << _ID_BITS
        | b_ids
    )
    keys, n_links = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, text_keys)
    pairs = keys & (1 << 2 * _ID_BITS) - 1
    return {
        "id_pairs": list_column(pairs, offsets),
        "pair_links": list_column(n_links.astype(np.int32), offsets),
    }


def _to_relative_positions(
    positions: np.ndarray, offsets: np.ndarray, text_starts: np.ndarray
) -> pa.Array:
    """Convert batch-level positions to per-text lists, relative to the start of each text."""
    return list_column(
        (positions - np.repeat(text_starts[:-1], np.diff(offsets))).astype(np.int32),
        offsets,
    )
