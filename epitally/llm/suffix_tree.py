"""A word-level suffix tree, partitioned by variable-length prefixes into subtrees that each fit in one task's memory.

The tree is truncated at the window length, and its edges end at depths 1, 3, 9 and so on. A suffix is therefore fully
described by its path: the hashes of its prefixes at those depths. An internal node at full depth represents a repeated
window, and its leaves are the occurrences. A maximal repeat starts at a leaf whose preceding word is not shared with
any sibling, and ends at a leaf whose next word after the window is not shared with any sibling. Only these boundary
leaves are emitted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    split_batches,
)
from epitally.llm.words import NgramHasher
from epitally.session import get_shuffle_partitions

# To keep groups balanced, a prefix is extended while it has more than this fraction of a group's suffixes.
_LARGEST_SHARE = 1 / 4

# Extended prefixes are sent to every task and take eight bytes each.
_MOST_EXTENDED_PREFIXES = 8_000_000

_NO_WORD = 0


@dataclass(frozen=True)
class Partitioning:
    """The depths at which edges end and, for the initial levels, the skewed prefixes that were extended."""

    depths: tuple[int, ...]
    extended: tuple[np.ndarray, ...] = ()

    @classmethod
    def for_window(cls, window: int) -> "Partitioning":
        """Create the initial partitioning, keyed on the first word of each suffix."""
        return cls(
            (
                *(
                    3**power
                    for power in range(window.bit_length())
                    if 2 * 3**power <= window
                ),
                window,
            )
        )

    @property
    def leaf(self) -> np.dtype:
        """The dtype of a suffix: its path, the words adjacent to its window, its position, and a duplicate flag."""
        hash_fields = [
            ("path", "u8", (len(self.depths),)),
            ("before", "u8"),
            ("after", "u8"),
        ]
        return np.dtype(
            [*hash_fields, ("passage", "i8"), ("offset", "i4"), ("several", "?")]
        )

    def prefix_levels(self, paths: np.ndarray) -> np.ndarray:
        """Return the number of times each suffix's prefix was extended."""
        levels = np.zeros(len(paths), np.int64)
        for level, prefixes in enumerate(self.extended):
            hashes = paths[:, level]
            levels += (levels == level) & (
                prefixes.take(np.searchsorted(prefixes, hashes), mode="clip") == hashes
            )
        return levels


def find_maximal_repeats(
    passages: DataFrame, window: int, suffixes_per_group: int
) -> DataFrame:
    """Return ``spans`` (``start`` and ``stop`` word offsets) for each passage with repeats of ``window`` or more words.

    ``passages`` must be materialized and have the columns ``passage`` (unique id), ``words`` (word hashes packed as
    bytes) and ``copies`` (the passage's occurrence count). Every passage must have at least ``window`` words.
    """
    n_partitions = get_shuffle_partitions(passages.sparkSession)
    n_suffixes = (
        passages.agg(
            F.sum(F.expr(f"octet_length(words) DIV 8 - {window - 1}"))
        ).first()[0]
        or 0
    )
    n_groups = max(n_partitions, math.ceil(n_suffixes / suffixes_per_group))
    partitioning = _partition(
        passages, window, max(1, n_suffixes / n_groups * _LARGEST_SHARE)
    )

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            yield _partition_suffixes(
                _build_leaves(batch, partitioning), partitioning, n_groups
            )

    def find_boundaries(group: pa.Table) -> pa.Table:
        return _find_repeat_boundaries(
            flatten_bytes(group["leaves"].combine_chunks())[0].view(partitioning.leaf),
            window,
        )

    return (
        passages.mapInArrow(assign_groups, "group int, leaves binary")
        .repartitionById(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(find_boundaries, "passage long, start int, stop int")
        .groupBy("passage")
        .agg(
            *(
                F.sort_array(F.collect_list(boundary)).alias(boundary)
                for boundary in ("start", "stop")
            )
        )
        .select("passage", F.arrays_zip("start", "stop").alias("spans"))
    )


def _partition(passages: DataFrame, window: int, most_suffixes: float) -> Partitioning:
    """Extend skewed prefixes, with one counting pass per depth, until none remain or full depth is reached."""
    partitioning = Partitioning.for_window(window)
    for _ in partitioning.depths:
        skewed_prefixes = _find_skewed_prefixes(passages, partitioning, most_suffixes)
        if len(skewed_prefixes) > _MOST_EXTENDED_PREFIXES:
            raise ValueError(
                "too many prefixes are frequent for such small groups; raise suffixes_per_group"
            )
        if not len(skewed_prefixes):
            break
        partitioning = Partitioning(
            partitioning.depths, (*partitioning.extended, skewed_prefixes)
        )
    return partitioning


def _find_skewed_prefixes(
    passages: DataFrame, partitioning: Partitioning, most_suffixes: float
) -> np.ndarray:
    level = len(partitioning.extended)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            paths = _build_leaves(batch, partitioning)["path"]
            prefixes, counts = np.unique(
                paths[partitioning.prefix_levels(paths) == level, level],
                return_counts=True,
            )
            yield pa.record_batch(
                {"prefix": prefixes.view(np.int64), "suffixes": counts}
            )

    skewed_prefixes = (
        passages.mapInArrow(count_prefixes, "prefix long, suffixes long")
        .groupBy("prefix")
        .agg(F.sum("suffixes").alias("suffixes"))
        .filter(F.col("suffixes") > most_suffixes)
        .select("prefix")
        .limit(_MOST_EXTENDED_PREFIXES + 1)
    )
    return np.sort(skewed_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64))


def _build_leaves(passages: pa.RecordBatch, partitioning: Partitioning) -> np.ndarray:
    data, byte_offsets = flatten_bytes(passages["words"])
    offsets = byte_offsets // 8
    counts = np.diff(offsets) - partitioning.depths[-1] + 1
    starts = expand_ranges(offsets[:-1], counts)
    word_hashes = data.view(np.uint64)
    hasher = NgramHasher(word_hashes)

    leaves = np.empty(len(starts), partitioning.leaf)
    for level, depth in enumerate(partitioning.depths):
        leaves["path"][:, level] = hasher.at(starts, depth)
    leaves["before"] = word_hashes.take(starts - 1, mode="clip")
    leaves["after"] = word_hashes.take(starts + partitioning.depths[-1], mode="clip")
    leaves["passage"] = np.repeat(passages["passage"].to_numpy(), counts)
    leaves["offset"] = starts - np.repeat(offsets[:-1], counts)
    leaves["several"] = np.repeat(passages["copies"].to_numpy() > 1, counts)
    return leaves


def _partition_suffixes(
    leaves: np.ndarray, partitioning: Partitioning, groups: int
) -> pa.RecordBatch:
    """Hash-partition suffixes by prefix and return one row per group."""
    levels = partitioning.prefix_levels(leaves["path"])
    # A prefix still skewed at full depth is a known repeat. Its leaves need not be co-located, so salt the key.
    at_full_depth = levels == len(partitioning.depths)
    leaves["several"] |= at_full_depth
    prefixes = leaves["path"][np.arange(len(leaves)), levels - at_full_depth]
    prefixes[at_full_depth] += (leaves["passage"] + leaves["offset"])[
        at_full_depth
    ].view(np.uint64)
    # Repeats must not extend across passage boundaries or between salted and unsalted leaves.
    boundaries = np.flatnonzero(
        np.append((np.diff(leaves["passage"]) != 0) | np.diff(at_full_depth), True)
    )
    leaves["after"][boundaries] = leaves["before"][(boundaries + 1) % len(leaves)] = (
        _NO_WORD
    )

    group_ids = (prefixes % np.uint64(groups)).astype(np.int32)
    unique_group_ids, counts = np.unique(group_ids, return_counts=True)
    leaves_by_group = binary_column(
        leaves[np.argsort(group_ids, kind="stable")], lengths_to_offsets(counts)
    )
    return pa.record_batch({"group": unique_group_ids, "leaves": leaves_by_group})


def _find_repeat_boundaries(leaves: np.ndarray, window: int) -> pa.Table:
    """Return one row per leaf of a full-depth node that marks a repeat's ``start``, ``stop`` or both."""
    leaf_indices, nodes = _find_full_depth_nodes(leaves)
    repeated = leaves[leaf_indices]
    extends_left, extends_right = (
        _descend_to_children(nodes, repeated[side], repeated["several"])[1]
        & (repeated[side] != _NO_WORD)
        for side in ("before", "after")
    )
    starts = pa.array(repeated["offset"].copy(), mask=extends_left)
    stops = pa.array(repeated["offset"] + window, mask=extends_right)
    return pa.table(
        {"passage": repeated["passage"].copy(), "start": starts, "stop": stops}
    ).filter(~(extends_left & extends_right))


def _find_full_depth_nodes(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of leaves under full-depth internal nodes, and their node ids.

    Subtrees are built top-down, one level at a time. A suffix is pruned once no other suffix shares its edge.
    """
    leaf_indices = np.arange(len(leaves))
    nodes = np.zeros(len(leaves), np.int64)
    for edges in leaves["path"].T:
        nodes, is_shared = _descend_to_children(
            nodes, edges[leaf_indices], leaves["several"][leaf_indices]
        )
        leaf_indices = leaf_indices[is_shared]
        nodes = nodes[is_shared]
    return leaf_indices, nodes


def _descend_to_children(
    nodes: np.ndarray, edges: np.ndarray, has_duplicates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the child node each suffix reaches along its edge, and whether another suffix shares that child."""
    _, labels = np.unique(edges, return_inverse=True)
    _, children = np.unique(nodes * len(nodes) + labels, return_inverse=True)
    return children, np.bincount(children, 1 + has_duplicates)[children] > 1
