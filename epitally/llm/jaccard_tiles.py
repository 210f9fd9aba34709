"""Compare the documents of each cell in bounded-size tiles: filter by bitmap, then verify against the sorted sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import parse_expressions
from epitally.joins import join_salted
from epitally.llm.jaccard_cells import BAND_RATIO
from epitally.llm.shingles import (
    SimilarityConfig,
    overlap_upper_bound,
    count_overlap,
    stack_bitmaps,
)

_PAIR = pa.schema({"low": pa.int64(), "high": pa.int64()})

# A bitmap takes up to one byte per shingle, so tiles hold fewer documents when the documents are long.
_MAX_BYTES_PER_TILE_SIDE = 1 << 21


def pair_with_central_anchors(entries: DataFrame) -> DataFrame:
    """Pair each document with only its most likely match per band: the most central anchor it shares a cell with."""
    central_anchors = (
        entries.groupBy("cell")
        .agg(
            *parse_expressions(
                "count(*) AS n_entries",
                "max_by(doc_id, IF(is_anchor, centrality, NULL)) AS centre",
                "max(IF(is_anchor, centrality, NULL)) AS of_centre",
            )
        )
        .filter("n_entries > 1 AND of_centre IS NOT NULL")
    )
    return (
        join_salted(
            entries.select("cell", "band", "doc_id"),
            central_anchors,
            ["cell"],
            "inner",
            counted_in="n_entries",
        )
        .filter("doc_id != centre")
        .groupBy("doc_id", "band")
        .agg(F.max_by("centre", "of_centre").alias("centre"))
        .selectExpr("least(doc_id, centre) AS low", "greatest(doc_id, centre) AS high")
        .distinct()
    )


def find_cross_component_entries(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the entries of cells that span multiple components, each with its ``component`` and its cell's counts.

    Cells with identical members are deduplicated. ``largest`` describes the component with most members in the cell.
    """
    labelled = (
        entries.select("cell", "band", "doc_id", "is_anchor")
        .join(
            components.selectExpr("high AS doc_id", "low AS component"),
            "doc_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    cell_stats = (
        labelled.groupBy("cell", "component")
        .agg(
            *parse_expressions(
                "count(*) AS n_entries",
                "count_if(is_anchor) AS n_anchors",
                "bit_xor(xxhash64(doc_id, is_anchor)) AS members",
            )
        )
        .groupBy("cell")
        .agg(
            *parse_expressions(
                "sum(n_entries) AS n_entries",
                "sum(n_anchors) AS n_anchors",
                "bit_xor(members) AS members",
                "max(struct(n_entries, n_anchors, component)) AS largest",
            )
        )
        .filter("n_anchors > 0 AND n_entries > largest.n_entries")
        .groupBy("members", "n_entries", "n_anchors", "largest")
        .agg(F.min("cell").alias("cell"))
    )
    return join_salted(
        labelled, cell_stats.drop("members"), ["cell"], "inner", counted_in="n_entries"
    )


def find_candidate_pairs(
    entries: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    tile_side: int,
    best_only: bool,
) -> DataFrame:
    """Return the cross-component pairs that pass the bitmap filter.

    With ``best_only``, return only the best pair for each component in each tile.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch["members"]:
                if len(pairs := _search_tile(tile.values, config, best_only)):
                    yield pa.record_batch([pairs.min(axis=1), pairs.max(axis=1)], _PAIR)

    return (
        _assign_tiles(entries, tile_side)
        .join(sets.select("doc_id", "size", "bitmap"), "doc_id")
        .repartition("tile")
        .groupBy("tile")
        .agg(
            F.collect_list(
                F.struct("is_row", "doc_id", "component", "size", "bitmap")
            ).alias("members")
        )
        .mapInArrow(search_tiles, "low long, high long")
        .distinct()
    )


def verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact ``similarity``. Input pairs must be distinct."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sides = batch["sides"].flatten()
        sizes = sides.field("size").to_numpy()
        bitmaps = sides.field("bitmap").to_pylist()
        shingles = np.split(
            sides.field("shingles").flatten().to_numpy(), np.cumsum(sizes)
        )
        size_sums = sizes[::2] + sizes[1::2]
        overlaps = np.zeros(len(batch), np.int64)
        for pair, left in enumerate(range(0, len(sides), 2)):
            left_bitmap, right_bitmap = stack_bitmaps(bitmaps[left : left + 2])
            if config.holds(
                overlap_upper_bound(
                    left_bitmap, sizes[left], right_bitmap, sizes[left + 1]
                ),
                size_sums[pair],
            ):
                overlaps[pair] = count_overlap(shingles[left], shingles[left + 1])
        scored = batch.select(_PAIR.names).append_column(
            "similarity", pa.array(overlaps / (size_sums - overlaps))
        )
        return scored.filter(config.holds(overlaps, size_sums))

    endpoints = pairs.withColumn("doc_id", F.explode(F.array("low", "high")))
    return (
        join_salted(endpoints, sets, ["doc_id"], "inner")
        .repartition("low", "high")
        .groupBy("low", "high")
        .agg(F.collect_list(F.struct("size", "bitmap", "shingles")).alias("sides"))
        .mapInArrow(
            lambda batches: map(verify_batch, batches),
            "low long, high long, similarity double",
        )
    )


def _assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Split each cell into two grids of tiles, with anchors as rows, and replicate every member to each of its tiles.

    The first grid pairs the anchors outside the cell's largest component with all members, and the second pairs that
    component's anchors with the members outside it. Pairs within that component, which may be nearly all, are skipped.
    """
    side_sql = f"greatest(1, least({tile_side}, floor({_MAX_BYTES_PER_TILE_SIDE} / pow({BAND_RATIO}D, band + 2))))"
    grids = entries.selectExpr(
        "cell",
        "doc_id",
        "component",
        f"{side_sql} AS side",
        """stack(2,
            0, is_anchor AND component != largest.component, true, n_anchors - largest.n_anchors, n_entries,
            1, is_anchor AND component = largest.component, component != largest.component,
                largest.n_anchors, n_entries - largest.n_entries
        ) AS (grid, in_rows, in_columns, n_in_rows, n_in_columns)""",
    )
    return (
        grids.filter("n_in_rows > 0 AND n_in_columns > 0")
        .selectExpr(
            "*",
            """stack(2,
                true, in_rows, ceil(n_in_rows / side), ceil(n_in_columns / side),
                false, in_columns, ceil(n_in_columns / side), ceil(n_in_rows / side)
            ) AS (is_row, takes_part, own_strips, crossing_strips)""",
        )
        .filter("takes_part")
        .selectExpr(
            "*",
            "pmod(xxhash64(doc_id), own_strips) AS own",
            "explode(sequence(0L, crossing_strips - 1)) AS crossing",
        )
        .selectExpr(
            "xxhash64(cell, grid, IF(is_row, own, crossing), IF(is_row, crossing, own)) AS tile",
            "is_row",
            "doc_id",
            "component",
        )
    )


def _search_tile(
    members: pa.StructArray, config: SimilarityConfig, best_only: bool
) -> np.ndarray:
    ids, components, sizes = (
        members.field(name).to_numpy() for name in ("doc_id", "component", "size")
    )
    is_row = members.field("is_row").to_numpy(zero_copy_only=False)
    short_side, long_side = sorted(
        (np.flatnonzero(is_row), np.flatnonzero(~is_row)), key=len
    )
    if not len(short_side):
        return np.empty((0, 2), np.int64)

    bitmaps = stack_bitmaps(members.field("bitmap").to_pylist())
    long_side_bitmaps = bitmaps[long_side]
    bounds = np.stack(
        [
            overlap_upper_bound(
                bitmaps[i], sizes[i], long_side_bitmaps, sizes[long_side]
            )
            for i in short_side
        ]
    )
    size_sums = sizes[short_side, None] + sizes[long_side]
    candidates = np.nonzero(
        config.holds(bounds, size_sums)
        & (components[short_side, None] != components[long_side])
    )
    pairs = np.column_stack([short_side[candidates[0]], long_side[candidates[1]]])
    if best_only:
        pairs = pairs[np.argsort(-bounds[candidates] / size_sums[candidates])]
        _, first_indices = np.unique(components[pairs].ravel(), return_index=True)
        pairs = pairs[np.unique(first_indices // 2)]
    return ids[pairs]
