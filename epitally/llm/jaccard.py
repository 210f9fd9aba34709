"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated to one representative. Representatives are blocked into cells by size band and
rare shingle (``jaccard_cells``), and cells are split into tiles. Within a tile, popcounts of bitmap signatures bound
each pair's overlap before the sorted sets are intersected (``jaccard_tiles``). Every filter uses a proven bound, so
there are no false negatives.

For all functions in this module, a null text or a text without words has an empty set and matches nothing. Texts may
have any length. Rows with the same id are treated as one document, using the largest of their sets, and rows with a
null id are excluded from matching. Empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, require_columns
from epitally.joins import join_salted
from epitally.llm import jaccard_cells as cells
from epitally.llm import jaccard_tiles as tiles
from epitally.llm.components import connected_components
from epitally.llm.shingles import SimilarityConfig
from epitally.llm.workspace import Workspace, workspace

NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=5, percent=80)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = NEAR_DUPLICATE_CONFIG,
    tile_side: int = 512,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per document, labelling each connected component by its smallest id.

    The number of edges in a near-duplicate group is quadratic in its size, but few are needed to connect it. The most
    likely pairs are therefore verified first, and later passes skip pairs that are already connected. The final pass
    covers all remaining pairs. A tile holds about ``tile_side`` documents per side. Other columns are dropped.
    """
    with workspace(docs.sparkSession) as ws:
        corpus = _prepare_corpus(docs, config, ws)

        def build_edges(candidates: DataFrame) -> DataFrame:
            return ws.store(
                tiles.verify_pairs(candidates, corpus.sets, config).drop("similarity")
            )

        components = connected_components(
            build_edges(ws.store(tiles.pair_with_central_anchors(corpus.entries))), ws
        )
        entries = corpus.entries
        for best_only in (True, False):
            entries = ws.store(tiles.find_cross_component_entries(entries, components))
            candidates = ws.store(
                tiles.find_candidate_pairs(
                    entries, corpus.sets, config, tile_side, best_only
                )
            )
            if candidates.isEmpty():
                break
            components = connected_components(
                components.unionByName(build_edges(candidates)), ws
            )

        labelled = corpus.distinct.join(
            components.withColumnRenamed("high", "doc_id"), "doc_id", "left"
        )
        labels = labelled.selectExpr(
            "set_key", "n_copies", "coalesce(low, doc_id) AS component_id"
        )
        return ws.keep(
            join_salted(
                corpus.documents, labels, ["set_key"], counted_in="n_copies"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "IF(n_shingles = 0, doc_id, component_id) AS component_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = NEAR_DUPLICATE_CONFIG,
    tile_side: int = 512,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets as ``low, high, similarity``, and each document's ``representative``.

    Pairs refer to representatives: the document with the smallest id among those with identical sets.
    """
    with workspace(docs.sparkSession) as ws:
        corpus = _prepare_corpus(docs, config, ws)
        empty_components = docs.sparkSession.range(0).selectExpr(
            "id AS low", "id AS high"
        )
        entries = ws.store(
            tiles.find_cross_component_entries(corpus.entries, empty_components)
        )
        candidates = ws.store(
            tiles.find_candidate_pairs(
                entries, corpus.sets, config, tile_side, best_only=False
            )
        )
        representatives = corpus.distinct.selectExpr(
            "set_key", "n_copies", "doc_id AS first_id"
        )
        members = join_salted(
            corpus.documents, representatives, ["set_key"], counted_in="n_copies"
        ).selectExpr("doc_id", "IF(n_shingles = 0, doc_id, first_id) AS representative")
        return ws.keep(tiles.verify_pairs(candidates, corpus.sets, config)), ws.keep(
            members
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group and rows with a null id, with all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, config)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(
        *map(column, docs.columns)
    )


@dataclass(frozen=True)
class _Corpus:
    """Intermediate tables: document set keys, one representative per key, candidate sets, and their cell entries."""

    documents: DataFrame
    distinct: DataFrame
    sets: DataFrame
    entries: DataFrame


def _prepare_corpus(
    docs: DataFrame, config: SimilarityConfig, ws: Workspace
) -> _Corpus:
    require_columns(docs, ["doc_id", "text"], "the document table")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    prefixes = ws.store(cells.build_set_prefixes(texts, config))
    documents = (
        prefixes.groupBy("doc_id")
        .agg(F.max(F.struct("n_shingles", "set_key", "most_unshared")).alias("largest"))
        .select("doc_id", "largest.*")
    )
    grouped_by_set = documents.groupBy("set_key", "most_unshared")
    representatives = ws.store(
        grouped_by_set.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        )
    )
    sets = ws.store(
        cells.build_full_sets(
            texts, ws.store(cells.filter_by_prefix(prefixes, representatives)), config
        )
    )
    entries = ws.store(cells.build_cell_entries(sets, config, ws))
    return _Corpus(documents.drop("most_unshared"), representatives, sets, entries)
