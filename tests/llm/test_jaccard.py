"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm import shingles
from epitally.llm.components import connected_components
from epitally.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from epitally.llm.shingles import SimilarityConfig
from epitally.llm.workspace import workspace
from tests.llm.corpus import (
    ASCII_LOWER,
    documents,
    prose,
    random_words,
    with_columns,
    split_words,
)
from tests.support import rows, table


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def links_between(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int, float]]:
    pairs = combinations(
        [
            (n, doc_shingles)
            for n, doc_shingles in enumerate(shingle_sets)
            if doc_shingles
        ],
        2,
    )
    return [
        (m, n, len(a & b) / len(a | b))
        for (m, a), (n, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def varied_texts() -> list[str | None]:
    """Generate near-duplicates above and below the threshold, a transitive chain, shared passages and very short texts."""
    rng = Random(2)
    texts: list[str | None] = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "É",
        "é",
        "two words",
        "words two",
    ]
    for length in (14, 50, 100, 300):
        base_words = random_words(rng, length)
        for _ in range(25):
            variant = base_words[rng.randint(0, length // 12) :]
            for _ in range(rng.randint(0, 1 + length // 60)):
                variant[rng.randrange(len(variant))] = prose(rng, 1)
            texts.append(" ".join(variant))
    chain_words = random_words(rng, 300)
    shared_passage = prose(rng, 60)
    threshold_words = random_words(rng, 14)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [f"{shared_passage} {prose(rng, count)}" for count in range(0, 60, 2)]
    texts += [" ".join(threshold_words[:count]) for count in (14, 12, 10)]
    rng.shuffle(texts)
    return texts


def test_near_duplicate_groups_match_connected_components(spark):
    texts = varied_texts()
    shingle_sets = [shingle_set(text, 5) for text in texts]
    expected = list(range(len(texts)))
    for low, high, _ in links_between(shingle_sets, 80):
        min_label, max_label = sorted((expected[low], expected[high]))
        expected = [min_label if label == max_label else label for label in expected]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), tile_side=4
    )
    assert rows(groups_df) == [
        (n, len(shingle_sets[n]), expected[n]) for n in range(len(texts))
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = varied_texts()
    shingle_sets = [shingle_set(text, 2) for text in texts]
    representatives = [
        shingle_sets.index(doc_shingles) if doc_shingles else n
        for n, doc_shingles in enumerate(shingle_sets)
    ]
    links_df, members_df = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(2, 65), tile_side=5
    )
    assert rows(members_df) == list(enumerate(representatives))
    assert rows(links_df) == [
        link
        for link in links_between(shingle_sets, 65)
        if set(link[:2]) <= set(representatives)
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (2, "A B"),
        (3, "a b"),
        (3, long_text),
        (4, f"{long_text} more"),
    ]
    docs_df = with_columns(
        documents(spark, input_rows), "component_id", "set_key", "size"
    )
    assert rows(find_near_duplicate_groups(docs_df)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 99_996, 3),
        (4, 99_997, 3),
    ]
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_reduces_long_path_to_star_graph(spark):
    nodes = Random(3).sample(range(-20, 1000), 40)
    edges = [tuple(sorted(pair)) for pair in [*pairwise(nodes), (2000, 2001)]]
    with workspace(spark) as ws:
        star_edges = rows(
            connected_components(
                ws.store(table(spark, "low long, high long", edges)), ws
            )
        )
    assert star_edges == [
        *((min(nodes), node) for node in sorted(nodes)[1:]),
        (2000, 2001),
    ]


@given(*[st.sets(st.integers(-600, 600), min_size=1, max_size=200)] * 2)
def test_bitmap_bound_never_underestimates_overlap(left_set, right_set):
    left, right = (np.array(sorted(hashes)) for hashes in (left_set, right_set))
    bitmaps = shingles.stack_bitmaps(
        [shingles.build_bitmap(left), shingles.build_bitmap(right)]
    )
    assert shingles.count_overlap(left, right) == len(left_set & right_set)
    assert shingles.overlap_upper_bound(
        bitmaps[0], len(left), bitmaps[1], len(right)
    ) >= len(left_set & right_set)
