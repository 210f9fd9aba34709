"""Test benchmark leak detection against a brute-force comparison of every passage with every item."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from epitally.llm import simhash
from epitally.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    mark_contamination,
)
from tests.llm.corpus import documents, prose, random_words, with_columns
from tests.support import rows, table

BENCHMARK_SCHEMA = "item_id long, text string"


def leaks_by_brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    def get_shingles(words: list[str]) -> set:
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    item_words = [re.findall(r"\w+", item.lower()) for item in items]
    item_counts = Counter(
        shingle for words in item_words for shingle in get_shingles(words)
    )

    def sum_weights(shingles: set) -> float:
        return sum(
            1 / (1 + math.log(max(1, item_counts[shingle]))) for shingle in shingles
        )

    leaks = []
    for doc_id, words in enumerate(re.findall(r"\w+", text.lower()) for text in texts):
        for item_id, item in enumerate(item_words):
            item_shingles = get_shingles(item)
            if item_shingles & get_shingles(words):
                passages = (
                    get_shingles(words[max(i, 0) : i + len(item)])
                    for i in range(-len(item), len(words))
                )
                if (
                    similarity := max(
                        sum_weights(item_shingles & passage)
                        / sum_weights(item_shingles | passage)
                        for passage in passages
                    )
                ) >= 0.8:
                    leaks.append((doc_id, item_id, pytest.approx(similarity)))
    return leaks


def test_leaks_match_brute_force(spark, written_plans):
    rng = Random(7)
    boilerplate = prose(rng, 40)
    items = [
        prose(rng, length) for length in (5, 7, 11, 12, 15, 23, 31, 44, 60, 92, 200)
    ]
    items += [f"{boilerplate} {prose(rng, 4)}" for _ in range(6)]
    texts = [
        f"{prose(rng, rng.randint(0, 70))} {item} {prose(rng, n)}"
        for item in items
        for n in range(4)
    ]
    texts += [item.replace(" ", "!\n").replace("k", "K") for item in items]
    texts += [
        f"{prose(rng, 30)} {boilerplate} {prose(rng, 30)}",
        f"{items[8][:150]} {prose(rng, 50)}",
    ]
    texts += [prose(rng, 300) for _ in range(10)]
    for pos in (0, 50, 120):
        edited_words = items[10].split()
        edited_words[pos] = edited_words[pos + 60] = "changed"
        texts.append(" ".join(random_words(rng, pos) + edited_words))

    benchmark_df = table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark_df,
        LeakSearchConfig(keys_per_pass=20_000),
    )
    assert rows(leaks_df, "doc_id", "item_id", "similarity") == leaks_by_brute_force(
        texts, items
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_high_recall_for_single_word_substitutions(spark):
    rng = Random(14)
    items = [random_words(rng, length) for length in range(13, 73)]
    texts = []
    for words in items * 5:
        pos = (
            rng.randrange(len(words))
            if len(words) >= 49
            else rng.choice([0, len(words) - 1])
        )
        edited_words = [*words[:pos], "changed", *words[pos + 1 :]]
        texts.append(
            " ".join(
                [
                    *random_words(rng, rng.randrange(40)),
                    *edited_words,
                    *random_words(rng, 20),
                ]
            )
        )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks = rows(
        find_leaks(documents(spark, enumerate(texts)), benchmark_df),
        "doc_id",
        "item_id",
    )
    assert all(doc_id % len(items) == item_id for doc_id, item_id in leaks)
    assert len(leaks) >= 0.9 * len(texts)


def test_detects_all_edit_types_at_or_above_similarity_threshold(spark):
    rng = Random(15)
    items = [random_words(rng, length) for length in (30, 49, 55, 60, 70, 100, 150)]

    def apply_edit(words: list[str], edit_type: str, size: int) -> list[str]:
        pos = len(words) // 2 + rng.randint(-6, 6)
        return {
            "changed": [*words[:pos], *["x"] * size, *words[pos + size :]],
            "inserted": [*words[:pos], *["x"] * size, *words[pos:]],
            "deleted": [*words[:pos], *words[pos + size :]],
            "scattered": [
                word if n % (len(words) // (size + 1) + 1) or not n else "x"
                for n, word in enumerate(words)
            ],
            "cut short": words[size:],
        }[edit_type]

    edit_types = ["changed", "inserted", "deleted", "scattered", "cut short"]
    variants = [
        (edit, apply_edit(words, edit, size))
        for edit in edit_types
        for words in items * 2
        for size in (1, 2, 3, 5)
    ]
    texts = [
        " ".join(
            [*random_words(rng, rng.randrange(40)), *variant, *random_words(rng, 9)]
        )
        for _, variant in variants
    ]
    item_texts = list(map(" ".join, items))
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        table(spark, BENCHMARK_SCHEMA, list(enumerate(item_texts))),
    )
    expected = [leak[:2] for leak in leaks_by_brute_force(texts, item_texts)]
    assert (
        min(
            Counter(variants[doc_id][0] for doc_id, _ in expected)[edit]
            for edit in edit_types
        )
        > 15
    )
    assert rows(leaks_df, "doc_id", "item_id") == expected


def test_detects_short_items_and_items_without_spaces(spark):
    items = [
        "Who wrote Hamlet?",
        "Photosynthesis",
        "请问，中国的首都是哪个城市？",
        "เมืองหลวงของไทยคืออะไร",
    ]
    texts = [
        "Asked: who WROTE hamlet",
        "on photosynthesis.",
        f"他说{items[2]}答案",
        f"ถามว่า{items[3]}ครับ",
    ]
    texts.append("who wrote it 中国")
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        table(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    assert rows(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(4)]


def test_fingerprint_from_votes_is_bitwise_majority_for_any_width(spark):
    rng = Random(16)
    hashes = [-1] * 140 + [rng.getrandbits(64) - 2**63 for _ in range(33_000)]
    windows = [(0, 126), (0, 133), (20, 42), (23, 126), (21, 133), (20, 32_774)]
    votes_df = table(spark, "hashes array<long>", [hashes]).selectExpr(
        f"{simhash.chunk_votes_sql('hashes')} AS votes"
    )
    result_df = votes_df.selectExpr(
        *(
            simhash.fingerprint_from_votes_sql("votes", str(start_chunk), width)
            for start_chunk, width in windows
        )
    )
    for (start_chunk, width), fingerprint in zip(
        windows, result_df.first(), strict=True
    ):
        counts = [
            sum(value >> bit & 1 for value in hashes[7 * start_chunk :][:width])
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * count > width for count in counts
        ]


def test_fingerprint_is_bitwise_majority(spark):
    rng = Random(8)
    windows = [
        [rng.getrandbits(64) - 2**63 for _ in range(length)]
        for length in (1, 2, 3, 8, 21, 30, 31)
    ]
    result_df = simhash.with_fingerprint(
        table(spark, "hashes array<long>", windows), F.col("hashes"), widest=31
    )
    for hashes, fingerprint in result_df.collect():
        votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * count > len(hashes) for count in votes
        ]


@pytest.mark.parametrize("radius", [3, 7, 8])
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, radius):
    rng = Random(radius)
    fingerprints = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) - 2**63
        for _ in range(500)
    ]
    probes_df = table(
        spark,
        "fingerprint long, width int",
        [(fingerprint, 9) for fingerprint in fingerprints],
    )
    index_df = table(spark, "fingerprint long, width int", [(-(2**63), 9)])
    matched_df = simhash.with_block_keys(probes_df).join(
        simhash.with_nearby_block_keys(index_df, radius), "block_key", "left_semi"
    )
    assert {row.fingerprint for row in matched_df.collect()} == set(fingerprints)


def test_handles_edge_case_rows(spark):
    item = prose(Random(9), 20)
    long_text = prose(Random(10), 300_000)
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(4, item), (3, f"{item}?"), (5, None), (6, ""), (7, "?!")],
    )
    input_rows = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, f"{long_text} {item}"),
        (5, item),
        (5, item),
    ]
    docs_df = with_columns(
        documents(spark, [*input_rows, (5, "clean")]), "item_id", "words", "start"
    )
    marked_df = mark_contamination(
        docs_df, with_columns(benchmark_df, "doc_id", "words")
    )
    assert rows(marked_df, "doc_id", "contaminated", "n_items", "item_id", "words") == [
        (None, True, 1, 3, "words"),
        *((doc_id, False, 0, None, "words") for doc_id in (1, 2, 3)),
        (4, True, 1, 3, "words"),
        (5, False, 0, None, "words"),
        *[(5, True, 1, 3, "words")] * 2,
    ]
    assert (
        mark_contamination(docs_df.where("doc_id = 5"), benchmark_df.limit(0))
        .where("NOT contaminated")
        .count()
        == 3
    )
    assert find_leaks(documents(spark, []), benchmark_df).collect() == []
