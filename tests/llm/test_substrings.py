"""Test substring deduplication against a brute-force count of word n-grams."""

from collections import Counter
from random import Random

import pytest

from epitally.llm import suffix_tree
from epitally.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import documents, prose, with_columns, split_words
from tests.support import rows


def reference_deduplicate_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


@pytest.mark.parametrize(("window", "suffixes_per_group"), [(7, 150), (35, 500_000)])
def test_removes_exactly_the_words_in_repeated_ngrams(
    spark, monkeypatch, window, suffixes_per_group
):
    rng = Random(window)
    common_span = prose(rng, window + 9)
    exact_span = prose(rng, window)
    short_span = prose(rng, window - 1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(40)]
    texts += [f"{prose(rng, n)} {common_span} {prose(rng, 80 - n)}" for n in range(80)]
    texts += [
        f"{prose(rng, 9)} {span} {prose(rng, 9)}"
        for span in (exact_span, exact_span, short_span, short_span)
    ]
    texts += [
        "x " * window,
        "y " * (window + 1),
        "p q " * 3 * window,
        *[prose(rng, 60)] * 3,
        exact_span.upper(),
    ]
    partitionings = []
    partition = suffix_tree._partition
    monkeypatch.setattr(
        suffix_tree,
        "_partition",
        lambda *args: partitionings.append(partition(*args)) or partitionings[0],
    )

    result = remove_repeated_substrings(
        documents(spark, enumerate(texts)), window, suffixes_per_group
    )
    actual = rows(result, "doc_id", "text", "n_words", "n_removed")
    assert [
        split_words(text) for _, text, _, _ in actual
    ] == reference_deduplicate_words(texts, window)
    assert all(
        n_words == len(split_words(texts[n])) == n_removed + len(split_words(text))
        for n, text, n_words, n_removed in actual
    )
    if suffixes_per_group == 150:
        assert len(partitionings[0].extended) == len(partitionings[0].depths)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(400_000))
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "keep\t me\n\na b c\nand  me"),
        (None, "a b c"),
    ]
    input_rows += [
        (4, "other text here"),
        (5, "twice the same"),
        (5, "twice the same"),
        (6, f"{long_text} w7 w8 w9"),
    ]
    docs = with_columns(
        documents(spark, input_rows), "carried", "n_removed", "a.b", "cut"
    )
    result = remove_repeated_substrings(docs, window=3)
    assert result.columns == [*docs.columns, "n_words", "repeats"]
    actual = result.collect()
    assert {(row["carried"], row["a.b"], row["cut"]) for row in actual} == {
        ("carried", "a.b", "cut")
    }
    assert Counter(
        (row.doc_id, row.text, row.n_removed, *map(tuple, row.repeats))
        for row in actual
    ) == {
        (1, None, 0): 1,
        (2, "", 0): 1,
        (3, " \n", 0): 1,
        (4, "keep\t me\n\nand  me", 3, (2, 5)): 1,
        (None, "", 3, (0, 3)): 1,
        (4, "other text here", 0): 1,
        (5, "", 3, (0, 3)): 2,
        (
            6,
            long_text.replace(" w7 w8 w9 ", " ") + " ",
            6,
            (7, 10),
            (400_000, 400_003),
        ): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
