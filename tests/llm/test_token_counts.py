"""Test prefix token counts against encoding each prefix separately."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epitally.llm import token_counts
from epitally.llm.bpe_prefixes import PrefixCounter, PrefixTable
from epitally.llm.chunks import read_tokenizer
from epitally.llm.token_counts import (
    max_prefix_length,
    token_count,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.corpus import documents, with_columns
from tests.support import rows

FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "A",
        "s",
        "re",
        "ll",
        "'",
        "1",
        "23",
        ".",
        ",",
        "=",
        "</w>",
        "<|endoftext|>",
        "<|",
        "|>",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\x1c",
        " ",
        "é",
        "é",
        "́",
        "̣",
        "̸",
        "İ",
        "ß",
        "Σ",
    ),
    *("東", "😀", "ᄒ", "ᅡ", "ᆫ", "x" * 60, " " * 60, "'" * 60, "é" * 30),
    *(
        "ก",
        "\u0e34",
        "\u0e48",
        "\u0e38",
        "न",
        "\u093c",
        "\u09c7",
        "\u09be",
        "\u0340",
        "\ufe0f",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counter(request) -> PrefixCounter:
    return PrefixCounter(read_tokenizer(request.param))


def encoded_length(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=10).map(
            "".join
        ),
        min_size=1,
    )
)
def test_prefix_counts_match_direct_encoding(counter, texts):
    batches = [
        pa.array(batch, pa.string()) for batch in (texts[:1], texts[1:3], texts[3:])
    ]
    actual = pa.concat_arrays(list(token_counts._counts_by_slice(counter, batches)))
    tokenizer = counter.chunker.tokenizer
    assert actual.to_pylist() == [
        [encoded_length(tokenizer, text[:n]) for n in range(len(text) + 1)]
        for text in texts
    ]


def test_long_symbol_run_is_processed_in_bounded_chunks(counter, monkeypatch):
    lengths = set()
    original_counts = PrefixTable.counts
    monkeypatch.setattr(
        PrefixTable,
        "counts",
        lambda *args: lengths.add(len(args[1])) or original_counts(*args),
    )
    text = ">" * 20_000 + "a" + "<>" * 50
    actual = counter.counts([text])
    assert max(lengths) < 200
    for stop in (19_999, 20_000, 20_001, len(text)):
        assert actual[stop - 1] == encoded_length(
            counter.chunker.tokenizer, text[:stop]
        )


@pytest.mark.parametrize(
    "text",
    [
        "วันนี้อากาศดีที่สุดเราจึงไปเที่ยวกัน๑๒ครั้ง",
        "हिन्दी में लिखा हुआ छोटा वाक्य\nहै",
    ],
)
def test_splits_scripts_with_vowel_marks_into_syllables(counter, text):
    text, tokenizer = 3 * text, counter.chunker.tokenizer
    assert max(map(len, counter.chunker.cut(pa.array([text]))[0].to_pylist())) <= 8
    (actual,) = token_counts._counts_by_slice(counter, [pa.array([text])])
    assert actual.to_pylist() == [
        [encoded_length(tokenizer, text[:n]) for n in range(len(text) + 1)]
    ]


def test_truncates_to_token_budget_using_stored_counts(spark, out):
    text = "Misunderstandings aren't    internationalisation's fault, 1234 naïve readers say. "
    tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    counts = [encoded_length(tokenizer, text[:n]) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    stored = out.write_parquet(
        "counts", with_prefix_counts(documents(spark, [(1, text)]), "word_bpe_49k.json")
    )
    budgets = stored.selectExpr("*", "explode(sequence(0, 30)) AS budget")
    max_lengths = [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in range(31)
    ]
    actual = budgets.select(
        "budget", max_prefix_length(budgets.budget), truncate_to_budget(budgets.budget)
    )
    assert rows(actual) == [
        (budget, n, text[:n]) for budget, n in enumerate(max_lengths)
    ]
    assert rows(stored.select(token_count(), token_count(9), token_count(999))) == [
        (counts[-1], counts[9], counts[-1])
    ]


def test_handles_edge_case_rows(spark):
    input_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a cat, " * 400_000),
    ]
    input_rows += [(5, "ab" * 50_000), (6, " " * 100_000)]
    docs = with_columns(documents(spark, input_rows), "prefix_counts", "other")
    result = with_prefix_counts(docs, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    expected = [2, 0, 0, 1, 1, 1_200_000, encoded_length(tokenizer, "ab" * 50_000), 0]
    actual = rows(result.select("doc_id", token_count(), "other"))
    assert actual == [
        (doc_id, count, "other")
        for (doc_id, _), count in zip(input_rows, expected, strict=True)
    ]
    assert with_prefix_counts(documents(spark, []), "word_bpe_49k.json").collect() == []


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    tokenizer_config = json.loads(read_tokenizer("byte_bpe_50k.json"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="splits texts into words"):
        read_tokenizer(str(tmp_path / "other.json"))
