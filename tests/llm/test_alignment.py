"""Test token alignment against a reference that tokenizes full texts and finds overlaps byte by byte."""

import os
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from epitally import joins
from epitally.llm import jobs
from epitally.llm.alignment import (
    align_tokens,
    project_labels,
    sum_by_group,
    count_token_pairs,
    with_link_support,
)
from tests.llm.corpus import documents, prose, with_columns
from tests.support import rows, run_sql, table

# Synthetic fragments that trigger special handling in tokenizers.
FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x00",
        "'s",
        "'",
        "the",
        "Étude",
        "é",
        "12345",
        "...",
    ),
    *(
        "東京",
        "\U0001f600",
        "ภาษาไทย",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "ﬁ",
        ");",
        "İ",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a ",
    "a  ",
    " a",
    "\n",
    "a▁b",
    "▁ a",
    "ab" * 5_000,
    "=" * 3_001,
    " " * 999,
)


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    a_path, b_path = (
        str(Path(os.environ["TOKENIZER_DIR"], name)) for name in jobs.ALIGNED_TOKENIZERS
    )
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    return a_tokenizer, SentencePieceProcessor(model_file=b_path), char_to_byte


def reference_alignment(text: str | None) -> dict:
    a_tokenizer, b_tokenizer, char_to_byte = tokenizers()
    ids = {
        "a": a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
        "b": b_tokenizer.encode(text or ""),
    }
    token_bytes = {
        "a": [
            bytes(map(char_to_byte.get, a_tokenizer.id_to_token(token_id)))
            for token_id in ids["a"]
        ],
        "b": [
            (
                bytes([int(piece[3:5], 16)])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(b_tokenizer.id_to_piece, ids["b"])
        ],
    }
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes.values()
    ):
        ids = token_bytes = {"a": [], "b": []}
    ends = {side: list(accumulate(map(len, token_bytes[side]))) for side in "ab"}
    shared_ends = set(ends["a"]) & set(ends["b"])
    byte_to_token = (
        [n for n, token in enumerate(token_bytes[side]) for _ in token] for side in "ab"
    )
    links = sorted(set(zip(*byte_to_token, strict=True)))
    alignment = {"n_groups": len(shared_ends), "n_links": len(links)}
    serialized_groups = []
    for n, side in enumerate("ab"):
        group_ends = [
            index + 1 for index, end in enumerate(ends[side]) if end in shared_ends
        ]
        serialized_groups.append(
            [
                ",".join(map(str, ids[side][start:stop]))
                for start, stop in pairwise([0, *group_ends])
            ]
        )
        alignment |= {
            f"n_{side}": len(ids[side]),
            f"{side}_ids": ids[side],
            f"{side}_ends": ends[side],
        }
        alignment |= {
            f"{side}_group_ends": group_ends,
            f"{side}_links": [link[n] for link in links],
        }
    return alignment | {
        "groups": ";".join(map("|".join, zip(*serialized_groups, strict=True)))
    }


def reference_support(alignments: list[dict]) -> tuple[Counter, list[tuple[int, int]]]:
    """Return the document frequency of each token ID pair, and (best link count, frequency sum) per document."""
    pairs_by_doc = [
        [
            (doc["a_ids"][a], doc["b_ids"][b])
            for a, b in zip(doc["a_links"], doc["b_links"], strict=True)
        ]
        for doc in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    is_best = {pair: n == max_counts[pair[0]] for pair, n in counts.items()}
    return counts, [
        (sum(map(is_best.get, pairs)), sum(map(counts.get, pairs)))
        for pairs in pairs_by_doc
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(12)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, prose(rng, 40_000)]


def test_ids_groups_and_links_match_full_text_reference(spark, texts):
    aligned_rows = (
        align_tokens(documents(spark, enumerate(texts)), *jobs.ALIGNED_TOKENIZERS)
        .toArrow()
        .to_pylist()
    )
    assert len(aligned_rows) == len(texts)
    for row in aligned_rows:
        expected = reference_alignment(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected, texts[row["doc_id"]]
    assert sorted(row["doc_id"] for row in aligned_rows if row["n_a"] == 0) == [
        0,
        1,
        7,
        8,
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_support_counts_duplicate_rows_and_tied_pairs(
    spark, texts, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    docs = [*enumerate(texts[:200]), *[(None, "the same row again")] * 300]
    aligned_df = align_tokens(
        with_columns(documents(spark, docs), "groups"),
        *jobs.ALIGNED_TOKENIZERS,
        with_tokens=False,
    )
    counts, support = reference_support([reference_alignment(text) for _, text in docs])
    assert {
        (a, b): n
        for a, b, n in rows(
            count_token_pairs(aligned_df), "a_id", "b_id", "n_documents"
        )
    } == counts
    support_df = with_link_support(with_columns(aligned_df, "row", "carried", "n_best"))
    expected = [
        (doc_id, *metrics, "row")
        for (doc_id, _), metrics in zip(docs, support, strict=True)
    ]
    assert Counter(rows(support_df, "doc_id", "n_best", "count_sum", "row")) == Counter(
        expected
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = documents(spark, [(1, None)]).withColumn(
        "text", F.expr("string(X'61FF')")
    )
    aligned_df = align_tokens(invalid_df, *jobs.ALIGNED_TOKENIZERS)
    assert rows(
        with_link_support(aligned_df), "n_a", "groups", "a_ids", "count_sum"
    ) == [(0, "", [], 0)]
    assert (
        with_link_support(
            align_tokens(invalid_df.limit(0), *jobs.ALIGNED_TOKENIZERS)
        ).count()
        == 0
    )


def test_alignment_job_matches_reference_on_sample_documents(spark, small_tables):
    docs = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", small_tables
    ).to_pylist()
    alignments = [reference_alignment(doc["text"]) for doc in docs]
    expected = [
        (
            doc["doc_id"],
            *map(alignment.get, ["n_a", "n_b", "n_groups", "n_links"]),
            *support,
        )
        + (alignment["groups"] and sha256(alignment["groups"].encode()).hexdigest(),)
        for doc, alignment, support in zip(
            docs, alignments, reference_support(alignments)[1], strict=True
        )
    ]
    assert rows(jobs.token_alignment(spark, small_tables)) == expected


def test_projects_labels_and_group_sums_by_byte_offset(spark, out):
    texts = ["Internationalisation of 12345 naïve readers, 東京 😀", "a", "", None]
    docs_df = table(spark, "doc_id long, text string", list(enumerate(texts)))
    aligned_df = out.write_parquet(
        "aligned", align_tokens(docs_df, "byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    for source, target in ("ab", "ba"):
        ends_col = f"{source}_ends"
        sizes_expr = f"transform({ends_col}, (stop, n) -> stop - coalesce(get({ends_col}, n - 1), 0)) AS sizes"
        result_cols = (
            project_labels(ends_col, source),
            sum_by_group("sizes", source),
            sum_by_group("unfit", source),
        )
        result_df = aligned_df.selectExpr(
            "*", sizes_expr, "array(1, 2) AS unfit"
        ).select(ends_col, f"{target}_ends", *result_cols)
        for (
            source_ends,
            target_ends,
            labels,
            sums,
            wrong_length_sums,
        ) in result_df.collect():
            starts, boundaries = [0, *target_ends][:-1], [
                0,
                *sorted({*source_ends} & {*target_ends}),
            ]
            assert labels == [
                min(end for end in source_ends if end > start) for start in starts
            ]
            assert (
                sums
                == [
                    boundaries[n] - boundaries[n - 1] for n in range(1, len(boundaries))
                ]
                and wrong_length_sums is None
            )
