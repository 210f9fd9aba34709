"""Test sequence packing with an exact round trip and against a brute-force search over bins."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epitally.llm.chunks import read_tokenizer
from epitally.llm.packing import (
    assemble_sequences,
    tokenise_and_split,
    pack_pieces,
    pack_sum_of_squares,
)
from tests.llm.corpus import documents, prose, with_columns
from tests.support import rows, table

TOKENIZER = "byte_bpe_50k.json"


@given(st.lists(st.integers(1, 12), max_size=60))
def test_bin_choice_minimises_sum_of_squares(sizes):
    def sum_squared_counts(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    gaps: list[int] = []
    for size, chosen_bin, offset in zip(
        sizes, *pack_sum_of_squares(sizes, 12), strict=True
    ):
        candidate_bins = [n for n, gap in enumerate(gaps) if gap >= size]
        costs = {
            n: (
                sum_squared_counts([*gaps[:n], gaps[n] - size, *gaps[n + 1 :]]),
                gaps[n],
            )
            for n in candidate_bins
        }
        if costs:
            assert costs[chosen_bin] == min(costs.values())
        else:
            gaps.append(12)
        assert offset == 12 - gaps[chosen_bin] <= 12 - size
        gaps[chosen_bin] -= size


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(12)
    texts = [prose(rng, rng.randint(1, 50)) for _ in range(300)]
    texts += ["a" + " a" * (count - 2) for count in (63, 64, 65, 128)]
    texts += ["It's  <|endoftext|>\n\n 12,5 é 東京  😀 \n", "ab" * 100_000]
    packed = pack_pieces(
        tokenise_and_split(documents(spark, enumerate(texts)), TOKENIZER, 64),
        64,
        pieces_per_shard=800,
    )
    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    reconstructed: list[list[int]] = [[] for _ in texts]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    assert reconstructed == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    total_tokens = sum(map(len, reconstructed))
    assert (
        max(map(len, sequences.values())) == 64
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= 1.01 * total_tokens / 64


def test_handles_edge_case_rows(spark):
    docs = with_columns(
        documents(spark, [(None, "a"), (1, None), (2, ""), (3, "a b"), (3, "a b")]),
        "length",
        "piece",
    )
    packed = pack_pieces(
        with_columns(tokenise_and_split(docs, TOKENIZER), "offset", "number", "carried")
    )
    actual = rows(packed, "doc_id", "length", "number", "sequence_id")
    assert actual == [
        (doc_id, n, "number", 0)
        for doc_id, n in [(None, 2), (1, 1), (2, 1), (3, 3), (3, 3)]
    ]
    assert rows(packed, "offset") == [(0,), (3,), (6,), (8,), (9,)]
    assert (
        pack_pieces(tokenise_and_split(documents(spark, []), TOKENIZER)).collect() == []
    )
    with pytest.raises(ValueError, match="3 piece"):
        pack_pieces(table(spark, "length long", [0, None, 9, 8]), capacity=8)
