"""Test cross-document line deduplication against hand-computed results and a brute-force reference."""

from random import Random

from epitally.llm.lines import drop_shared_lines
from tests.llm.corpus import ASCII_LOWER, documents, prose, with_columns
from tests.support import rows

NOTICE = "All rights reserved"


def test_keeps_shared_line_only_in_first_document(spark):
    input_rows = [
        (5, f"{NOTICE}\nown line of five\n{NOTICE}\nnine long\nÉtude no 10"),
        (
            7,
            f"\t ALL RIGHTS reserved\r\n\nnine long\nétude no 10\n{NOTICE} \nÉTUDE NO 10\n",
        ),
        (9, f"only in nine\nonly in nine\n{NOTICE}"),
    ]
    assert rows(drop_shared_lines(documents(spark, input_rows))) == [
        (5, input_rows[0][1], 5, 0),
        (7, f"\nnine long\nétude no 10\n{NOTICE} \n", 7, 2),
        (9, "only in nine\nonly in nine", 3, 1),
    ]


def test_drops_frequent_line_from_all_documents_without_keep_first(spark):
    input_rows = [(n, f"{NOTICE}\nshared by two: {n // 2}") for n in range(1000)]
    actual = rows(
        drop_shared_lines(
            documents(spark, input_rows), min_documents=3, keep_first=False
        )
    )
    assert actual == [(n, f"shared by two: {n // 2}", 2, 1) for n in range(1000)]


def test_handles_edge_case_rows(spark):
    input_rows = [
        (None, NOTICE),
        (1, None),
        (2, ""),
        (3, NOTICE),
        (3, NOTICE),
        (4, f"{NOTICE}\nx"),
        (4, f"y\n{NOTICE}"),
    ]
    docs_df = with_columns(
        documents(spark, [*input_rows, (5, f"{NOTICE}\nz\n" * 100_000)]),
        "n_lines",
        "lines",
        "dropped",
    )
    result_df = drop_shared_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    assert rows(result_df, "doc_id", "text", "n_lines", "n_dropped", "lines") == [
        (None, NOTICE, 1, 0, "lines"),
        (1, "", 1, 0, "lines"),
        (2, "", 1, 0, "lines"),
        *[(3, NOTICE, 1, 0, "lines")] * 2,
        (4, "x", 2, 1, "lines"),
        (4, "y", 2, 1, "lines"),
        (5, "z\n" * 100_000, 200_001, 100_000, "lines"),
    ]
    assert drop_shared_lines(documents(spark, [])).collect() == []


def test_line_dedup_matches_brute_force_on_random_documents(spark):
    rng = Random(9)
    line_pool = [prose(rng, rng.randint(0, 3)) for _ in range(150)]
    formatters = [str, str.upper, "  {}\r".format]
    docs = [
        [rng.choice(formatters)(line) for line in rng.choices(line_pool, k=1 + n % 6)]
        for n in range(80)
    ]

    def normalize(line: str) -> str:
        return line.strip(" \t\r").translate(ASCII_LOWER)

    def should_keep(line: str, doc_id: int) -> bool:
        return len(normalize(line)) < 10 or all(
            normalize(line) != normalize(other)
            for doc in docs[:doc_id]
            for other in doc
        )

    expected = [
        (n, "\n".join(line for line in lines if should_keep(line, n)))
        for n, lines in enumerate(docs)
    ]
    assert (
        rows(
            drop_shared_lines(documents(spark, enumerate(map("\n".join, docs)))),
            "doc_id",
            "text",
        )
        == expected
    )
