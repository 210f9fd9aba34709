"""Test the pipeline on a corpus with a test case for each stage. The texts and offensive word are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from epitally.sources.tables import read_table
from tests.llm.corpus import documents, prose, with_columns
from tests.support import rows, table

NOTICE = "All rights reserved"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = Random(13)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = prose(rng, 25)
    original_text = prose(rng, 200)
    input_rows = [(n, f"{prose(rng, 30)} {'grolph' * (n < 20)}") for n in range(100)]
    input_rows += [
        (100, f"{NOTICE}\ngrolph"),
        (101, f"{NOTICE}\n{original_text}"),
        (102, f"{NOTICE}\n{original_text} and more"),
    ]
    input_rows += [
        (103, f"{prose(rng, 40)} {benchmark_text}"),
        (104, f"{NOTICE}\nshort"),
        (105, None),
        (106, ""),
        (106, ""),
    ]
    input_rows += [(None, "no id"), (107, prose(rng, 100_000))]
    lines = [prose(rng, 30) for _ in range(4)]
    input_rows += [
        (108, "\n".join(lines)),
        (109, "\n\n".join(lines)),
        (110, "\n".join([*lines, "a line of its own"])),
    ]
    docs = documents(spark, input_rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    conflicting_columns = [
        "toxicity",
        "n_lines",
        "others",
        "component_id",
        "carried",
        "item_id",
        "length",
    ]
    with_columns(docs, *conflicting_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, 1, int(n < 20)) for n in range(100)]
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(0, benchmark_text)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_receives_previous_stage_output(spark, data_dir, monkeypatch):
    stage_inputs = []

    def record_input(stage):
        return lambda session, docs, input_dir: stage_inputs.append(
            docs.toArrow()
        ) or stage(session, docs, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, data_dir)

    ids = [set(docs["doc_id"].to_pylist()) for docs in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {*range(20), 100},
        {109},
        {102},
        {103},
    ]
    assert all(docs.schema.equals(stage_inputs[0].schema) for docs in stage_inputs)
    cleaned = {doc["doc_id"]: doc for doc in stage_inputs[-1].to_pylist()}
    assert (cleaned[105]["text"], cleaned[110]["text"]) == ("", "a line of its own")
    assert cleaned[101]["text"].startswith(NOTICE)
    assert (cleaned[104]["text"], cleaned[104]["n_chars"], cleaned[104]["n_lines"]) == (
        "short",
        5,
        "n_lines",
    )
    assert len(rows(packed.filter("piece = 0"))) == len(stage_inputs[-1])


def test_every_stage_handles_empty_input(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).collect() == []
