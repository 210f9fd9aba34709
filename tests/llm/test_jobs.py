"""Test the corpus jobs on the sample tables against reference SQL or direct tokenizer output."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from epitally.llm import jobs, jobs_sql
from epitally.llm.chunks import read_tokenizer
from epitally.llm.workspace import workspace
from epitally.sources import folders
from tests.support import assert_same_table, rows, run_sql


def encode_documents(
    data_dir: str, tokenizer_file: str
) -> dict[int, tuple[str, list[int]]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    docs = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir
    ).to_pylist()
    return {
        doc["doc_id"]: (
            doc["text"],
            tokenizer.encode(doc["text"], add_special_tokens=False).ids,
        )
        for doc in docs
    }


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "jaccard_join",
        "top_k_search",
        "line_dedup",
        "warc_round_trip",
    ],
)
def test_job_matches_reference_sql(spark, small_tables, name):
    assert_same_table(
        getattr(jobs, name)(spark, small_tables),
        run_sql(getattr(jobs_sql, name.upper()), small_tables),
    )


def test_token_counts_match_tokenizer(spark, small_tables):
    encoded_docs = encode_documents(small_tables, jobs.COUNTING_TOKENIZER).items()
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, (text, ids) in encoded_docs
    ]
    assert rows(jobs.token_counts(spark, small_tables)) == expected


def test_packed_segments_match_tokenizer_ids(spark, small_tables):
    ids_by_doc = {
        doc_id: [*ids, 0]
        for doc_id, (_, ids) in encode_documents(
            small_tables, jobs.PACKING_TOKENIZER
        ).items()
    }
    segments = jobs.sequence_packing(spark, small_tables).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert (
        len({segment.sequence_id for segment in segments}) <= total_tokens // 2048 + 2
    )


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark) as ws:
        intermediate_df = ws.store(spark.range(3))
        result_df = ws.keep(intermediate_df)
        files = intermediate_df.inputFiles()
        assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)
    assert not any(folders.exists(spark, path) for path in files)
    assert result_df.count() == 3
