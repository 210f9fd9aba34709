"""Test top-k vector search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally.llm import vector_pages, vector_search
from epitally.llm.vector_search import build_index, search_index
from tests.support import rows, table


def as_queries(vectors):
    return vectors.withColumnRenamed("vec_id", "query_id")


@pytest.mark.parametrize(("kind", "bits"), [("long", 2), ("double", 6)])
def test_search_matches_brute_force(spark, kind, bits):
    rng = np.random.default_rng(1)
    matrix = (
        rng.integers(-3, 4, (400, 6)) if kind == "long" else rng.normal(size=(400, 24))
    )
    matrix[::3] = matrix[0]
    vectors = table(
        spark, f"vec_id long, vector array<{kind}>", list(enumerate(matrix.tolist()))
    ).repartition(3)
    index = build_index(vectors, bits, vectors_per_page=50)
    queries = as_queries(vectors.filter("vec_id % 10 = 0"))
    actual = rows(
        search_index(index, queries, k=4, skip_own=True, components_per_block=700)
    )

    expected = []
    for query_id in range(0, 400, 10):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = sorted(
            set(range(400)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:4]
        expected += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert actual == expected


def make_vector_page(matrix, output_dir):
    batch = pa.record_batch({"vec_id": range(len(matrix)), "vector": list(matrix)})
    (page,) = vector_pages.write_pages(
        [batch], output_dir.as_uri(), bits=6, size=len(matrix)
    )
    return vector_pages.Page(page, 0)


def test_search_reads_few_exact_vectors(monkeypatch, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(2000, 32))
    reads, keep_best = [], vector_search._keep_best
    monkeypatch.setattr(
        vector_search,
        "_keep_best",
        lambda *args: reads.extend(args[2]) or keep_best(*args),
    )
    scores = np.full((20, 5), -np.inf)
    ids = np.zeros((20, 5), np.int64)
    vector_search._search_page(
        make_vector_page(matrix, tmp_path),
        matrix[:20],
        np.zeros((20, 2000), bool),
        scores,
        ids,
    )
    assert (ids == np.argsort(-matrix[:20] @ matrix.T)[:, :5]).all()
    assert len(reads) < 0.02 * 20 * 2000


def test_single_query_reads_small_fraction_of_exact_vector_file(monkeypatch, tmp_path):
    matrix = np.random.default_rng(3).normal(size=(4000, 32))
    fetched_ranges = []
    read_members = vector_pages.read_members

    def record_reads(folder_uri, byte_ranges):
        fetched_ranges.extend(byte_ranges := list(byte_ranges))
        return read_members(folder_uri, byte_ranges)

    monkeypatch.setattr(vector_pages, "read_members", record_reads)
    scores = np.full((1, 5), -np.inf)
    ids = np.zeros((1, 5), np.int64)
    vector_search._search_page(
        make_vector_page(matrix, tmp_path),
        matrix[:1],
        np.zeros((1, 4000), bool),
        scores,
        ids,
    )
    (file,) = tmp_path.iterdir()
    assert (ids[0] == np.argsort(-matrix @ matrix[0])[:5]).all()
    assert len(set(fetched_ranges)) == len(fetched_ranges)
    assert 0 < sum(length for *_, length in fetched_ranges) < 0.1 * file.stat().st_size


def test_global_score_threshold_prunes_most_pages(monkeypatch, tmp_path):
    matrix = np.random.default_rng(5).normal(size=(8000, 32))
    batch = pa.record_batch({"vec_id": range(8000), "vector": list(matrix)})
    pages = list(vector_pages.write_pages([batch], tmp_path.as_uri(), bits=6, size=80))
    scanner = vector_search._PageScanner(tmp_path.as_uri(), 5, False, 100)
    query = {"query_id": [0], "vector": [matrix[0]]}
    pq.write_table(pa.table(query), tmp_path / "queries")
    threshold = np.sort(pa.Table.from_batches(scanner.lower_bounds(pages))["score"])[-5]
    pq.write_table(pa.table(query | {"floor": [threshold]}), tmp_path / "floored")

    read_calls = []
    read_members = vector_pages.read_members
    monkeypatch.setattr(
        vector_pages,
        "read_members",
        lambda *args: read_calls.append(args) or read_members(*args),
    )
    actual = pa.Table.from_batches(scanner.best_scores(pages)).sort_by(
        [("score", "descending")]
    )
    assert (
        actual["vec_id"][:5].to_pylist() == np.argsort(-matrix @ matrix[0])[:5].tolist()
    )
    assert len(read_calls) < len(pages) / 4


def test_write_pages_is_idempotent_on_task_retry(monkeypatch, tmp_path):
    monkeypatch.setattr(vector_pages, "_PAGE_BYTES_PER_FILE", 1000)
    matrix = np.random.default_rng(4).integers(-99, 99, (205, 5))
    batch = pa.record_batch({"vec_id": range(205), "vector": list(matrix)})
    first_attempt, retry = (
        list(vector_pages.write_pages([batch], tmp_path.as_uri(), bits=4, size=40))
        for _ in range(2)
    )
    assert first_attempt == retry
    assert (
        len(list(tmp_path.iterdir()))
        == len({page["file"][0] for page in first_attempt})
        > 1
    )
    pages = [vector_pages.Page(page, 0) for page in first_attempt]
    assert (
        np.vstack([page.exact(np.arange(len(page.ids))) for page in pages]) == matrix
    ).all()


def test_searches_index_loaded_from_disk(spark, tmp_path):
    vectors = table(
        spark, "vec_id long, vector array<int>", [(1, [1, 0]), (2, [0, 2]), (3, [3, 3])]
    )
    build_index(vectors, folder=str(tmp_path / "an index"))
    index = spark.read.parquet(str(tmp_path / "an index" / "pages"))
    actual = search_index(index, as_queries(vectors), k=1, skip_own=True)
    assert rows(actual) == [(1, 1, 3, 3), (2, 1, 3, 6), (3, 1, 2, 6)]


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
    ]
    input_rows += [(6, [math.nan, 1.0]), (7, [-math.inf, 1.0])]
    vectors = table(spark, "vec_id long, vector array<float>", input_rows).selectExpr(
        "*", "0 AS score", "0 AS rank"
    )
    assert rows(
        search_index(
            build_index(vectors.repartition(4)), as_queries(vectors), k=5, skip_own=True
        )
    ) == [
        *[(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 0)],
        *[(2, 1, 1, 3), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)],
    ]
    empty_df = vectors.filter("vec_id < 0")
    assert search_index(build_index(empty_df), as_queries(vectors), k=1).isEmpty()
    assert search_index(build_index(vectors), as_queries(empty_df), k=1).isEmpty()
