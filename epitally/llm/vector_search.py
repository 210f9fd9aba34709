"""Exact top-k search by inner product over a vector-approximation file (Weber et al., 1998).

The index is a table of pages, each holding a few thousand vectors quantised to grid cells (see ``vector_pages``). A
cell gives lower and upper bounds on the score of any vector in it. The first pass scans the cells of all pages to find
a threshold for each query: a lower bound on its k-th best score. The second pass reads exact vectors in descending
order of upper bound, until no bound reaches the threshold or the current k-th best score. The remaining vectors are
pruned without being read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from epitally.functions.columns import get_column_type, require_columns
from epitally.llm.arrays import limit_arrow_batch_size, rank_within_runs
from epitally.llm.member_files import resolve_task_uri
from epitally.llm.vector_pages import Page, as_matrix, page_schema, write_pages
from epitally.llm.workspace import workspace
from epitally.sources.folders import new_scratch_path
from epitally.sources.outputs import temporary_folder

_QUERIES_AT_ONCE = 256
_MOST_READS_AT_ONCE = 64


def build_index(
    vectors: DataFrame,
    bits: int = 6,
    vectors_per_page: int = 2048,
    folder: str | None = None,
) -> DataFrame:
    """Index a DataFrame of ``vec_id`` and ``vector`` under a new folder and return its pages. Requires no shuffle.

    Pages are written to the Parquet table ``pages``, which later sessions can also search, and exact vectors to
    ``exact``. If ``folder`` is omitted, the index lasts as long as the session's scratch folder.

    Integer vectors are scored as 64-bit integers, others as doubles. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Shorter vectors are zero-padded. Rows are not deduplicated. Other columns are
    ignored, and empty input produces an empty index.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a component takes from 1 to 8 bits")
    require_columns(vectors, ["vec_id", "vector"], "the vector table")
    element_type = (
        "long"
        if isinstance(get_column_type(vectors, "vector").elementType, IntegralType)
        else "double"
    )
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    folder = folder or new_scratch_path(spark)
    write_partition = partial(
        write_pages,
        folder_uri=resolve_task_uri(spark, f"{folder}/exact"),
        bits=bits,
        size=vectors_per_page,
    )
    _filter_valid_vectors(vectors, "vec_id", element_type).mapInArrow(
        write_partition, page_schema(element_type)
    ).write.parquet(f"{folder}/pages")
    return spark.read.schema(page_schema(element_type)).parquet(f"{folder}/pages")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    components_per_block: int = 4_000_000,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top k matches, or all matches if there are fewer.

    ``queries`` has ``query_id`` and ``vector`` columns, and is filtered and padded as in ``build_index``. Duplicate ids
    keep the smallest vector. Ties are broken by the smaller ``vec_id``. ``skip_own`` excludes each query's own id.

    The index is scanned twice, regardless of the number of queries. Tasks read the queries from shared storage in
    blocks of about ``components_per_block`` values, and score each block against the current batch of pages.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    require_columns(queries, ["query_id", "vector"], "the query table")
    spark = index.sparkSession
    element_type = index.schema["origin"].dataType.elementType
    if isinstance(element_type, IntegralType) and not isinstance(
        get_column_type(queries, "vector").elementType, IntegralType
    ):
        raise ValueError("an index of integer vectors needs integer queries")

    with workspace(spark) as work, temporary_folder(spark) as folder:
        valid_queries = _filter_valid_vectors(
            queries, "query_id", element_type.simpleString()
        )
        staged_queries = folder.write_parquet(
            "queries",
            valid_queries.groupBy("query_id").agg(F.min("vector").alias("vector")),
        )
        dimensions = staged_queries.agg(F.max(F.size("vector"))).first()[0] or 0
        scanner = _PageScanner(
            resolve_task_uri(spark, folder.root),
            k,
            skip_own,
            max(1, components_per_block // (dimensions + 2 * k)),
        )

        lower_bounds = _rank_by_score(
            index.mapInArrow(scanner.lower_bounds, "query_id long, score double")
        )
        thresholds = lower_bounds.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        folder.write_parquet(
            "floored", staged_queries.join(thresholds, "query_id", "left")
        )
        candidates = index.mapInArrow(
            scanner.best_scores,
            f"query_id long, vec_id long, score {element_type.simpleString()}",
        )
        return work.keep(
            _rank_by_score(candidates, "vec_id").filter(F.col("rank") <= k)
        )


def _filter_valid_vectors(df: DataFrame, key: str, number: str) -> DataFrame:
    return df.selectExpr(
        f"bigint({key}) AS {key}", f"CAST(vector AS ARRAY<{number}>) AS vector"
    ).filter(
        f"{key} IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )


def _rank_by_score(scored: DataFrame, *tie_breakers: str) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), *tie_breakers)
    return scored.select(
        "query_id", F.row_number().over(window).alias("rank"), *tie_breakers, "score"
    )


@dataclass(frozen=True)
class _PageScanner:
    """Runs the two search passes over a task's pages. Each pass yields at most k rows per query and batch of pages."""

    folder_uri: str
    k: int
    skip_own: bool
    queries_per_block: int

    def lower_bounds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k score lower bounds, using only the quantised vectors."""
        for pages, query_ids, vectors, _ in self._meetings(batches, "queries"):
            top_k = np.full((len(vectors), self.k), -np.inf)
            for page in pages:
                estimates, margins = _estimate_scores(
                    page, vectors, self._barred(query_ids, page)
                )
                top_k = np.partition(
                    np.hstack([top_k, estimates - margins[:, None]]), -self.k
                )[:, -self.k :]
            filled = np.nonzero(top_k > -np.inf)
            yield pa.record_batch(
                {"query_id": query_ids[filled[0]], "score": top_k[filled]}
            )

    def best_scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k exact scores among the vectors whose upper bound reaches its ``floor`` threshold."""
        for pages, query_ids, vectors, queries in self._meetings(batches, "floored"):
            sentinel = -np.inf if vectors.dtype.kind == "f" else -np.iinfo(np.int64).max
            scores = np.full((len(vectors), self.k), sentinel)
            ids = np.zeros((len(vectors), self.k), np.int64)
            thresholds = queries["floor"].fill_null(-np.inf).to_numpy()
            for page in pages:
                _search_page(
                    page,
                    vectors,
                    self._barred(query_ids, page),
                    scores,
                    ids,
                    thresholds,
                )
            filled = np.nonzero(scores > sentinel)
            yield pa.record_batch(
                {
                    "query_id": query_ids[filled[0]],
                    "vec_id": ids[filled],
                    "score": scores[filled],
                }
            )

    def _meetings(
        self, batches: Iterator[pa.RecordBatch], table_name: str
    ) -> Iterator[tuple]:
        """Yield ``(pages, query ids, query vectors, query rows)`` for every pair of page batch and query batch."""
        filesystem, folder = fs.FileSystem.from_uri(self.folder_uri)
        query_dataset = dataset.dataset(f"{folder}/{table_name}", filesystem=filesystem)
        scan_options = {
            "batch_readahead": 0,
            "fragment_readahead": 0,
            "use_threads": False,
        }
        for batch in batches:
            pages = [Page(batch, row_index) for row_index in range(len(batch))]
            for block in query_dataset.to_batches(
                batch_size=self.queries_per_block, **scan_options
            ):
                for start in range(0, len(block), _QUERIES_AT_ONCE):
                    queries = block.slice(start, _QUERIES_AT_ONCE)
                    yield pages, queries["query_id"].to_numpy(), as_matrix(
                        queries["vector"]
                    ), queries

    def _barred(self, query_ids: np.ndarray, page: Page) -> np.ndarray:
        return (query_ids[:, None] == page.ids) & self.skip_own


def _estimate_scores(
    page: Page, queries: np.ndarray, is_excluded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate scores computed from the cell centres, and each query's maximum approximation error."""
    dimensions = min(queries.shape[1], page.centres.shape[1])
    queries = queries[:, :dimensions]
    return (
        np.where(is_excluded, -np.inf, queries @ page.centres[:, :dimensions].T),
        np.abs(queries) @ page.half_widths[:dimensions],
    )


def _search_page(
    page: Page,
    queries: np.ndarray,
    is_excluded: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
    thresholds: np.ndarray | float = -np.inf,
) -> None:
    """Update each query's running top-k ``scores`` and ``ids`` in place with the vectors of one page."""
    k = scores.shape[1]
    dimensions = min(queries.shape[1], page.centres.shape[1])
    queries = queries[:, :dimensions]
    estimates, margins = _estimate_scores(page, queries, is_excluded)

    min_scores = np.maximum(scores[:, -1].astype(float), thresholds)
    query_indices, vector_indices = np.nonzero(
        (estimates >= (min_scores - margins)[:, None]) & ~is_excluded
    )
    upper_bounds = estimates[query_indices, vector_indices] + margins[query_indices]
    pending = np.lexsort((-upper_bounds, query_indices))

    reads_per_query = k
    while len(pending):
        in_batch = rank_within_runs(query_indices[pending]) < reads_per_query
        batch_query_indices = query_indices[pending[in_batch]]
        batch_vector_indices = vector_indices[pending[in_batch]]
        exact_scores = np.einsum(
            "ij,ij->i",
            queries[batch_query_indices],
            page.exact(batch_vector_indices)[:, :dimensions],
        )
        _keep_best(
            scores,
            ids,
            batch_query_indices,
            exact_scores,
            page.ids[batch_vector_indices],
        )
        pending = pending[
            ~in_batch & (upper_bounds[pending] >= scores[query_indices[pending], -1])
        ]
        reads_per_query = min(2 * reads_per_query, _MOST_READS_AT_ONCE)


def _keep_best(
    scores: np.ndarray,
    ids: np.ndarray,
    asking: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    n_queries, k = scores.shape
    query_indices = np.concatenate([np.repeat(np.arange(n_queries), k), asking])
    all_scores = np.append(scores, new_scores)
    all_ids = np.append(ids, new_ids)
    order = np.lexsort((all_ids, -all_scores, query_indices))
    top_k = order[rank_within_runs(query_indices[order]) < k].reshape(n_queries, k)
    scores[:], ids[:] = all_scores[top_k], all_ids[top_k]
