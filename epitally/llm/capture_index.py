"""A two-level index from URLs to web archive records.

Captures are sorted by SURT key (reversed host first), so that a site's pages are contiguous, and are written as lines
in compressed blocks. A sparse block index stores the first key, last key and byte range of each block. A lookup is a
binary search of the block index, a range read of each matching block, and a binary search of its lines. Blocks are
grouped into shards, each a single file with its block index in the footer, so that no task needs the whole index.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.functions.columns import require_columns
from epitally.llm.arrays import to_record_batch, chunk_rows, iter_rows
from epitally.llm.member_files import GzipMemberWriter, read_members, resolve_task_uri
from epitally.llm.urls import surt_key

_BYTE_RANGE = {"offset": pa.int64(), "length": pa.int64()}
_ENTRY = pa.schema({"url_key": pa.string(), "archive": pa.string(), **_BYTE_RANGE})
_SHARD = pa.schema(
    {
        "first_key": pa.string(),
        "last_key": pa.string(),
        "shard": pa.string(),
        **_BYTE_RANGE,
    }
)
_REQUEST = pa.schema({"shard": pa.int32(), "start": pa.string(), "stop": pa.string()})

# Keys contain only printable ASCII characters, which sort between these two sentinels.
_BEFORE_ALL, _AFTER_ALL = " ", "\x7f"

# The shard list is sent to every task. At the default sizes, this limit allows 200 billion captures.
_MOST_SHARDS = 200_000


def build_capture_index(
    captures: DataFrame,
    folder: str,
    lines_per_block: int = 1024,
    blocks_per_shard: int = 1024,
) -> None:
    """Index a folder's captures (from ``write_archives`` or ``scan_archives``) into ``index`` and ``index_shards``.

    Captures of the same URL are sorted by archive location and may span any number of blocks and shards.
    """
    index_uri = resolve_task_uri(captures.sparkSession, f"{folder}/index")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = chunk_rows(iter_rows(batches), lines_per_block)
        for first_block in blocks:
            writer = GzipMemberWriter(index_uri)
            block_index = []
            for block in chain([first_block], islice(blocks, blocks_per_shard - 1)):
                block_index.append(
                    (block[0][0], block[-1][0], *writer.append(_encode_lines(block)))
                )
            footer_range = writer.append(_encode_lines(block_index))
            yield to_record_batch(
                [
                    (
                        block_index[0][0],
                        block_index[-1][1],
                        writer.publish(".idx.gz"),
                        *footer_range,
                    )
                ],
                _SHARD,
            )

    sorted_df = (
        captures.select(*_ENTRY.names)
        .repartitionByRange(*_ENTRY.names)
        .sortWithinPartitions(*_ENTRY.names)
    )
    sorted_df.mapInArrow(write_shards, from_arrow_schema(_SHARD)).write.parquet(
        f"{folder}/index_shards"
    )


def find_captures(
    urls_df: DataFrame, folder: str, as_prefix: bool = False
) -> DataFrame:
    """Return ``url_key, archive, offset, length`` for the captures matching each ``url``, by exact key or key prefix.

    URLs are deduplicated by key, and unmatched URLs return no rows. A null URL matches pages captured without a URL.
    Other columns are ignored, and an empty input or index produces an empty result.
    """
    require_columns(urls_df, ["url"], "the address table")
    spark = urls_df.sparkSession
    index_uri = resolve_task_uri(spark, f"{folder}/index")
    shards_df = (
        spark.read.schema(from_arrow_schema(_SHARD))
        .parquet(f"{folder}/index_shards")
        .limit(_MOST_SHARDS + 1)
    )
    shards = sorted(iter_rows(shards_df.toArrow().to_batches()))
    if len(shards) > _MOST_SHARDS:
        raise ValueError(
            f"the index has more than {_MOST_SHARDS} shards; build it with larger ones"
        )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {surt_key(url) for url in batch["url"].to_pylist()}
            key_ranges = [
                (key, key + (_AFTER_ALL if as_prefix else _BEFORE_ALL)) for key in keys
            ]
            yield to_record_batch(
                [
                    (shard, *bounds)
                    for bounds in key_ranges
                    for shard in _find_overlapping_spans(shards, *bounds)
                ],
                _REQUEST,
            )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, requests in groupby(iter_rows(batches), itemgetter(0)):
            matches = _search_shard(
                index_uri, shards[shard][2:], (request[1:] for request in requests)
            )
            yield from (
                to_record_batch(entries, _ENTRY)
                for entries in chunk_rows(matches, 10_000)
            )

    # A frequent URL spans many shards, so deduplicate before fanning out to them.
    return (
        urls_df.select(F.make_valid_utf8("url").alias("url"))
        .distinct()
        .mapInArrow(route_to_shards, from_arrow_schema(_REQUEST))
        .repartition(max(len(shards), 1), "shard")
        .distinct()
        .sortWithinPartitions("shard", "start")
        .mapInArrow(search_shards, from_arrow_schema(_ENTRY))
    )


def _search_shard(
    index_uri: str,
    footer_location: tuple[str, int, int],
    key_ranges: Iterable[tuple[str, str]],
) -> Iterator[tuple]:
    """Yield the entries in sorted key ranges. The last block read is cached, as the next range usually falls in it."""

    def read_block(offset: int | str, length: int | str) -> list[list[str]]:
        (content,) = read_members(
            index_uri, [(footer_location[0], int(offset), int(length))]
        )
        return [line.split(" ") for line in content.decode().splitlines()]

    block_index, cached_block, lines = read_block(*footer_location[1:]), None, []
    for start, stop in key_ranges:
        for block in _find_overlapping_spans(block_index, start, stop):
            if block != cached_block:
                cached_block, lines = block, read_block(*block_index[block][2:])
            lo, hi = (
                bisect_left(lines, key, key=itemgetter(0)) for key in (start, stop)
            )
            for key, archive, offset, length in lines[lo:hi]:
                yield key, archive, int(offset), int(length)


def _find_overlapping_spans(spans: Sequence[Sequence], start: str, stop: str) -> range:
    """Return the indices of the sorted ``(first_key, last_key, ...)`` spans that overlap ``[start, stop)``."""
    return range(
        bisect_left(spans, start, key=itemgetter(1)),
        bisect_left(spans, stop, key=itemgetter(0)),
    )


def _encode_lines(rows: Iterable[tuple]) -> bytes:
    return "".join([f"{' '.join(map(str, row))}\n" for row in rows]).encode()
