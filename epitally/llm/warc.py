"""Write WARC archives with revisit records for duplicate payloads, index their captures, and read individual records."""

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.functions.columns import column, require_columns
from epitally.joins import join_lookup, join_salted
from epitally.llm.arrays import (
    SLICE_BYTES,
    to_record_batch,
    chunk_rows,
    iter_rows,
    split_batches,
)
from epitally.llm.member_files import (
    GzipMemberWriter,
    read_members,
    scan_members,
    resolve_task_uri,
)
from epitally.llm.urls import encode_target_uri, surt_key
from epitally.llm.workspace import workspace
from epitally.sources.tables import materialise

_CAPTURE = pa.schema(
    {
        "page_id": pa.int64(),
        "url_key": pa.string(),
        "record_type": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "archive": pa.string(),
    }
)
_RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

# Minimum contiguous byte range of an archive assigned to one read task.
_BYTES_READ_TOGETHER = 1 << 20
_BYTES_PER_TASK = 128 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 28,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row under a new folder, and return each record's location.

    Archives are written to ``warc`` with one gzip member per record, and the returned captures to ``captures``. Only
    archives listed there are part of the output. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id is written as a response and the others as revisits that refer to it.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Pages may be of any length.
    Duplicate rows each get a record; rows with a null id, and all rows tied for the largest id, are responses. Other
    columns are dropped, and empty input produces no archive.
    """
    require_columns(pages, ["page_id", "url", "html"], "the page table")
    spark = pages.sparkSession
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", F.sha2("payload", 256))
    archives_uri = resolve_task_uri(spark, f"{folder}/warc")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(split_batches(batches, "payload"))
        for first_row in rows:
            writer, captures = GzipMemberWriter(archives_uri), []
            for page_id, url, payload, response_id, response_url in chain(
                [first_row], rows
            ):
                record_type, record = _build_record(
                    page_id,
                    encode_target_uri(url),
                    payload,
                    response_id,
                    response_url,
                    date,
                )
                captures.append(
                    (page_id, surt_key(url), record_type, *writer.append(record))
                )
                if writer.size >= archive_bytes:
                    break
            archive_name = writer.publish(".warc.gz")
            yield to_record_batch(
                [(*capture, archive_name) for capture in captures], _CAPTURE
            )

    with workspace(spark) as work:
        responses = work.store(
            hashed_pages.where(
                f"page_id IS NOT NULL AND octet_length(payload) >= {min_revisit_bytes}"
            )
            .groupBy("content")
            .agg(
                F.count("*").alias("n_pages"),
                F.max(F.struct("page_id", "url")).alias("last"),
            )
            .where("n_pages > 1")
            .selectExpr(
                "content",
                "n_pages",
                "last.page_id AS response_id",
                "last.url AS response_url",
            )
        )
        pages_to_write = join_lookup(
            hashed_pages, responses, ["content"], counted_in="n_pages"
        ).drop("content", "n_pages")
        return _read_captures(
            pages_to_write.mapInArrow(write_partition, from_arrow_schema(_CAPTURE)),
            folder,
        )


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index a crawler's ``*.warc.gz`` files in ``warc``, storing and returning captures as ``write_archives`` does.

    Each archive is streamed once by a single task. Responses and revisits become captures; requests, metadata and other
    records are skipped. An archive that is corrupt, or not compressed per record, fails the job with an error naming
    it. An empty archive or folder produces no captures.
    """
    archives_uri = resolve_task_uri(spark, f"{folder}/warc")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture
            for (name,) in iter_rows(batches)
            for capture in _scan_archive(archives_uri, name)
        )
        return (
            to_record_batch(chunk, _CAPTURE) for chunk in chunk_rows(captures, 10_000)
        )

    files = spark.read.load(f"{folder}/warc", "binaryFile", pathGlobFilter="*.warc.gz")
    archive_names = files.select(F.substring_index("path", "/", -1))
    return _read_captures(
        archive_names.mapInArrow(scan_partition, from_arrow_schema(_CAPTURE)), folder
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record by byte range, returning its ids, URL, type and, for responses, ``payload``.

    The payload is the HTTP body in its archived encoding, or the whole content block if there are no HTTP headers.
    """
    archives_uri = resolve_task_uri(captures.sparkSession, f"{folder}/warc")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        byte_ranges = (
            (unquote(archive), offset, length)
            for archive, offset, length in iter_rows(batches)
        )
        for member in read_members(archives_uri, byte_ranges):
            records.append(_parse_record(member))
            if (buffered_bytes := buffered_bytes + len(member)) >= SLICE_BYTES:
                yield to_record_batch(records, _RECORD)
                records, buffered_bytes = [], 0
        yield to_record_batch(records, _RECORD)

    # By default, Spark would size partitions by these location rows rather than by the records they point to.
    locations = materialise(captures.select("archive", "offset", "length"))
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    cores = locations.sparkSession.sparkContext.defaultParallelism
    n_partitions = 1 + max(
        total_bytes // _BYTES_PER_TASK,
        min(total_bytes // _BYTES_READ_TOGETHER, 2 * cores - 1),
    )
    return (
        locations.repartition(
            n_partitions, "archive", F.expr(f"offset DIV {_BYTES_READ_TOGETHER}")
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD))
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, and add that response's page id as ``refers_to``.

    ``records`` is read several times, so materialise it first. A revisit with no matching response gets nulls.
    """
    responses = records.where("record_type = 'response'")
    response_lookup = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *map(column, columns),
    )
    revisits = join_salted(
        records.where("record_type = 'revisit'").drop(*columns),
        response_lookup,
        ["refers_to_record"],
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits
    )


def _read_captures(captures: DataFrame, folder: str) -> DataFrame:
    captures.write.parquet(f"{folder}/captures")
    return captures.sparkSession.read.schema(captures.schema).parquet(
        f"{folder}/captures"
    )


def _scan_archive(archives_uri: str, name: str) -> Iterator[tuple]:
    """Yield an archive's captures. Its name is percent-encoded because values in index lines cannot contain spaces."""
    try:
        for member in scan_members(archives_uri, name):
            fields, block_slice = _parse_header(member.beginning)
            if (
                not block_slice.stop
                <= member.size
                <= block_slice.stop + len(_BLANK_LINE)
            ):
                raise ValueError(
                    f"the member at byte {member.offset} is not one record"
                )
            if fields["warc-type"] in ("response", "revisit"):
                page_id, url = _get_page_id_and_url(fields)
                yield page_id, surt_key(url), fields[
                    "warc-type"
                ], member.offset, member.length, quote(name)
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(f"the archive {name} cannot be indexed: {error!r}") from error


def _build_record(
    page_id: int | None,
    uri: str,
    payload: bytes,
    response_id: int | None,
    response_url: str | None,
    date: str,
) -> tuple[str, bytes]:
    digest = hashlib.sha1(payload).digest()
    is_revisit = page_id is not None and response_id not in (None, page_id)
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                response_id, encode_target_uri(response_url), digest
            ),
            "WARC-Refers-To-Target-URI": encode_target_uri(response_url),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        [f"\r\n{name}: {value}" for name, value in fields.items() if value is not None]
    )
    return fields["WARC-Type"], b"".join(
        [b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _record_id(page_id: int | None, uri: str, digest: bytes) -> str:
    """Derive a deterministic id from the page, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest.hex()}').urn}>"


def _parse_header(record: bytes) -> tuple[dict[str, str], slice]:
    """Return a record's header fields, keyed by lower-case name, and the slice covering its content block."""
    block_start = record.index(_BLANK_LINE) + len(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in record[:block_start].decode(errors="replace").split("\r\n")[1:-2]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    return fields, slice(block_start, block_start + int(fields["content-length"]))


def _get_page_id_and_url(fields: dict[str, str]) -> tuple[int | None, str]:
    """Return the page id and URL, stripping the angle brackets that WARC 1.0 allowed around the URL."""
    url = fields["warc-target-uri"]
    is_bracketed = url.startswith("<") and url.endswith(">")
    return int(fields["page-id"]) if "page-id" in fields else None, (
        url[1:-1] if is_bracketed else url
    )


def _parse_record(record: bytes) -> tuple:
    fields, block_slice = _parse_header(record)
    payload = record[block_slice] if fields["warc-type"] == "response" else None
    if payload and payload.startswith(b"HTTP/"):
        payload = payload.partition(_BLANK_LINE)[2]
    return (
        *_get_page_id_and_url(fields),
        fields["warc-record-id"],
        fields["warc-type"],
        fields.get("warc-refers-to"),
        payload,
    )
