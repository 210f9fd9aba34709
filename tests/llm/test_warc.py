"""Test WARC archives and their index with round trips and an independent reader. All pages are synthetic."""

import gzip
import hashlib
import shutil
from base64 import b32encode
from datetime import UTC, datetime
from http.client import parse_headers
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from epitally import joins
from epitally.llm import capture_index, warc
from epitally.llm.capture_index import build_capture_index, find_captures
from epitally.llm.member_files import GzipMemberWriter, to_arrow_uri
from epitally.llm.urls import surt_key
from epitally.llm.warc import (
    read_records,
    resolve_revisits,
    scan_archives,
    write_archives,
)
from tests.llm.corpus import with_columns
from tests.support import rows, table

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
PAGES = [
    *((n, f"https://{'ab'[n % 2]}.example.org/{n}", f"page {n}") for n in range(100)),
    *((n, "http://example.com/hot", "é" * 500) for n in range(100, 160)),
    *((n, "http://example.com/short", "x" * 999) for n in (160, 161)),
    (162, None, None),
    (163, "http://example.com/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (164, "", "long " * 1_000_000),
    *[(165, "http://example.com/twice", "y" * 1000)] * 2,
    (None, "http://example.com/no-id", "y" * 1000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("web") / "an archive")
    pages = with_columns(
        table(spark, SCHEMA, PAGES).repartition(2), "payload", "content"
    )
    captures = write_archives(pages, path, CAPTURED_AT, archive_bytes=10_000)
    build_capture_index(captures, path, lines_per_block=4, blocks_per_shard=5)
    return path


def fetch_records(spark, archive_dir: str, urls: list, as_prefix: bool = False):
    return read_records(
        find_captures(table(spark, "url string", urls), archive_dir, as_prefix),
        archive_dir,
    )


def test_all_pages_round_trip_by_url(spark, folder, out):
    records = out.write_parquet(
        "records", fetch_records(spark, folder, [url for _, url, _ in PAGES])
    )
    resolved = resolve_revisits(records).selectExpr(
        "page_id", "string(payload)", "refers_to"
    )
    expected = [
        (n, html or "", 159 if n in range(100, 159) else None)
        for n, _, html in [PAGES[-1], *PAGES[:-1]]
    ]
    assert rows(resolved) == expected


def test_detects_revisits_when_responses_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    pages = [
        (n, f"http://example.org/{n}", ("hot" if n < 600 else f"pair {n // 2}") * 400)
        for n in range(605)
    ]
    captures = write_archives(table(spark, SCHEMA, pages), str(tmp_path), CAPTURED_AT)
    expected = [
        (n, "response" if n in (599, 601, 603, 604) else "revisit") for n in range(605)
    ]
    assert rows(captures, "page_id", "record_type") == expected


def test_independent_reader_parses_archives_as_valid_warc(folder):
    records = []
    for path in Path(folder, "warc").iterdir():
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = parse_headers(archive)
                block = archive.read(int(headers["Content-Length"]))
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append((headers, block.partition(b"\r\n\r\n")[2]))
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    assert len(records) == len(PAGES) and len(list(Path(folder, "warc").iterdir())) > 2
    for headers, payload in records:
        resolved_payload = (
            payloads[headers["WARC-Refers-To"]]
            if headers["WARC-Type"] == "revisit"
            else payload
        )
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{b32encode(hashlib.sha1(resolved_payload).digest()).decode()}"
        )
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"


def test_lookup_matches_exact_keys_or_prefixes(spark, folder):
    urls = ["HTTP://www.B.example.org:80/1#top", "https://unknown.example/", "zzz"]
    assert rows(fetch_records(spark, folder, urls), "page_id") == [(1,)]
    assert rows(
        fetch_records(spark, folder, ["http://a.example.org"], True), "page_id"
    ) == [(n,) for n in range(0, 100, 2)]


def test_lookup_reads_one_shard_directory_and_one_block(spark, folder, monkeypatch):
    _, key, *location = rows(spark.read.parquet(f"{folder}/index_shards"))[-1]
    read_calls = []
    read_members = capture_index.read_members
    monkeypatch.setattr(
        capture_index,
        "read_members",
        lambda *args: read_calls.append(args) or read_members(*args),
    )
    entries = list(
        capture_index._search_shard(
            Path(folder, "index").as_uri(), location, [(key, f"{key} ")]
        )
    )
    assert [entry[0] for entry in entries] == [key] and len(read_calls) == 2


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.News.Example.org:443/A?b=1#c", "org,example,news)/A?b=1"),
        ("http://example.org:8080", "org,example:8080)/"),
        ("http://example.org?q=é ü", "org,example)/?q=%C3%A9%20%C3%BC"),
        ("mailto:someone@example.org", "mailto:someone@example.org"),
        (None, "about:blank"),
    ],
)
def test_surt_key_starts_with_reversed_host(url, key):
    assert surt_key(url) == key


def test_publish_is_atomic_and_idempotent_across_task_retries(tmp_path):
    for task_succeeds in (False, True, True):
        writer = GzipMemberWriter(tmp_path.as_uri())
        writer.append(b"record")
        if task_succeeds:
            writer.publish(".warc.gz")
    assert len(list(tmp_path.glob("[!.]*"))) == 1


def test_lookup_in_empty_index_returns_no_records(spark, tmp_path):
    build_capture_index(
        write_archives(table(spark, SCHEMA, []), str(tmp_path), CAPTURED_AT),
        str(tmp_path),
    )
    assert (
        resolve_revisits(
            fetch_records(spark, str(tmp_path), ["http://example.org/"])
        ).collect()
        == []
    )


def test_scan_archives_matches_written_captures(spark, folder, tmp_path):
    shutil.copytree(Path(folder, "warc"), tmp_path / "warc")
    assert rows(scan_archives(spark, str(tmp_path))) == rows(
        spark.read.parquet(f"{folder}/captures")
    )


def make_warc_record(
    warc_type: str, url: str, block: bytes, extra_headers: str = ""
) -> bytes:
    headers = f"warc-type:{warc_type}\r\nWARC-Record-ID: <urn:{warc_type}:{url}>\r\nWARC-Target-URI: <{url}>\r\n{extra_headers}"
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_crawl_folder(crawl_dir: Path, archives: dict[str, bytes]) -> str:
    (crawl_dir / "warc").mkdir()
    for name, content in archives.items():
        (crawl_dir / "warc" / name).write_bytes(content)
    return str(crawl_dir)


def test_indexes_and_reads_external_crawler_archives(spark, tmp_path):
    body = Random(1).randbytes(300_000) + b"\r\n\r\n" + bytes(300_000)
    records = [
        make_warc_record("warcinfo", "", b"software: none"),
        make_warc_record("response", "dns:example.org", b"192.0.2.1"),
        make_warc_record("request", "http://example.org/a", b"GET /a HTTP/1.1\r\n\r\n"),
        make_warc_record(
            "response", "http://example.org/a", b"HTTP/1.1 200 OK\r\n\r\n" + body
        ),
        make_warc_record(
            "revisit",
            "http://example.org/b",
            b"",
            "WARC-Refers-To: <urn:response:http://example.org/a>\r\n",
        ),
    ]
    archives = {
        "crawl 100%.warc.gz": b"".join(map(gzip.compress, records)),
        "empty.warc.gz": b"",
        "log.txt": b"done",
    }
    crawl_dir = write_crawl_folder(tmp_path, archives)
    build_capture_index(scan_archives(spark, crawl_dir), crawl_dir)
    resolved = resolve_revisits(
        fetch_records(spark, crawl_dir, ["dns:", "http://example.org"], as_prefix=True)
    )
    expected = [
        ("dns:example.org", b"192.0.2.1"),
        ("http://example.org/a", body),
        ("http://example.org/b", body),
    ]
    assert rows(resolved, "url", "payload") == expected


ONE_RECORD = make_warc_record(
    "response", "http://example.org/", b"HTTP/1.1 200 OK\r\n\r\n"
)

# Intentionally invalid archives: truncated, two records in one gzip member, and uncompressed.
CORRUPT_ARCHIVES = {
    "cut": gzip.compress(ONE_RECORD)[:-3],
    "solid": gzip.compress(ONE_RECORD * 2),
    "plain": ONE_RECORD,
}


@pytest.mark.parametrize("name", CORRUPT_ARCHIVES)
def test_unindexable_archive_raises_with_file_name(spark, tmp_path, name):
    with pytest.raises(
        (PythonException, Py4JJavaError), match=f"{name}.warc.gz cannot be indexed"
    ):
        scan_archives(
            spark,
            write_crawl_folder(tmp_path, {f"{name}.warc.gz": CORRUPT_ARCHIVES[name]}),
        )


def test_read_partition_count_scales_with_record_bytes(spark, folder, monkeypatch):
    captures = spark.read.parquet(f"{folder}/captures")
    monkeypatch.setattr(
        warc, "_BYTES_PER_TASK", captures.groupBy().sum("length").first()[0] // 5
    )
    assert read_records(captures, folder).rdd.getNumPartitions() == 6


def test_to_arrow_uri_maps_supported_schemes_and_rejects_others():
    assert [to_arrow_uri(uri) for uri in ("s3a://b/x", "hdfs://n:8020/x")] == [
        "s3://b/x",
        "hdfs://n:8020/x",
    ]
    with pytest.raises(ValueError, match="tasks cannot open"):
        to_arrow_uri("ftp://host/x")
