"""Multi-member gzip files on shared storage. Tasks append members, and readers fetch individual ones by byte range."""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import xxhash
from pyarrow import fs
from pyspark.sql import SparkSession

from epitally.sources.folders import to_full_uri

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BUFFER_BYTES = 1 << 20
_SCAN_CHUNK_BYTES = 1 << 16

# Maps Hadoop URI schemes to their PyArrow equivalents, for the filesystems that PyArrow supports.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"} | {
    scheme: scheme for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}


class GzipMember(NamedTuple):
    """A gzip member's byte range, its uncompressed ``size``, and the first 64 KB of its uncompressed content."""

    offset: int
    length: int
    size: int
    beginning: bytes


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark directory path to the URI that tasks use to open it; see ``to_arrow_uri``."""
    return to_arrow_uri(to_full_uri(spark, path))


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent, rejecting unsupported schemes before any task starts."""
    scheme, _, rest = hadoop_uri.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"tasks cannot open {hadoop_uri}; use a folder on one of {', '.join(_SCHEMES)}"
        )
    return f"{_SCHEMES[scheme]}:{rest}"


class GzipMemberWriter:
    """Writes to a hidden temporary file, then publishes the complete file under a content-addressed name.

    A failed task therefore leaves no visible partial file, and a task that runs twice publishes the same file.
    """

    def __init__(self, folder_uri: str) -> None:
        self._files, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._digest = xxhash.xxh3_128()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append the content as a separate gzip member, and return that member's offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus ``suffix``, and return the new name."""
        self._stream.close()
        name = f"{self._digest.hexdigest()}{suffix}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def read_members(
    folder_uri: str, places: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed content at each ``(file name, offset, length)`` in ``places``.

    Consecutive ranges in the same file reuse one file handle.
    """
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    for name, ranges in groupby(places, itemgetter(0)):
        with filesystem.open_input_file(f"{folder}/{name}") as file:
            for _, offset, length in ranges:
                yield zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def scan_members(folder_uri: str, name: str) -> Iterator[GzipMember]:
    """Yield all members of a file in a single pass, using constant memory regardless of member size."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    with filesystem.open_input_stream(
        f"{folder}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        offset, buffer = 0, stream.read(_SCAN_CHUNK_BYTES)
        while buffer:
            decompressor, length, size, prefix = (
                zlib.decompressobj(_GZIP_WBITS),
                0,
                0,
                b"",
            )
            while not decompressor.eof:
                if not buffer:
                    raise ValueError(f"the member at byte {offset} is cut short")
                content = decompressor.decompress(buffer, _SCAN_CHUNK_BYTES)
                remaining = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                length, size = length + len(buffer) - len(remaining), size + len(
                    content
                )
                prefix += content[: _SCAN_CHUNK_BYTES - len(prefix)]
                buffer = remaining or stream.read(_SCAN_CHUNK_BYTES)
            yield GzipMember(offset, length, size, prefix)
            offset += length
