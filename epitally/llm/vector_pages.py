"""Storage for a vector-approximation file (VA-file): pages of quantised vectors, and files of exact vectors.

A page is one table row. It has its own quantisation grid, fitted to the range of its vectors, and encodes each vector's
cell in a few bits per component. Exact vectors are written to shared storage in small chunks, and the page records each
chunk's byte range.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import list_column, expand_ranges
from epitally.llm.member_files import GzipMemberWriter, read_members

_VECTORS_PER_RUN = 16

# Pages are buffered in memory until their exact-vector file is complete and has its final name.
_PAGE_BYTES_PER_FILE = 16 << 20

# Bounds are widened by this fraction of the largest possible score, which far exceeds any rounding error.
_ROUNDING = 1e-9


def page_schema(number: str) -> str:
    """Return the DDL schema of a page, where ``number`` is the SQL element type of the exact vectors."""
    return (
        f"vec_ids array<long>, origin array<{number}>, spacing array<double>, bits int, cells binary, "
        "run_offsets array<long>, folder string, file string"
    )


def write_pages(
    batches: Iterator[pa.RecordBatch], folder_uri: str, bits: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Build pages from ``vec_id`` and ``vector`` rows, yielding each page once its exact vectors are published."""
    page_batches = (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )
    for first_batch in page_batches:
        writer, pages, buffered_bytes = GzipMemberWriter(folder_uri), [], 0
        for page_batch in chain([first_batch], page_batches):
            pages.append(_build_page(page_batch, bits, writer))
            if (
                buffered_bytes := buffered_bytes + pages[-1].nbytes
            ) >= _PAGE_BYTES_PER_FILE:
                break
        folder_column, file_column = pa.array([folder_uri]), pa.array(
            [writer.publish(".vectors.gz")]
        )
        yield from (
            page.append_column("folder", folder_column).append_column(
                "file", file_column
            )
            for page in pages
        )


class Page:
    """A page decoded for searching. Each vector lies within ``half_widths`` of its row in ``centres``."""

    def __init__(self, pages: pa.RecordBatch, row_index: int) -> None:
        self.ids, origin, spacing, self._offsets = (
            pages[name][row_index].values.to_numpy()
            for name in ("vec_ids", "origin", "spacing", "run_offsets")
        )
        bits, self._folder_uri, self._file = (
            pages[name][row_index].as_py() for name in ("bits", "folder", "file")
        )
        packed = np.frombuffer(pages["cells"][row_index].as_buffer(), np.uint8)
        unpacked = np.unpackbits(packed, count=len(self.ids) * len(origin) * bits)
        cells = np.packbits(
            unpacked.reshape(-1, bits), axis=1, bitorder="little"
        ).reshape(len(self.ids), -1)
        self.centres = origin + (cells + 0.5) * spacing
        self.half_widths = spacing / 2 + _ROUNDING * (
            np.abs(origin.astype(float)) + spacing * 2**bits
        )
        self._exact = np.empty(cells.shape, origin.dtype)
        self._is_fetched = np.zeros(len(self._offsets) - 1, bool)

    def exact(self, indices: np.ndarray) -> np.ndarray:
        """Return the exact vectors at ``indices``. Only the chunks containing them are fetched, and each is cached."""
        chunk_ids = indices // _VECTORS_PER_RUN
        if len(uncached := np.unique(chunk_ids[~self._is_fetched[chunk_ids]])):
            byte_ranges = (
                (self._file, self._offsets[i], self._offsets[i + 1] - self._offsets[i])
                for i in uncached
            )
            for start, content in zip(
                uncached * _VECTORS_PER_RUN,
                read_members(self._folder_uri, byte_ranges),
                strict=True,
            ):
                self._exact[start : start + _VECTORS_PER_RUN].ravel()[:] = (
                    np.frombuffer(content, self._exact.dtype)
                )
            self._is_fetched[uncached] = True
        return self._exact[indices]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors into a matrix with at least one column, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix.ravel()[
        expand_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = values
    return matrix


def _build_page(
    batch: pa.RecordBatch, bits: int, writer: GzipMemberWriter
) -> pa.RecordBatch:
    vectors = as_matrix(batch["vector"])
    origin = vectors.min(axis=0)
    shifted = vectors - origin.astype(float)
    spacing = shifted.max(axis=0) / 2**bits
    cells = np.minimum(
        shifted / np.where(spacing > 0, spacing, 1), 2**bits - 1
    ).astype(np.uint8)
    packed = np.packbits(
        np.unpackbits(cells.reshape(-1, 1), axis=1, count=bits, bitorder="little")
    )
    chunks = (
        vectors[start : start + _VECTORS_PER_RUN]
        for start in range(0, len(vectors), _VECTORS_PER_RUN)
    )
    offsets = [writer.append(chunk.tobytes())[0] for chunk in chunks]

    def to_list_column(values: np.ndarray) -> pa.Array:
        return list_column(values, np.array([0, len(values)]))

    return pa.record_batch(
        {
            "vec_ids": to_list_column(batch["vec_id"].to_numpy().copy()),
            "origin": to_list_column(origin),
            "spacing": to_list_column(spacing),
            "bits": pa.array([bits], pa.int32()),
            "cells": [packed.tobytes()],
            "run_offsets": to_list_column(np.array([*offsets, writer.size])),
        }
    )
