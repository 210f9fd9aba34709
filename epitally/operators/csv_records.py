"""Strict CSV parsing with the field layout supplied per row, so one query plan handles any number of headers.

Spark's built-in parser repairs stray quotes, pads short records and supports only one header. Here each task locates
all quotes and commas in a batch with a vectorised scan, following Langdale and Lemire (2019), and copies only the
requested fields. On wide records this is several times faster than any expression that builds a string for every field.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Serialise this module's code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY_LINE = "empty line"
BAD_QUOTE = "stray or unclosed quote"
NO_HEADER = "unreadable header"
WRONG_FIELD_COUNT = "wrong number of fields"

_QUOTE, _COMMA = b'",'

# Limit the chunk size, because intermediate arrays use about ten times as much memory as the input records.
_CHUNK_BYTES = 1 << 20


def split_records(
    records: DataFrame, source_counts: Sequence[int], keep_blanks: bool = False
) -> DataFrame:
    """Split each ``line_text`` into string columns ``_0``, ``_1`` and so on, or set ``reason`` if it is invalid.

    A record must have ``_width`` fields. ``_places`` holds the zero-based indices of the fields to extract, with -1 for
    a missing field. ``source_counts`` gives the number of indices per output column, which takes the first non-null
    value among them. Empty fields become null, but with ``keep_blanks`` a quoted empty field becomes an empty string.
    Only invalid records keep their ``line_text``. Other columns pass through.
    """
    return records.mapInArrow(
        *make_record_splitter(records.schema, source_counts, keep_blanks)
    )


def make_record_splitter(
    input_schema: StructType, source_counts: Sequence[int], keep_blanks: bool
) -> tuple[Callable, StructType]:
    """Return the batch function and output schema of ``split_records``, for tasks that already have Arrow batches."""
    passthrough_fields = [
        field
        for field in input_schema
        if field.name not in ("line_text", "_width", "_places")
    ]
    output_names = [
        "reason",
        "line_text",
        *(f"_{i}" for i in range(len(source_counts))),
    ]
    output_schema = StructType(
        [
            *passthrough_fields,
            *(StructField(name, StringType()) for name in output_names),
        ]
    )
    spans = list(pairwise(accumulate(source_counts, initial=0)))

    def parse_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        fields = _FieldOffsets(batch["line_text"])
        reasons = fields.faults(batch["_width"])
        is_valid = reasons.is_null().to_numpy(zero_copy_only=False)
        positions = np.full((len(batch), sum(source_counts)), -1, np.int32)
        positions[is_valid] = (
            batch["_places"]
            .filter(is_valid)
            .flatten()
            .to_numpy()
            .reshape(is_valid.sum(), sum(source_counts))
        )
        values = fields.take(positions, keep_blanks)
        invalid_lines = batch["line_text"].take(
            pa.array(np.arange(len(batch)), mask=is_valid)
        )
        return [
            reasons,
            invalid_lines,
            *(pc.coalesce(*values[start:stop]) for start, stop in spans),
        ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_rows = max(1, len(batch) * _CHUNK_BYTES // batch["line_text"].nbytes)
            for chunk in (
                batch.slice(start, chunk_rows)
                for start in range(0, len(batch), chunk_rows)
            ):
                yield pa.record_batch(
                    [
                        *(chunk[field.name] for field in passthrough_fields),
                        *parse_batch(chunk),
                    ],
                    output_schema.names,
                )

    return split_batches, output_schema


def warm_up_worker(spark: SparkSession) -> None:
    """Start a Python worker early, so its startup (as slow as parsing a small delivery) can overlap with other work."""
    spark.range(0, 1, numPartitions=1).mapInArrow(
        lambda batches: batches, "id long"
    ).collect()


class _FieldOffsets:
    """Byte offsets of the fields in a batch. A comma is appended to each record, so every field ends with one."""

    def __init__(self, records: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            records.cast(pa.binary()).fill_null(b""), b"", b","
        )
        _, offsets, self._buffer = terminated.buffers()
        self._offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
        self._bytes = np.frombuffer(self._buffer, np.uint8, self._offsets[-1])
        opening_quotes, closing_quotes, self._is_malformed = self._pair_quotes()

        commas = np.flatnonzero(self._bytes == _COMMA)
        start = np.searchsorted(commas, opening_quotes)
        stop = np.searchsorted(commas, closing_quotes)
        if n_quoted := (stop - start).sum():
            commas = np.delete(
                commas,
                np.repeat(stop - np.cumsum(stop - start), stop - start)
                + np.arange(n_quoted),
            )
        self._bounds = np.concatenate([[0], commas + 1])
        self._first_fields = np.searchsorted(self._bounds, self._offsets)

    def faults(self, widths: pa.Array) -> pa.Array:
        """Return the validation error for each record, or null if it is valid."""
        widths = widths.fill_null(0).to_numpy()
        error_masks = [
            np.diff(self._offsets) == 1,
            self._is_malformed,
            widths == 0,
            np.diff(self._first_fields) != widths,
        ]
        return pa.array(
            [None, EMPTY_LINE, BAD_QUOTE, NO_HEADER, WRONG_FIELD_COUNT]
        ).take(np.select(error_masks, [1, 2, 3, 4]))

    def take(self, positions: np.ndarray, keep_blanks: bool) -> list[pa.Array]:
        """Extract each record's fields at the given positions, returning one array per column of ``positions``."""
        index = np.where(
            positions < 0, 0, self._first_fields[:-1, None] + positions
        ).T.ravel()
        starts = self._bounds[index]
        lengths = self._bounds[index + 1] - starts - 1
        is_quoted = self._bytes[starts] == _QUOTE
        has_value = (positions.T.ravel() >= 0) & (
            lengths > (0 if keep_blanks else 2 * is_quoted)
        )

        buffers = [None, pa.py_buffer(self._bounds), self._buffer]
        fields = pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        )
        unquoted = np.flatnonzero(has_value & ~is_quoted)
        quoted = np.flatnonzero(has_value & is_quoted)
        unescaped = pc.replace_substring(
            pc.binary_slice(fields.take(index[quoted]), 1, -2), '""', '"'
        )
        non_null = pa.concat_arrays(
            [pc.binary_slice(fields.take(index[unquoted]), 0, -1), unescaped]
        ).cast(pa.binary())
        index[np.concatenate([unquoted, quoted])] = np.arange(len(non_null))
        values = non_null.view(pa.string()).take(pa.array(index, mask=~has_value))
        return [
            values.slice(start, len(positions))
            for start in range(0, len(values), len(positions))
        ]

    def _pair_quotes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return opening and closing quote offsets, and a mask of records with an unmatched or mid-field quote.

        An escaped (doubled) quote is treated as a closing quote followed by an opening quote.
        """
        quotes = np.flatnonzero(self._bytes == _QUOTE)
        counts = np.diff(np.searchsorted(quotes, self._offsets))
        is_malformed = counts % 2 == 1
        record_indices = np.repeat(np.arange(len(counts)), counts)
        quotes = quotes[~is_malformed[record_indices]]
        record_indices = record_indices[~is_malformed[record_indices]]
        adjacent_bytes = self._bytes[quotes + np.tile([-1, 1], len(quotes) // 2)]
        is_malformed[
            record_indices[(adjacent_bytes != _COMMA) & (adjacent_bytes != _QUOTE)]
        ] = True
        return quotes[::2], quotes[1::2], is_malformed
