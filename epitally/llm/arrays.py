"""Convert between Arrow columns and flat NumPy arrays within a task, in batches of bounded size."""

import gc
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays use roughly ten times as much memory as the input text.
SLICE_BYTES = 2 << 20

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the session already configures a limit.

    Several copies of each batch are held off-heap, where executor memory is scarce. Spark's default of 64 MB suits
    narrow rows, which never reach it.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Run garbage collection and release unused Arrow memory to the operating system."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_bounds(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_bytes`` from a string or binary column. A larger value gets its own range."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield start, stop
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column_name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of the given column, using ``slice_bounds``."""
    for batch in batches:
        for start, stop in slice_bounds(batch[column_name]):
            yield batch[start:stop]


def iter_values(texts: pa.Array) -> Iterator[str]:
    """Yield the values of a string column, converting only a small slice to Python objects at a time."""
    for start, stop in slice_bounds(texts, SLICE_BYTES // 16):
        yield from texts[start:stop].to_numpy(zero_copy_only=False)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(values.to_pylist() for values in batch.columns), strict=True)


def chunk_rows(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """Split rows into lists of length ``size``. The last list may be shorter."""
    return iter(lambda: list(islice(rows, size)), [])


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a record batch with the given schema."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    _, offsets, data = (
        filled := values.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary column from the raw bytes of ``values``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each range, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def rank_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys. The keys must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)
