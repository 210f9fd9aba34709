"""Parse CSV files with multiline records in parallel, using multiple tasks per file.

A newline ends a record only if an even number of quotes precedes it in the file, which a task that starts mid-file
cannot know. The files are therefore read in two passes. The first counts the quotes in each block, and a running sum
over a file's blocks identifies those that start inside quotes. The second assembles each block's lines into records and
splits them into fields within the same task. Only fragments of records that cross a block boundary, at most two per
block, are shuffled.
"""

import json
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.joins import can_broadcast
from epitally.operators.csv_records import make_record_splitter
from epitally.session import clone_session
from epitally.sources.outputs import OutputFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEY = ["file_name", "block"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Placeholder for an oversized record, so that it is treated as an unclosed quote.
_UNCLOSED_QUOTE = '"'

_FRAGMENT_SCHEMA = (
    "file_name string, block long, line_no long, is_whole boolean, line_text string"
)
_LAYOUT_SCHEMA = "_width int, _places array<int>"


class CsvBlocks:
    """Block-level reader for the text files at a path. Supports LF and CRLF line endings.

    A record longer than ``longest_record`` bytes is assumed to result from an unclosed quote. This bounds task memory
    when such a quote would otherwise turn the rest of the file into a single record.
    """

    def __init__(self, path: str, work: OutputFolder, longest_record: int) -> None:
        self._longest = longest_record
        # Spark sizes blocks by the available cores. Both passes must see the same blocks, even if an executor is lost.
        # Also cap listing parallelism, or Spark would start one task per sender folder just to list it.
        cores = work.spark.sparkContext.defaultParallelism
        reader = clone_session(
            work.spark,
            {_MIN_PARTITIONS_CONF: cores, _LISTING_PARALLELISM_CONF: 4 * cores},
        ).read
        self._lines = reader.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "binary(value) AS line",
        )
        block_stats_df = work.write_parquet("blocks", self._survey())
        self.headers = block_stats_df.filter("block = 0").selectExpr(
            "file_name", f"{self._as_record('header')} AS header"
        )
        self._blocks = block_stats_df.select(*_BLOCK_KEY)
        self._starts = work.write_parquet(
            "block_starts", _compute_block_starts(block_stats_df)
        )

    def pieces(self, layouts_df: DataFrame, n_columns: int) -> DataFrame:
        """Return ``file_name, block, line_no`` and the ``split_records`` output for every record and header.

        ``layouts_df`` is a materialised table of each file's ``_width`` and ``_places``. ``is_whole`` marks records
        contained in one block. Others are returned as fragments that keep their ``line_text`` for ``stitched`` to
        reassemble.
        """
        max_record_bytes = self._longest
        split_batches, schema = make_record_splitter(
            StructType.fromDDL(f"{_FRAGMENT_SCHEMA}, {_LAYOUT_SCHEMA}"),
            [1] * n_columns,
            keep_blanks=True,
        )

        def extract_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block_batches in _group_by_block(batches):
                first_batch = next(block_batches)
                layout = json.loads(first_batch["layout"][0].as_py())
                for fragments in _iter_block_fragments(
                    chain([first_batch], block_batches), max_record_bytes
                ):
                    yield _add_layout_columns(
                        fragments,
                        layout.get("_width"),
                        layout["_places"],
                        max_record_bytes,
                    )

        # The file's layout is attached to every line, and a JSON string is much faster to copy than an array.
        json_layouts_df = layouts_df.selectExpr(
            "file_name", "to_json(struct(_width, _places)) AS layout"
        )
        if can_broadcast(self._starts) and can_broadcast(layouts_df):
            lines_df = self._lines.join(
                F.broadcast(self._starts), _BLOCK_KEY, "left"
            ).join(F.broadcast(json_layouts_df), "file_name")
        else:
            blocks_df = self._blocks.join(json_layouts_df, "file_name").join(
                self._starts, _BLOCK_KEY, "left"
            )
            numbered_df = self._lines.withColumn(
                "order", F.monotonically_increasing_id()
            ).repartition(*_BLOCK_KEY)
            lines_df = (
                numbered_df.join(blocks_df, _BLOCK_KEY, "left")
                .sortWithinPartitions(*_BLOCK_KEY, "order")
                .drop("order")
            )
        lines_df = lines_df.fillna(
            {"first_line": 1, "open_line": 1, "starts_inside": False}
        )
        return lines_df.mapInArrow(
            lambda batches: split_batches(extract_fragments(batches)), schema
        )

    def stitched(self, fragments_df: DataFrame) -> DataFrame:
        """Reassemble fragments into records with the columns ``file_name, line_no, line_text``."""
        concat_sql = r"array_join(array_sort(collect_list(struct(block, line_text))).line_text, '\n')"
        return (
            fragments_df.groupBy("file_name", "line_no")
            .agg(F.expr(f"IF(count(line_text) = count(*), {concat_sql}, NULL) AS text"))
            .selectExpr(
                "file_name", "line_no", f"{self._as_record('text')} AS line_text"
            )
        )

    def _survey(self) -> DataFrame:
        max_record_bytes = self._longest

        def summarise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if summaries := [
                (*key, *_summarise_block(block_batches, key[1] == 0, max_record_bytes))
                for key, block_batches in _group_by_block(batches)
            ]:
                *stat_columns, headers = zip(*summaries, strict=True)
                yield pa.record_batch(
                    [*map(pa.array, stat_columns), pa.array(headers, pa.binary())],
                    column_names,
                )

        column_names = [
            *_BLOCK_KEY,
            "n_lines",
            "n_quotes",
            "last_even",
            "last_odd",
            "header",
        ]
        schema = ", ".join(
            [
                "file_name string",
                *(f"{name} long" for name in column_names[1:-1]),
                "header binary",
            ]
        )
        return self._lines.mapInArrow(summarise_blocks, schema)

    def _as_record(self, name: str) -> str:
        """Build SQL that strips a record's trailing carriage return and replaces oversized records with a placeholder."""
        bytes_sql = f"binary({name})"
        text_sql = f"string(substring({bytes_sql}, 1, length({bytes_sql}) - int(endswith({bytes_sql}, X'0D'))))"
        return f"IF(length({bytes_sql}) <= {self._longest}, {text_sql}, '{_UNCLOSED_QUOTE}')"


def _compute_block_starts(block_stats_df: DataFrame) -> DataFrame:
    """Compute the initial parser state of every block after a file's first.

    This is its ``first_line``, whether it ``starts_inside`` quotes, and the ``open_line`` where its first record began.
    """
    preceding_window = "OVER (PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        block_stats_df.withColumn(
            "first_line", F.expr(f"1 + coalesce(sum(n_lines) {preceding_window}, 0)")
        )
        .withColumn(
            "starts_inside",
            F.expr(f"coalesce(sum(n_quotes) {preceding_window}, 0) % 2 = 1"),
        )
        .withColumn(
            "last_start",
            F.expr("first_line + nullif(IF(starts_inside, last_odd, last_even), 0)"),
        )
        .selectExpr(
            *_BLOCK_KEY,
            "first_line",
            "starts_inside",
            f"coalesce(max(last_start) {preceding_window}, 1) AS open_line",
        )
        .filter("block > 0")
    )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a task's lines by block, pairing each block key with one or more batches."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _BLOCK_KEY
                )
            )
            offsets = [
                0,
                *(np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1),
                len(batch),
            ]
            yield from (batch[start:stop] for start, stop in pairwise(offsets))

    return groupby(
        slice_batches(),
        lambda batch: tuple(batch[name][0].as_py() for name in _BLOCK_KEY),
    )


def _cumulative_quote_counts(lines: pa.Array, initial_count: int) -> np.ndarray:
    return initial_count + np.cumsum(pc.count_substring(lines, '"').to_numpy())


def _summarise_block(
    batches: Iterable[pa.RecordBatch], in_header: bool, max_record_bytes: int
) -> tuple:
    """Return a block's ``(n_lines, n_quotes, last_even, last_odd, header)``.

    ``last_even`` and ``last_odd`` are the last lines (1-based) that end with an even and an odd cumulative quote count.
    ``header`` is empty if the block has none.
    """
    n_lines, n_quotes, last_by_parity, header = 0, 0, [0, 0], b""
    for batch in batches:
        quote_counts = _cumulative_quote_counts(batch["line"], n_quotes)
        lines_by_parity = [
            np.flatnonzero(quote_counts % 2 == parity) + 1 for parity in (0, 1)
        ]
        last_by_parity = [
            n_lines + int(line_nos[-1]) if len(line_nos) else previous
            for line_nos, previous in zip(lines_by_parity, last_by_parity, strict=True)
        ]
        if in_header:
            header += b"".join(
                line + b"\n"
                for line in batch["line"][
                    : min([*lines_by_parity[0][:1], len(batch)])
                ].to_pylist()
            )
            in_header = (
                not len(lines_by_parity[0]) and len(header) <= max_record_bytes + 1
            )
        n_lines, n_quotes = n_lines + len(batch), int(quote_counts[-1])
    return n_lines, n_quotes, *last_by_parity, header[:-1]


def _iter_block_fragments(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's complete and partial records.

    ``pending`` buffers the lines of the unfinished record, which is emitted with null text if it exceeds the size limit.
    """

    def build_fragments(
        starts: np.ndarray, texts: pa.Array, is_closed: bool
    ) -> pa.RecordBatch:
        is_continuation = in_quotes & (starts == 0)
        key_columns = {
            name: pa.repeat(batch[name][0], len(starts)) for name in _BLOCK_KEY
        }
        line_nos = np.where(
            is_continuation,
            batch["open_line"][0].as_py(),
            batch["first_line"][0].as_py() + n_consumed + starts,
        )
        return pa.record_batch(
            key_columns
            | {
                "line_no": line_nos,
                "is_whole": is_closed & ~is_continuation,
                "text": texts,
            }
        )

    pending, n_consumed = pa.array([], pa.binary()), 0
    for batch in batches:
        in_quotes = n_consumed == 0 and batch["starts_inside"][0].as_py()
        pending = pa.concat_arrays([pending, batch["line"].cast(pa.binary())])
        offsets = np.concatenate(
            [
                [0],
                np.flatnonzero(_cumulative_quote_counts(pending, in_quotes) % 2 == 0)
                + 1,
            ]
        )
        if len(offsets) > 1:
            yield build_fragments(
                offsets[:-1],
                pc.binary_join(pa.ListArray.from_arrays(offsets, pending), b"\n"),
                True,
            )
            pending, n_consumed, in_quotes = (
                pending[offsets[-1] :],
                n_consumed + int(offsets[-1]),
                False,
            )
        if (pc.sum(pc.binary_length(pending)).as_py() or 0) + len(
            pending
        ) - 1 > max_record_bytes:
            yield build_fragments(np.zeros(1, int), pa.nulls(1, pa.binary()), False)
            return
    if len(pending):
        yield build_fragments(
            np.zeros(1, int),
            pa.array([b"\n".join(pending.to_pylist())], pa.binary()),
            False,
        )


def _add_layout_columns(
    fragments: pa.RecordBatch,
    width: int | None,
    positions: list[int | None],
    max_record_bytes: int,
) -> pa.RecordBatch:
    """Prepare one file's fragments for splitting. Partial records get a null width so that their text is preserved."""
    texts = fragments["text"]
    is_whole = fragments["is_whole"]
    has_trailing_cr = pc.and_(is_whole, pc.ends_with(texts, "\r"))
    is_too_long = pc.and_(
        is_whole, pc.greater(pc.binary_length(texts), max_record_bytes)
    )
    if has_trailing_cr.true_count:
        texts = pc.if_else(has_trailing_cr, pc.binary_slice(texts, 0, -1), texts)
    if is_too_long.true_count:
        texts = pc.if_else(is_too_long, _UNCLOSED_QUOTE.encode(), texts)
    return (
        fragments.drop_columns("text")
        .append_column("line_text", texts.view(pa.string()))
        .append_column(
            "_width", pc.if_else(is_whole, pa.scalar(width, pa.int32()), None)
        )
        .append_column(
            "_places",
            pa.repeat(pa.scalar(positions, pa.list_(pa.int32())), len(fragments)),
        )
    )
