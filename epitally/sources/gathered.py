"""Ingest CSV files into one table, where each file has its own header and some may be malformed.

Quoted values may span lines, so record boundaries cannot be determined after a stray quote. A malformed file is
therefore rejected entirely and reported by name, while all other files are read losslessly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import quote_identifier
from epitally.functions.csv_fields import parse_header
from epitally.joins import join_lookup
from epitally.operators.csv_records import BAD_QUOTE, EMPTY_LINE, split_records
from epitally.sources.csv_blocks import CsvBlocks
from epitally.sources.outputs import OutputFolder

MAX_RECORD_BYTES = 16 << 20
DUPLICATE_COLUMN_REASON = "a column is named twice"

# Column names are collected to the driver to build the schema. Exceeding this limit means data was parsed as headers.
MAX_COLUMNS = 20_000


@dataclass(frozen=True)
class CsvIngestResult:
    """The ``rows`` of the valid files as strings, and the ``refused`` files with the first error in each."""

    rows: DataFrame
    refused: DataFrame
    headers: DataFrame

    def require_columns(self, names: Sequence[str]) -> None:
        """Raise an error naming the first file whose header is parseable but lacks a required column."""
        missing_columns = F.array_except(
            F.lit([name.lower() for name in names]), "keys"
        ).alias("absent")
        invalid_file = (
            self.headers.select("file_name", missing_columns)
            .filter("size(absent) > 0")
            .orderBy("file_name")
            .first()
        )
        if invalid_file:
            raise ValueError(
                f"{invalid_file.file_name} lacks the column(s) {', '.join(invalid_file.absent)}"
            )

    def damage(self) -> str | None:
        """Return a message with the number of rejected files and the first error, or None if there are none."""
        n_files, first_error = self.refused.selectExpr(
            "count(*)", "min(struct(*))"
        ).first()
        return (
            first_error
            and f"{n_files} file(s) are damaged, such as {first_error[0]} in line {first_error[1]}: {first_error[2]}"
        )


def ingest_csv(
    path: str, work_folder: OutputFolder, longest_record: int = MAX_RECORD_BYTES
) -> CsvIngestResult:
    """Read every file at the path using its own header. The result depends on intermediate tables in ``work_folder``.

    Columns are matched case-insensitively by trimmed name, and columns missing from a file are null for its rows. An
    empty field is null, or the empty string if quoted. Blank lines are skipped. A file is rejected if it has a stray or
    unclosed quote, a record whose field count differs from the header's, or a duplicate column name.
    """
    blocks = CsvBlocks(path, work_folder, longest_record)
    parsed_headers_df = blocks.headers.select(
        "file_name", parse_header("header").alias("names")
    )
    work_folder.write_parquet(
        "headers",
        parsed_headers_df.withColumn(
            "keys", F.expr("transform(names, name -> lower(name))")
        ),
    )
    headers_df = work_folder.read_parquet("headers")
    columns = _columns(headers_df)
    positions = F.transform(
        F.lit(list(columns)).cast("array<string>"),
        lambda key: F.array_position("keys", key) - 1,
    )
    layouts_df = headers_df.withColumns(
        {"_width": F.array_size("keys"), "_places": positions.cast("array<int>")}
    )
    layouts_df = work_folder.write_parquet("layouts", layouts_df.drop("names", "keys"))

    work_folder.write_parquet("pieces", blocks.pieces(layouts_df, len(columns)))
    fragments_df = work_folder.read_parquet("pieces")
    cross_block_df = join_lookup(
        blocks.stitched(fragments_df.filter("NOT is_whole")),
        layouts_df,
        ["file_name"],
        "inner",
    )
    cross_block_df = work_folder.write_parquet(
        "crossing", split_records(cross_block_df, [1] * len(columns), keep_blanks=True)
    )
    records_df = (
        fragments_df.filter("is_whole")
        .drop("block", "is_whole")
        .unionByName(cross_block_df)
    )

    rejected_files_df = work_folder.write_parquet(
        "refused", _find_first_errors(headers_df, records_df)
    )
    valid_df = join_lookup(
        records_df.filter("line_no > 1 AND reason IS NULL"),
        rejected_files_df,
        ["file_name"],
        "left_anti",
    )
    output_columns = _columns(
        headers_df.join(rejected_files_df, "file_name", "left_anti")
    )
    output_df = valid_df.selectExpr(
        *(
            f"_{i} AS {quote_identifier(output_columns[key])}"
            for i, key in enumerate(columns)
            if key in output_columns
        )
    )
    return CsvIngestResult(output_df, rejected_files_df, headers_df)


def _columns(headers_df: DataFrame) -> dict[str, str]:
    """Map lowercase column names to their original spelling, taking order and spelling from the first file with each."""
    first_occurrences = (
        headers_df.selectExpr("file_name", "posexplode(names) AS (place, name)")
        .filter("name != ''")
        .groupBy(F.lower("name"))
        .agg(F.expr("min(struct(file_name, place, name))"))
        .take(MAX_COLUMNS + 1)
    )
    if len(first_occurrences) > MAX_COLUMNS:
        raise ValueError(
            f"the files' headers name more than {MAX_COLUMNS} different columns"
        )
    return {
        key: occurrence.name
        for key, occurrence in sorted(first_occurrences, key=lambda row: row[1])
    }


def _find_first_errors(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    names_sql = "array_remove(keys, '')"
    header_error_sql = f"""CASE WHEN keys IS NULL THEN '{BAD_QUOTE}'
                         WHEN size(array_distinct({names_sql})) < size({names_sql}) THEN '{DUPLICATE_COLUMN_REASON}' END"""
    return (
        records_df.select("file_name", "line_no", "reason")
        .union(headers_df.selectExpr("file_name", "1", header_error_sql))
        .filter(f"reason != '{EMPTY_LINE}'")
        .groupBy("file_name")
        .agg(F.expr("min(struct(line_no, reason)) AS first"))
        .select("file_name", "first.*")
    )
