"""Read a prepared cohort, and ingest cohort CSV files from multiple providers into a single table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from epitally.design import FollowUp
from epitally.functions.columns import column, has_column
from epitally.functions.parsing import blank_as_null
from epitally.sources import tables
from epitally.sources.folders import is_within_folder
from epitally.sources.gathered import CsvIngestResult, ingest_csv
from epitally.sources.outputs import OutputFolder, temporary_folder
from epitally.study.process import COHORT

logger = logging.getLogger(__name__)

REJECTED_FILES = "refused_files"


class StoredCohort:
    """Cohort ``rows`` read from Parquet, or from CSV files via ``ingest_csv``. Other formats are rejected."""

    def __init__(self, path: str, work: OutputFolder) -> None:
        is_csv = tables.detect_table_format(work.spark, path) == tables.CSV
        self._files = ingest_csv(path, work) if is_csv else None
        self.rows = self._files.rows if is_csv else work.spark.read.parquet(path)

    def check_files(self, out: OutputFolder, follow_up: FollowUp) -> None:
        """Validate CSV input with the module-level ``check_files``. This is a no-op for Parquet."""
        if self._files:
            check_files(out, self._files, follow_up)


def check_files(
    out: OutputFolder, ingested: CsvIngestResult, follow_up: FollowUp
) -> None:
    """Validate ingested files and write a report of each rejected file's name, first malformed line and reason.

    Raises an error naming the file, before anything is written, if a file is missing a follow-up column, or if it is
    malformed and either the follow-up is ``strict`` or there are no valid files.
    """
    ingested.require_columns(follow_up.columns)
    if error_summary := ingested.damage():
        if follow_up.strict or not ingested.rows.columns:
            raise ValueError(error_summary)
        logger.warning(
            "%s. They are left out, and listed in %s",
            error_summary,
            out.path(REJECTED_FILES),
        )
    out.write_csv(REJECTED_FILES, ingested.refused)


def ingest_cohort(
    out: OutputFolder,
    path: str,
    schema: StructType | None = None,
    follow_up: FollowUp = FollowUp(),
) -> DataFrame:
    """Ingest the valid CSV files at ``path`` into the Parquet cohort table in ``out``, and return the stored copy.

    The cohort conforms to ``schema`` if given; otherwise all columns are kept as strings. See ``check_files`` for how
    invalid files are handled.
    """
    tables.require_path(out.spark, path, "the delivery")
    if is_within_folder(out.spark, path, out.path(COHORT)):
        raise ValueError(
            f"writing the cohort to {out.path(COHORT)} would replace its own input {path}"
        )
    with temporary_folder(out.spark) as work:
        ingested = ingest_csv(path, work)
        check_files(out, ingested, follow_up)

        def cast_field(field: StructField) -> Column:
            read_column = column if field.dataType == StringType() else blank_as_null
            raw_value = (
                read_column(field.name)
                if has_column(ingested.rows, field.name)
                else F.lit(None)
            )
            return raw_value.cast(field.dataType).alias(field.name)

        return out.write_parquet(
            COHORT,
            ingested.rows.select(*map(cast_field, schema)) if schema else ingested.rows,
        )
