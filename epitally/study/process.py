"""The process stage: build a single cohort table from the raw extracts.

CSV input is parsed once and pruned to the selected columns. The remaining steps form a single query plan, so patient
rows are read once and written once. Data quality reports on the inputs are written concurrently, alongside the cohort.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.column_choice import ColumnChoice, as_delivered
from epitally.functions.condition_names import (
    group_by_harmonised_name,
    parse_conditions,
)
from epitally.functions.parsing import ISO_DATE
from epitally.operators import conditions, derive, practice_moves, record_link
from epitally.operators.condition_map import resolve_mapped_columns
from epitally.operators.deprivation import link_deprivation
from epitally.operators.quality import DateParser
from epitally.session import run_concurrently
from epitally.sources.delivered import warn_of_unmatched_files
from epitally.sources.extracts import read_extract
from epitally.sources.folders import is_within_folder
from epitally.sources.lookups import read_lookup
from epitally.sources.outputs import OutputFolder
from epitally.sources.tables import Store, materialise, single_row, temporary_tables
from epitally.study.settings import ConditionChoice, Processing, RecordLink

logger = logging.getLogger(__name__)

COHORT = "cohort"
REJECTED_LINES = "rejected_lines"
SELECTED_COLUMNS = "selected_columns"
LINK_COUNTS = "link_counts"
DUPLICATE_IDS = "repeated_ids"
UNPARSEABLE_DATES = "unreadable_dates"

ReportAction = Callable[[], object]


def build_cohort(
    out: OutputFolder, processing: Processing, date_format: str = ISO_DATE
) -> DataFrame:
    """Clean, link and enrich the extracts as configured, then write the cohort and return the written table."""
    deprivation_lookups = [
        read_lookup(out.spark, source) for source in processing.deprivation
    ]
    with temporary_tables(out.spark) as store:
        cohort, report_actions = _union_extracts(out, processing, date_format, store)
        if processing.conditions.map is None:
            cohort = conditions.harmonise_conditions(cohort)
        if processing.hospital:
            cohort = join_linked_records(out, cohort, processing.hospital, store)
        cohort = link_deprivation(
            derive.recode(cohort, processing.recodes), deprivation_lookups
        )
        if processing.quintiles:
            cohort = derive.with_quintile(cohort, processing.quintiles)
        if processing.age_split:
            cohort = derive.with_age_group(cohort, processing.age_split)
        write_cohort = partial(
            write_merged_cohort,
            out,
            cohort,
            processing.merges,
            date_format,
            processing.drop_merged,
        )
        return run_concurrently(out.spark, write_cohort, *report_actions)[0]


def join_linked_records(
    out: OutputFolder, cohort: DataFrame, link: RecordLink, store: Store = materialise
) -> DataFrame:
    """Join external records to the cohort. IDs duplicated on either side are written to a report and left unlinked."""
    records = read_extract(out.spark, link.path, store=store)
    if records.rejected is not None:
        out.write_csv(f"{REJECTED_LINES}_of_linked_records", records.rejected)
    duplicates_df = out.write_parquet(
        DUPLICATE_IDS, record_link.repeated_ids(cohort, records.rows, link.keys)
    )
    if link.strict and not duplicates_df.isEmpty():
        raise ValueError(
            f"the link with {link.path} is not one to one; see the ids in {out.path(DUPLICATE_IDS)}"
        )
    return record_link.link_records(cohort, records.rows, link.keys, duplicates_df)


def write_merged_cohort(
    out: OutputFolder,
    cohort: DataFrame,
    merges: derive.Merges,
    date_format: str = ISO_DATE,
    drop_inputs: bool = True,
) -> DataFrame:
    """Write the cohort with its composite conditions, and report unparseable dates in the merge input columns."""
    parser = DateParser(cohort, derive.get_merge_inputs(merges), date_format)
    written_df = out.write_parquet(
        COHORT,
        derive.merge_earliest_dates(parser.table, merges, date_format, drop_inputs),
    )
    report_unparseable_dates(out, parser.unreadable())
    return written_df


def report_unparseable_dates(
    out: OutputFolder, counts: Mapping[str, int], name: str = UNPARSEABLE_DATES
) -> None:
    """Write the number of unparseable dates per checked column, and log a warning if there are any."""
    if any(counts.values()):
        logger.warning(
            "unreadable dates were taken as absent: %s",
            {column: n for column, n in counts.items() if n},
        )
    if counts:
        stack_args = (
            expr
            for column, n in counts.items()
            for expr in (F.lit(column), F.expr(f"{n:d}L"))
        )
        counts_df = single_row(out.spark).select(
            F.stack(F.lit(len(counts)), *stack_args)
        )
        out.write_csv(name, counts_df.toDF("column_name", "n_unreadable"))


def report_selected_columns(
    out: OutputFolder, selected: DataFrame, name: str = SELECTED_COLUMNS
) -> None:
    """Write the number of condition columns read from each source file, and warn about files with no matches."""
    out.write_csv(name, selected)
    warn_of_unmatched_files(selected)


def _union_extracts(
    out: OutputFolder, processing: Processing, date_format: str, store: Store
) -> tuple[DataFrame, list[ReportAction]]:
    report_actions: list[ReportAction] = []
    choice = processing.conditions

    def read_and_clean(path: str, report_suffix: str = "") -> DataFrame:
        if is_within_folder(out.spark, path, out.path(COHORT)):
            raise ValueError(
                f"writing the cohort to {out.path(COHORT)} would replace its own input {path}"
            )
        df, rejected, selected = read_extract(
            out.spark, path, _build_csv_column_choice(out.spark, processing), store
        )
        if rejected is None:
            return _select_conditions(derive.blanks_to_null(df), choice)
        report_actions.append(
            partial(out.write_csv, REJECTED_LINES + report_suffix, rejected)
        )
        if _has_explicit_conditions(processing):
            return _select_conditions(df, choice)
        if choice.names is not None or choice.map is not None:
            report_actions.append(
                partial(
                    report_selected_columns,
                    out,
                    selected,
                    SELECTED_COLUMNS + report_suffix,
                )
            )
        return df

    if processing.linked is None:
        return read_and_clean(processing.extract), report_actions
    moves = read_lookup(out.spark, processing.linked.moves)
    gold = read_and_clean(processing.linked.gold, "_of_gold")
    aurum = read_and_clean(processing.linked.aurum, "_of_aurum")
    link_counts = practice_moves.link_counts(
        practice_moves.build_move_report(gold, aurum, moves)
    )
    report_actions.append(partial(out.write_csv, LINK_COUNTS, link_counts))
    return practice_moves.link_sources(gold, aurum, moves, date_format), report_actions


def _has_explicit_conditions(processing: Processing) -> bool:
    return bool(parse_conditions(processing.csv_columns or ()))


def _build_csv_column_choice(
    spark: SparkSession, processing: Processing
) -> ColumnChoice:
    """Build the condition column selection for CSV input, which is applied per file before any rows are parsed."""
    choice = processing.conditions
    if _has_explicit_conditions(processing):
        return ColumnChoice.of_columns(processing.csv_columns)
    if choice.map is not None:
        fallback = group_by_harmonised_name if choice.keep_unmapped_files else None
        return ColumnChoice(
            processing.csv_columns,
            naming=partial(_resolve_source_columns, spark, choice),
            fallback=fallback,
        )
    # Linked extracts are harmonised after the union, so both use the same name for each condition.
    return ColumnChoice(
        processing.csv_columns,
        choice.names,
        as_delivered if processing.linked else group_by_harmonised_name,
    )


def _select_conditions(df: DataFrame, choice: ConditionChoice) -> DataFrame:
    """Apply the condition column selection to a DataFrame as a projection."""
    if choice.map is None:
        projected_df = (
            df
            if choice.names is None
            else conditions.select_listed_conditions(df, choice.names)
        )
        return conditions.clean_export_columns(projected_df)
    cleaned_df = conditions.clean_export_columns(df)
    sources = _resolve_source_columns(df.sparkSession, choice, cleaned_df.columns)
    return conditions.coalesce_condition_columns(
        cleaned_df, sources, dropped=conditions.condition_columns(cleaned_df)
    )


def _resolve_source_columns(
    spark: SparkSession, choice: ConditionChoice, columns: Sequence[str]
) -> dict[str, list[str]]:
    sources = resolve_mapped_columns(
        columns, read_lookup(spark, choice.map), choice.names, choice.first_key_only
    )
    if choice.keep_unmatched:
        return {name: sources.get(name, []) for name in choice.names or sources}
    return {
        name: matched_columns
        for name, matched_columns in sources.items()
        if matched_columns
    }
