"""Link GOLD and Aurum extracts without double-counting patients of practices that migrated from GOLD to Aurum."""

from pyspark.sql import DataFrame

from epitally.functions.columns import (
    column,
    get_column_type,
    parse_expressions,
    require_columns,
    replace_columns,
)
from epitally.functions.parsing import ISO_DATE, as_string
from epitally.joins import join_lookup, get_last_record_per_key

# Practice IDs have this prefix in extracts but not in lookup files.
PRACTICE_PREFIX = "p"


def get_practice_mapping(moves: DataFrame) -> DataFrame:
    """Map each migrated practice's ``gold_practice_id`` to the ``aurum_practice_id`` in its last lookup record."""
    require_columns(
        moves, ["line_no", "gold_pracid", "aurum_pracid"], "the list of moved practices"
    )
    return get_last_record_per_key(moves, "gold_pracid", ["aurum_pracid"]).selectExpr(
        f"'{PRACTICE_PREFIX}' || gold_pracid AS gold_practice_id",
        f"'{PRACTICE_PREFIX}' || aurum_pracid AS aurum_practice_id",
    )


def find_superseded_practices(aurum: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the ``practice_id`` of every GOLD practice whose successor has patients in the Aurum extract."""
    aurum_practices = aurum.selectExpr("practice_id AS aurum_practice_id").distinct()
    superseded = get_practice_mapping(moves).join(
        aurum_practices, "aurum_practice_id", "left_semi"
    )
    return superseded.selectExpr("gold_practice_id AS practice_id")


def exclude_practices(extract: DataFrame, practices: DataFrame) -> DataFrame:
    """Remove the given practices' rows from the extract. Rows with a null ``practice_id`` are kept."""
    return join_lookup(extract, practices, ["practice_id"], "left_anti")


def union_sources(
    gold: DataFrame, aurum: DataFrame, date_format: str = ISO_DATE
) -> DataFrame:
    """Union both extracts, tagging each row with its ``source_name``. Aurum columns come first.

    Columns with mismatched types, e.g. when only one extract is CSV, are cast to string so that no values are lost.
    """
    mismatched_cols = [
        field.name
        for field in aurum.schema
        if get_column_type(gold, field.name) not in (None, field.dataType)
    ]

    def prepare_source(source_name: str, extract: DataFrame) -> DataFrame:
        if mismatched_cols:
            extract = replace_columns(
                extract,
                {
                    name: as_string(extract, name, date_format)
                    for name in mismatched_cols
                },
            )
        return extract.selectExpr(f"'{source_name}' AS source_name", "*")

    combined = prepare_source("aurum", aurum).unionByName(
        prepare_source("gold", gold), allowMissingColumns=True
    )
    # A union keeps only the left side's column metadata. Restore GOLD's, since it marks conditions with a report name.
    for field in gold.schema:
        if field.metadata and get_column_type(aurum, field.name) is None:
            combined = combined.withColumn(
                field.name,
                column(field.name).alias(field.name, metadata=field.metadata),
            )
    return combined


def link_sources(
    gold: DataFrame, aurum: DataFrame, moves: DataFrame, date_format: str = ISO_DATE
) -> DataFrame:
    """Union both extracts, taking a migrated practice's patients from Aurum only."""
    return union_sources(
        exclude_practices(gold, find_superseded_practices(aurum, moves)),
        aurum,
        date_format,
    )


def build_move_report(gold: DataFrame, aurum: DataFrame, moves: DataFrame) -> DataFrame:
    """Report each migrated practice's patient count in both systems, and whether linking drops its GOLD rows."""
    report = get_practice_mapping(moves)
    for system, extract in (("gold", gold), ("aurum", aurum)):
        patient_counts = (
            extract.groupBy("practice_id")
            .count()
            .toDF(f"{system}_practice_id", f"n_{system}")
        )
        report = report.join(patient_counts, f"{system}_practice_id", "left")
    return report.fillna(0, ["n_gold", "n_aurum"]).selectExpr(
        "gold_practice_id",
        "aurum_practice_id",
        "n_gold",
        "n_aurum",
        "n_gold > 0 AND n_aurum > 0 AS dropped",
    )


def link_counts(report: DataFrame) -> DataFrame:
    """Aggregate ``build_move_report`` output to one row counting practices in each system, in both and in neither."""
    return report.agg(
        *parse_expressions(
            "count_if(n_gold > 0) AS n_mapped_gold",
            "count(DISTINCT IF(n_aurum > 0, aurum_practice_id, NULL)) AS n_mapped_aurum",
            "count_if(n_gold > 0 AND n_aurum > 0) AS n_both",
            "count_if(n_gold > 0 AND n_aurum = 0) AS n_gold_only",
            "count_if(n_gold = 0 AND n_aurum > 0) AS n_aurum_only",
            "count_if(n_gold = 0 AND n_aurum = 0) AS n_neither",
        )
    )
