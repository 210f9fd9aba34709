"""One-to-one linkage of external records, such as hospital data, to a cohort."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import (
    parse_expressions,
    has_column,
    is_string_column,
    quote_identifier,
    require_columns,
)
from epitally.joins import join_by_id


@dataclass(frozen=True)
class LinkKeys:
    """The patient id column used as the join key on each side."""

    cohort: str = "patient_id"
    records: str = "patid"


def repeated_ids(
    cohort: DataFrame, records: DataFrame, keys: LinkKeys = LinkKeys()
) -> DataFrame:
    """Return each ``link_id`` duplicated on either side, with ``n_cohort`` and ``n_records``. Reads only the keys."""
    cohort_key, record_key = _join_key_exprs(cohort, records, keys)
    return (
        cohort.selectExpr(f"{cohort_key} AS link_id", "true AS in_cohort")
        .unionByName(
            records.selectExpr(f"{record_key} AS link_id", "false AS in_cohort")
        )
        .filter("link_id IS NOT NULL")
        .groupBy("link_id")
        .agg(
            *parse_expressions(
                "count_if(in_cohort) AS n_cohort",
                "count_if(NOT in_cohort) AS n_records",
            )
        )
        .filter("n_cohort > 1 OR n_records > 1")
    )


def link_records(
    cohort: DataFrame,
    records: DataFrame,
    keys: LinkKeys = LinkKeys(),
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Left join records to the cohort without duplicating cohort rows, and add ``link_status``.

    The status is 'linked' for one matching record, 'none' for no match and 'ambiguous' for several. Record columns are
    null unless the row is 'linked'. If the cohort may have duplicate ids, pass the result of ``repeated_ids`` as
    ``repeats``, so that rows matching the same record are also marked 'ambiguous'. Records are aggregated to one row
    per id before the join, so hot keys do not cause skew.
    """
    cohort_key, record_key = _join_key_exprs(cohort, records, keys)
    record_columns = [
        name for name in records.columns if name.lower() != keys.records.lower()
    ]
    if collisions := [
        name for name in [*record_columns, "link_status"] if has_column(cohort, name)
    ]:
        raise ValueError(
            f"the cohort already has the column(s) {', '.join(collisions)}"
        )

    quoted_columns = [quote_identifier(name) for name in record_columns]
    candidates = records.selectExpr(f"{record_key} AS _link_id", *quoted_columns)
    if repeats is not None:
        ambiguous_ids = repeats.filter("n_cohort > 1 AND n_records > 0").selectExpr(
            "link_id AS _link_id"
        )
        candidates = candidates.unionByName(ambiguous_ids, allowMissingColumns=True)
    records_by_id = candidates.groupBy("_link_id").agg(
        *parse_expressions(
            "IF(count(*) = 1, 'linked', 'ambiguous') AS link_status",
            *(
                f"IF(count(*) = 1, first({name}), NULL) AS {name}"
                for name in quoted_columns
            ),
        )
    )
    linked = join_by_id(cohort, records_by_id, F.expr(cohort_key), F.col("_link_id"))
    return linked.drop("_link_id").fillna("none", ["link_status"])


def find_key_violations(
    gold: DataFrame, aurum: DataFrame, records: DataFrame, keys: LinkKeys = LinkKeys()
) -> DataFrame:
    """Return ids that violate a one-to-one join to the union of both extracts, with their distinct record counts."""
    cohort_key = quote_identifier(keys.cohort)
    record_key = quote_identifier(keys.records)
    distinct_records = records.groupBy(*map(quote_identifier, records.columns)).agg(
        F.expr("count(*) AS _copies")
    )
    count_columns = ("n_gold", "n_aurum", "n_hospital", "n_hospital_versions")
    return (
        distinct_records.selectExpr(
            f"{record_key} AS {cohort_key}",
            "_copies AS n_hospital",
            "1 AS n_hospital_versions",
        )
        .unionByName(
            gold.selectExpr(cohort_key, "1 AS n_gold"), allowMissingColumns=True
        )
        .unionByName(
            aurum.selectExpr(cohort_key, "1 AS n_aurum"), allowMissingColumns=True
        )
        .groupBy(cohort_key)
        .agg(
            *parse_expressions(
                *(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns)
            )
        )
        .filter("n_gold + n_aurum > 1 OR n_hospital > 1")
    )


def _join_key_exprs(
    cohort: DataFrame, records: DataFrame, keys: LinkKeys
) -> tuple[str, str]:
    """Return SQL for both join keys. If either is a string (as from CSV), compare as strings to avoid cast errors."""
    require_columns(cohort, [keys.cohort], "the cohort")
    require_columns(records, [keys.records], "the linked table")
    if is_string_column(cohort, keys.cohort) or is_string_column(records, keys.records):
        return (
            f"string({quote_identifier(keys.cohort)})",
            f"string({quote_identifier(keys.records)})",
        )
    return quote_identifier(keys.cohort), quote_identifier(keys.records)
