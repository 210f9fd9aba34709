"""Identify, select and harmonise the condition columns of an extract.

These operators inspect the schema and then apply a single projection, so Spark can prune the unselected columns.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.design import FollowUp
from epitally.functions import condition_names
from epitally.functions.columns import (
    column,
    is_string_column,
    get_name_by_index,
    quote_identifier,
    require_columns,
)
from epitally.functions.parsing import ISO_DATE, as_date, blank_as_null

logger = logging.getLogger(__name__)

# Column metadata key that tags a condition whose report name has no prefix. It is preserved in Parquet tables.
CONDITION_METADATA_KEY = "epitally.condition"


def condition_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns with the ``bd_`` prefix or condition metadata, in schema order."""
    return [
        field.name
        for field in df.schema
        if condition_names.parse_condition(field.name)
        or field.metadata.get(CONDITION_METADATA_KEY)
    ]


def as_condition(dates: Column, name: str, condition: str | None = None) -> Column:
    """Alias a column and tag it as a condition in its metadata. ``condition`` defaults to ``name``."""
    return dates.alias(name, metadata={CONDITION_METADATA_KEY: condition or name})


def condition_columns_by_name(df: DataFrame) -> dict[str, Column]:
    """Map each condition name to its column. Unlike column names, condition names may differ only by case."""
    condition_by_column = {
        field.name: field.metadata.get(CONDITION_METADATA_KEY, field.name)
        for field in df.schema
    }
    return {condition_by_column[name]: column(name) for name in condition_columns(df)}


def clean_export_columns(extract: DataFrame) -> DataFrame:
    """Drop flag columns and strip export slots from column names, keeping the leftmost column if names collide."""
    source_by_stem: dict[str, str] = {}
    for name in extract.columns:
        if not condition_names.is_flag(name):
            source_by_stem.setdefault(condition_names.get_column_stem(name), name)
    return extract.selectExpr(
        *(
            f"{quote_identifier(name)} AS {quote_identifier(stem)}"
            for stem, name in source_by_stem.items()
        )
    )


def select_listed_conditions(extract: DataFrame, allowlist: Sequence[str]) -> DataFrame:
    """Drop the condition columns that are not in the allowlist. If it matches none of them, keep them all."""
    conditions = condition_names.parse_conditions(extract.columns)
    unlisted = [
        candidate.name
        for candidate in conditions
        if not condition_names.is_listed(candidate, allowlist)
    ]
    if len(unlisted) == len(conditions):
        logger.warning(
            "the list %s matches no condition column; keeping all %d",
            list(allowlist),
            len(conditions),
        )
        return extract
    logger.info(
        "selected %d of %d condition columns",
        len(conditions) - len(unlisted),
        len(conditions),
    )
    return extract.drop(*unlisted)


def harmonise_conditions(extract: DataFrame) -> DataFrame:
    """Coalesce each condition's export columns into one ``bd_`` column, taking the first non-empty value."""
    exported = [
        parsed.name
        for parsed in condition_names.parse_conditions(extract.columns)
        if not parsed.is_harmonised
    ]
    return (
        coalesce_condition_columns(
            extract, condition_names.group_by_harmonised_name(exported), exported
        )
        if exported
        else extract
    )


def coalesce_condition_columns(
    extract: DataFrame, sources: Mapping[str, Sequence[str]], dropped: Sequence[str]
) -> DataFrame:
    """Replace the ``dropped`` columns with one coalesced, tagged condition column per entry in ``sources``."""
    keep_columns = [name for name in extract.columns if name not in dropped]
    lowercase_names = [name.lower() for name in (*keep_columns, *sources)]
    if collisions := [
        name for name in sources if lowercase_names.count(name.lower()) > 1
    ]:
        raise ValueError(
            f"condition names must differ from all other columns in more than case: {collisions}"
        )
    coalesced = (
        as_condition(first_non_empty(extract, columns), name)
        for name, columns in sources.items()
    )
    return extract.select(*map(column, keep_columns), *coalesced)


def first_non_empty(extract: DataFrame, column_names: Sequence[str]) -> Column:
    """Return the first value across the columns that is neither null nor empty."""
    values = [
        blank_as_null(name) if is_string_column(extract, name) else column(name)
        for name in column_names
    ]
    return F.coalesce(*values) if values else F.expr("CAST(NULL AS STRING)")


def resolve_conditions(df: DataFrame, requests: Sequence[str]) -> dict[str, str]:
    """Map each requested condition to its column name. Unresolved requests are logged and skipped."""
    resolved = {
        request: condition_names.resolve_condition_column(request, df.columns)
        for request in requests
    }
    if unresolved := [request for request, name in resolved.items() if name is None]:
        logger.warning(
            "no column found for the requested condition(s) %s", ", ".join(unresolved)
        )
    return {request: name for request, name in resolved.items() if name is not None}


def unpivot_non_empty(
    df: DataFrame,
    keep_columns: Sequence[str],
    values: Mapping[str, Column],
    name_column: str,
    value_column: str,
    keep_unfilled_rows: bool = False,
) -> DataFrame:
    """Unpivot string values into name/value rows, skipping nulls and empty strings.

    With ``keep_unfilled_rows``, a row whose values are all null or empty is kept once, with a null name and value.
    """
    strings = F.array(*values.values()).cast("array<string>")
    entries = F.transform(
        strings, lambda value, index: F.when(value != "", F.struct(index, value))
    )
    unpivot = F.inline_outer if keep_unfilled_rows else F.inline
    return df.select(
        *map(column, keep_columns),
        unpivot(F.array_compact(entries)).alias("_position", value_column),
    ).select(
        *map(column, keep_columns),
        get_name_by_index(values, "_position").alias(name_column),
        column(value_column),
    )


def has_record_flags(
    cohort: DataFrame, date_format: str = ISO_DATE
) -> dict[str, Column]:
    """Return a temporary boolean column per condition, in order, that is true where the condition has a valid date."""
    conditions = enumerate(condition_columns(cohort))
    return {
        f"_has_{i}": F.isnotnull(as_date(cohort, name, date_format))
        for i, name in conditions
    }


def unpivot_condition_events(
    cohort: DataFrame, keep_columns: Sequence[str], date_format: str = ISO_DATE
) -> DataFrame:
    """Unpivot to one row per valid condition date, with ``keep_columns``, ``condition_name`` and ``event_date``."""
    conditions = condition_columns(cohort)
    # Drop unparseable dates with explode, because a filter would make Spark parse every date twice.
    return (
        unpivot_dates(cohort, keep_columns, conditions, date_format)
        .selectExpr(
            "*",
            "explode(IF(_recorded IS NULL, array(), array(_recorded))) AS event_date",
        )
        .select(
            *map(column, keep_columns),
            get_name_by_index(conditions, "_condition - 1").alias("condition_name"),
            "event_date",
        )
    )


def unpivot_dates(
    cohort: DataFrame,
    keep_columns: Sequence[str],
    conditions: Sequence[str],
    date_format: str,
    predicate: str = "true",
) -> DataFrame:
    """Unpivot each row into a baseline row (``_condition`` 0) and one row per non-empty condition.

    Conditions are numbered from 1, with dates in ``_recorded``. Rows failing the SQL ``predicate`` get only a baseline.
    """
    all_strings = bool(conditions) and all(
        is_string_column(cohort, name) for name in conditions
    )
    if not all_strings:
        cohort = cohort.withColumns(
            {name: as_date(cohort, name, date_format) for name in conditions}
        )
    # Parse strings after unpivoting, so only non-empty values are parsed and the plan has a single parser. The array is
    # never empty; posexplode_outer only stops Spark from building it a second time to check for that.
    values_sql = ", ".join(["NULL", *map(quote_identifier, conditions)])
    records = (
        cohort.selectExpr(
            *map(quote_identifier, keep_columns),
            f"IF({predicate}, array({values_sql}), array(NULL)) AS _values",
        )
        .selectExpr(
            *map(quote_identifier, keep_columns),
            "posexplode_outer(_values) AS (_condition, _recorded)",
        )
        .filter(
            "_condition = 0 OR "
            + ("_recorded <> ''" if all_strings else "_recorded IS NOT NULL")
        )
    )
    return records.withColumn("_recorded", as_date(records, "_recorded", date_format))


def get_first_records(
    cohort: DataFrame, follow_up: FollowUp = FollowUp(), id_column: str = "patient_id"
) -> DataFrame:
    """Return one row per patient and recorded condition, with the event date and its timing relative to the index date.

    Deduplication runs after unpivoting, so only a few narrow rows per patient are shuffled.
    """
    require_columns(cohort, [id_column, follow_up.index_column], "the cohort")
    with_entry_date = cohort.withColumn(
        "_entry", as_date(cohort, follow_up.index_column, follow_up.date_format)
    )
    return (
        unpivot_condition_events(
            with_entry_date, [id_column, "_entry"], follow_up.date_format
        )
        .distinct()
        .selectExpr(
            quote_identifier(id_column),
            "condition_name",
            "event_date",
            "CASE WHEN event_date <= _entry THEN 'prevalent' WHEN event_date > _entry THEN 'incident' END AS timing",
            "datediff(event_date, _entry) AS days_from_index",
        )
    )
