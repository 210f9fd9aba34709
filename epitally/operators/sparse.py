"""Sparse cohort format: one array of each patient's recorded conditions instead of one column per condition.

A patient typically has about a dozen of some hundred conditions. Counting from this format reads only those entries,
needs no date parsing, and uses the same query plan for any number of conditions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.design import FollowUp
from epitally.functions.columns import (
    is_string_column,
    quote_identifier,
    replace_columns,
)
from epitally.functions.parsing import as_date, parse_date_sql
from epitally.operators.conditions import condition_columns

RECORDS_COLUMN = "condition_records"

# Column metadata key for the list of condition names, which records reference by index. Preserved in Parquet tables.
_NAMES_METADATA_KEY = "epitally.condition_names"


def to_sparse(cohort: DataFrame, follow_up: FollowUp = FollowUp()) -> DataFrame:
    """Convert to sparse format, with parsed follow-up dates and a (condition, recorded) struct per parseable record."""
    conditions = condition_columns(cohort)
    all_strings = all(is_string_column(cohort, name) for name in conditions)
    date_columns = (
        follow_up.columns if all_strings else [*follow_up.columns, *conditions]
    )
    cohort = replace_columns(
        cohort,
        {name: as_date(cohort, name, follow_up.date_format) for name in date_columns},
    )
    array_sql = f"CAST(array({', '.join(map(quote_identifier, conditions))}) AS ARRAY<{'STRING' if all_strings else 'DATE'}>)"
    value_sql = "get(_values, place)"
    is_populated = f"{value_sql} != ''" if all_strings else f"{value_sql} IS NOT NULL"
    date_sql = (
        parse_date_sql(value_sql, follow_up.date_format) if all_strings else value_sql
    )
    indices_sql = f"filter(sequence(0, {len(conditions)}), place -> {is_populated})"
    records_sql = f"""filter(transform({indices_sql}, place -> struct(place AS condition, {date_sql} AS recorded)),
                         record -> record.recorded IS NOT NULL)"""
    with_values = cohort.withColumn("_values", F.expr(array_sql)).drop(*conditions)
    return with_values.select(
        "*",
        F.expr(records_sql).alias(
            RECORDS_COLUMN, metadata={_NAMES_METADATA_KEY: conditions}
        ),
    ).drop("_values")


def is_sparse(df: DataFrame) -> bool:
    """Return whether the DataFrame is in the format produced by ``to_sparse``."""
    return (
        RECORDS_COLUMN in df.columns
        and _NAMES_METADATA_KEY in df.schema[RECORDS_COLUMN].metadata
    )


def sparse_conditions(df: DataFrame) -> list[str]:
    """Return the original wide-format condition column names from the column metadata."""
    return list(df.schema[RECORDS_COLUMN].metadata[_NAMES_METADATA_KEY])


def unpivot_records(
    df: DataFrame, id_columns: Sequence[str], conditions: Sequence[str], predicate: str
) -> DataFrame:
    """Unpivot a sparse cohort to long format, matching the output of ``unpivot_dates`` for a wide cohort."""
    stored_names = [name.lower() for name in sparse_conditions(df)]
    if missing := [name for name in conditions if name.lower() not in stored_names]:
        raise ValueError(f"the cohort lacks the column(s) {', '.join(missing)}")
    index_by_name = {name.lower(): index for index, name in enumerate(conditions, 1)}
    lookup_sql = ", ".join(
        ["0", *(str(index_by_name.get(name, -1)) for name in stored_names)]
    )
    records_sql = f"array_prepend(IF({predicate}, {RECORDS_COLUMN}, array()), struct(-1 AS condition, date(NULL) AS recorded))"
    return (
        df.selectExpr(
            *map(quote_identifier, id_columns),
            f"inline_outer({records_sql}) AS (_place, _recorded)",
        )
        .selectExpr(
            *map(quote_identifier, id_columns),
            f"get(array({lookup_sql}), _place + 1) AS _condition",
            "_recorded",
        )
        .filter("_condition >= 0")
    )
