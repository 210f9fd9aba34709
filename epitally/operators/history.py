"""Cohort history as a type 2 slowly changing dimension (SCD), with a validity interval for each patient version.

An update takes effect on its ``received_at`` date. On any day, the current version is the latest one, by the ordering
in ``versions``, of those received so far. Versions that were never current are discarded, since further updates cannot
make them current. The history is therefore the only state needed to merge more updates, and merging is idempotent and
order-independent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import (
    parse_expressions,
    quote_identifier,
    require_columns,
)
from epitally.operators.versions import NEWEST_FIRST, PATIENT, deduplicate_patients

_VERSION_METADATA_COLUMNS = (
    "version_no",
    "update_id",
    "withdrawn",
    "valid_from",
    "valid_to",
    "recorded_at",
)


def build_initial_history(cohort: DataFrame) -> DataFrame:
    """Build the initial history: one version per patient, with an unbounded validity interval."""
    defaults = (
        "1",
        "bigint(NULL)",
        "false",
        "date(NULL)",
        "date(NULL)",
        "CAST(NULL AS TIMESTAMP_NTZ)",
    )
    metadata_exprs = (
        f"{value} AS {name}"
        for value, name in zip(defaults, _VERSION_METADATA_COLUMNS, strict=True)
    )
    return deduplicate_patients(cohort).selectExpr(
        PATIENT, *metadata_exprs, *_attribute_columns(cohort.columns)
    )


def latest_daily_updates(updates: DataFrame, cohort_cols: Sequence[str]) -> DataFrame:
    """Return the latest update per patient and day. The attributes in ``cohort_cols`` are null for withdrawals.

    Superseded updates are dropped before the shuffle, which limits a heavily updated patient to one row per day.
    """
    require_columns(
        updates,
        ["update_id", "recorded_at", "received_at", "withdrawn", *cohort_cols],
        "the table of updates",
    )
    versions = updates.selectExpr(
        PATIENT,
        "update_id",
        "withdrawn",
        "date(received_at) AS valid_from",
        "CAST(recorded_at AS TIMESTAMP_NTZ) AS recorded_at",
        *(
            f"IF(withdrawn, NULL, {name}) AS {name}"
            for name in _attribute_columns(cohort_cols)
        ),
    )
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {PATIENT}, valid_from ORDER BY {NEWEST_FIRST})"
    )
    return versions.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def extend(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge the output of ``latest_daily_updates`` into the history.

    A version is kept only if it is newer than every other version received on or before its ``valid_from`` date.
    """
    window = f"PARTITION BY {PATIENT} ORDER BY valid_from, {NEWEST_FIRST}"
    version_key = "struct(recorded_at, update_id)"
    max_prior_key = F.expr(
        f"max({version_key}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        history.drop("version_no", "valid_to")
        .unionByName(arrived)
        .withColumn("_to_beat", max_prior_key)
        .filter(f"_to_beat IS NULL OR {version_key} > _to_beat")
        .selectExpr(
            "*",
            f"row_number() OVER ({window}) AS version_no",
            f"lead(valid_from) OVER ({window}) AS valid_to",
        )
        .selectExpr(*map(quote_identifier, history.columns))
    )


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return a snapshot of the cohort at the end of ``as_of_date``, excluding withdrawn patients."""
    return history.filter(f"{_as_of_predicate(as_of_date)} AND NOT withdrawn").drop(
        *_VERSION_METADATA_COLUMNS
    )


def changes_between(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Diff the ``as_of`` snapshots for two dates, to help explain why a rate has changed.

    A patient's ``change`` is 'added', 'withdrawn' or 'corrected', and corrections list their ``changed_columns``.
    Patients with the same values on both dates are omitted, regardless of intermediate changes. Versions current on
    both dates are filtered out at the scan, so at most two rows per changed patient are shuffled.
    """
    if end_date < start_date:
        raise ValueError(f"the later day, {end_date}, lies before {start_date}")
    attribute_cols = sorted(
        name
        for name in history.columns
        if name.lower() not in (PATIENT, *_VERSION_METADATA_COLUMNS)
    )
    values = f"struct({', '.join(map(quote_identifier, attribute_cols))})"
    is_old = _as_of_predicate(start_date)
    is_new = _as_of_predicate(end_date)
    changed_names = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in attribute_cols
    )
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'corrected' END"
    )
    return (
        history.filter(f"({is_old}) != ({is_new}) AND NOT withdrawn")
        .groupBy(PATIENT)
        .agg(
            *parse_expressions(
                f"first({values}) FILTER (WHERE {is_old}) old",
                f"first({values}) FILTER (WHERE {is_new}) new",
            )
        )
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns",
            F.when(change_type == "corrected", F.concat_ws(", ", *changed_names)),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
        .drop("old", "new")
    )


def _as_of_predicate(day: date) -> str:
    return f"(valid_from IS NULL OR valid_from <= DATE '{day}') AND (valid_to IS NULL OR valid_to > DATE '{day}')"


def _attribute_columns(columns: Sequence[str]) -> list[str]:
    return [quote_identifier(name) for name in columns if name.lower() != PATIENT]
