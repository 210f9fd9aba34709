"""Data quality checks for a cohort's date validity and column completeness."""

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from epitally.design import FollowUp, Strata
from epitally.functions.columns import (
    column,
    parse_expressions,
    is_string_column,
    get_name_by_index,
    quote_identifier,
    require_columns,
    replace_columns,
)
from epitally.functions.labels import MISSING_VALUE_MARKERS, stratum_label
from epitally.functions.parsing import ISO_DATE, as_date, as_string, parse_date
from epitally.operators.conditions import condition_columns
from epitally.operators.counting import stratum_keys
from epitally.sources.tables import cross_join_values


def find_date_errors(
    cohort: DataFrame, follow_up: FollowUp = FollowUp(), id_col: str = "patient_id"
) -> DataFrame:
    """Return one row per patient and invalid date column.

    ``problem`` is 'missing' for a null or empty follow-up date, 'unreadable' for an unparseable string, 'before_index'
    for follow-up that ends before it starts, and 'after_end' for a condition recorded after follow-up.
    """
    require_columns(cohort, [id_col, *follow_up.columns], "the cohort")
    date_cols = [*follow_up.columns, *condition_columns(cohort)]
    raw_values = F.array(
        *(as_string(cohort, name, follow_up.date_format) for name in date_cols)
    )
    entry_date, exit_date = (
        as_date(cohort, name, follow_up.date_format) for name in follow_up.columns
    )
    problem_sql = """CASE WHEN coalesce(raw_value, '') = '' THEN 'missing'
                      WHEN _day IS NULL THEN 'unreadable'
                      WHEN _position = 1 AND _exit < _entry THEN 'before_index'
                      WHEN _position > 1 AND _day > _exit THEN 'after_end' END"""
    return (
        cohort.withColumns({"_entry": entry_date, "_exit": exit_date})
        .select(
            column(id_col),
            "_entry",
            "_exit",
            F.posexplode(raw_values).alias("_position", "raw_value"),
        )
        .filter(
            "IF(_position < 2, NOT coalesce(_entry <= _exit, false), raw_value <> '')"
        )
        .withColumn("_day", parse_date("raw_value", follow_up.date_format))
        .withColumns(
            {
                "column_name": get_name_by_index(date_cols, "_position"),
                "problem": F.expr(problem_sql),
            }
        )
        .filter("problem IS NOT NULL")
        .selectExpr(quote_identifier(id_col), "column_name", "problem", "raw_value")
        .distinct()
    )


def split_by_follow_up(
    cohort: DataFrame, follow_up: FollowUp = FollowUp()
) -> tuple[DataFrame, DataFrame]:
    """Split the cohort into rows with valid follow-up (dates parsed) and invalid rows (unchanged)."""
    require_columns(cohort, follow_up.columns, "the cohort")
    entry_date, exit_date = (
        as_date(cohort, name, follow_up.date_format) for name in follow_up.columns
    )
    is_valid = (entry_date <= exit_date).eqNullSafe(True)
    return with_typed_dates(cohort.filter(is_valid), follow_up), cohort.filter(
        ~is_valid
    )


def with_typed_dates(cohort: DataFrame, follow_up: FollowUp = FollowUp()) -> DataFrame:
    """Convert the follow-up and condition columns to dates. Unparseable values become null."""
    date_cols = [*follow_up.columns, *condition_columns(cohort)]
    return replace_columns(
        cohort,
        {name: as_date(cohort, name, follow_up.date_format) for name in date_cols},
    )


def unreadable_follow_up(
    cohort: DataFrame, follow_up: FollowUp = FollowUp()
) -> dict[str, int]:
    """Count the non-empty values in each follow-up column that cannot be parsed as dates."""
    counts = cohort.agg(*map(F.count_if, _unparseable_flags(cohort, follow_up))).first()
    return dict(zip(follow_up.columns, counts, strict=True))


def require_parseable_follow_up(
    unparseable_counts: Mapping[str, int], follow_up: FollowUp = FollowUp()
) -> None:
    """Raise ``ValueError`` if any follow-up date failed to parse, which usually indicates a wrong date format."""
    if n_unparseable := sum(unparseable_counts.values()):
        raise ValueError(
            f"{n_unparseable} follow-up date(s) cannot be read as {follow_up.date_format}"
        )


def count_unparseable_by_stratum(
    cohort: DataFrame, strata: Strata, follow_up: FollowUp = FollowUp()
) -> DataFrame:
    """Count each stratum's rows (``n_rows``) and those with an unparseable follow-up date (``n_unreadable``)."""
    entry_unparseable, exit_unparseable = _unparseable_flags(cohort, follow_up)
    counts = cohort.groupBy(*map(column, strata.columns)).agg(
        F.count("*").alias("n_rows"),
        F.count_if(entry_unparseable | exit_unparseable).alias("n_unreadable"),
    )
    return (
        counts.select(*stratum_keys(strata), "n_rows", "n_unreadable")
        .groupBy(*map(column, strata.keys))
        .agg(
            *parse_expressions(
                "sum(n_rows) AS n_rows", "sum(n_unreadable) AS n_unreadable"
            )
        )
    )


class DateParser:
    """Parses string columns into dates and counts parse failures with an ``Observation``, avoiding an extra scan.

    The ``table`` attribute holds the parsed DataFrame. Columns that are missing or not strings are ignored.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], date_format: str = ISO_DATE
    ) -> None:
        self._names = [name for name in columns if is_string_column(df, name)]
        self._observation = Observation()
        self._source = self.table = df
        if self._names:
            non_empty_flags = {
                f"_filled_{i}": F.expr(f"{quote_identifier(name)} <> ''")
                for i, name in enumerate(self._names)
            }
            date_exprs = {name: parse_date(name, date_format) for name in self._names}
            count_exprs = (
                f"count_if({flag} AND {quote_identifier(name)} IS NULL) AS {quote_identifier(name)}"
                for flag, name in zip(non_empty_flags, date_exprs, strict=True)
            )
            parsed = replace_columns(df.withColumns(non_empty_flags), date_exprs)
            self.table = parsed.observe(
                self._observation, *parse_expressions(*count_exprs)
            ).drop(*non_empty_flags)

    def unreadable(self) -> dict[str, int]:
        """Return the parse failure count per column. Call this only after an action on ``table`` has completed."""
        try:
            return self._observation.get if self._names else {}
        except Py4JJavaError:
            # Spark prunes the observation from the plan when its input is known to be empty, so it reports no metrics.
            if not self._source.isEmpty():
                raise
            return dict.fromkeys(self._names, 0)


def count_missing_values(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    missing_markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Count nulls, empty strings and missing-value markers per group and column."""
    require_columns(df, [*group_by, *columns], "the table")
    markers = [marker for marker in missing_markers if marker]

    def build_profile(name: str) -> Column:
        string_value = F.expr(f"CAST({quote_identifier(name)} AS STRING)")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS n_rows"),
            F.count_if(F.isnull(string_value)).alias("n_null"),
            F.count_if(string_value == "").alias("n_empty"),
            F.count_if(string_value.isin(*markers)).alias("n_token"),
        )

    return (
        df.groupBy(*(stratum_label(name).alias(name) for name in group_by))
        .agg(F.array(*map(build_profile, columns)).alias("_profiles"))
        .selectExpr(*map(quote_identifier, group_by), "inline_outer(_profiles)")
        .selectExpr(
            "*", "100D * (n_null + n_empty + n_token) / n_rows AS percent_missing"
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact total (``n_rows``), non-null (``n_filled``) and distinct (``n_distinct``) counts per column."""
    casts_sql = ", ".join(f"string({quote_identifier(name)})" for name in df.columns)
    values = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (_position, _value)"
    ).filter("_value IS NOT NULL")
    counts = values.groupBy("_position", "_value").agg(F.expr("count(*) AS _count"))
    agg_exprs = (
        f"{df.count()}L AS n_rows",
        "coalesce(sum(_count), 0) AS n_filled",
        "count(_value) AS n_distinct",
    )
    return (
        counts.withColumn("column_name", get_name_by_index(df.columns, "_position"))
        .unionByName(
            cross_join_values(df.sparkSession, column_name=df.columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(*parse_expressions(*agg_exprs))
    )


def _unparseable_flags(cohort: DataFrame, follow_up: FollowUp) -> list[Column]:
    require_columns(cohort, follow_up.columns, "the cohort")
    return [
        (column(name).cast("string") != "")
        & F.isnull(as_date(cohort, name, follow_up.date_format))
        for name in follow_up.columns
    ]
