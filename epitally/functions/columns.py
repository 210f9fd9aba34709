"""Helpers to reference and validate columns, including those with colons, dots, spaces or commas in their names."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.expr(quote_identifier(name))


def parse_expressions(*exprs: str) -> list[Column]:
    """Convert each SQL expression to a ``Column``, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expr) for expr in exprs]


def get_name_by_index(names: Iterable[str], index_expr: str) -> Column:
    """Return the name at the zero-based index given by a SQL expression, or null if it is out of range."""
    return F.get(F.lit(list(names)).cast("array<string>"), F.expr(index_expr))


def replace_columns(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Replace the values of existing columns. Unlike ``withColumns``, this preserves their metadata and name casing."""
    replacements = {name.lower(): value for name, value in values.items()}
    return df.select(
        *(
            (
                replacements[field.name.lower()].alias(
                    field.name, metadata=field.metadata
                )
                if field.name.lower() in replacements
                else column(field.name)
            )
            for field in df.schema
        )
    )


def get_column_type(df: DataFrame, name: str) -> DataType | None:
    """Return a column's data type, or None if the column is missing. The lookup is case-insensitive, as in Spark."""
    return next(
        (field.dataType for field in df.schema if field.name.lower() == name.lower()),
        None,
    )


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether the column exists."""
    return get_column_type(df, name) is not None


def is_string_column(df: DataFrame, name: str) -> bool:
    """Return whether the column exists and has string type."""
    return isinstance(get_column_type(df, name), StringType)


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Fail fast if required columns are missing, raising a ValueError that lists them all."""
    missing = [name for name in dict.fromkeys(names) if not has_column(df, name)]
    if missing:
        raise ValueError(f"{description} lacks the column(s) {', '.join(missing)}")
