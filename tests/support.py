"""Test helpers for building and comparing small tables and running DuckDB queries over a data directory."""

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_table(schema: str, values: Sequence) -> pa.Table:
    """Build an Arrow table from tuples, or from scalars for a single-column schema."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(fields.names, value if len(fields) > 1 else [value], strict=True))
        for value in values
    ]
    return pa.Table.from_pylist(records, fields)


def table(spark: SparkSession, schema: str, values: Sequence) -> DataFrame:
    """Build a DataFrame from a DDL schema and values using ``arrow_table``."""
    return spark.createDataFrame(arrow_table(schema, values))


def evaluate(
    spark: SparkSession, expression: Column, schema: str, values: Sequence
) -> list:
    """Evaluate a column expression for each input row and return the results in order."""
    return [row[0] for row in table(spark, schema, values).select(expression).collect()]


def approx_list(values: Sequence[float | None], tolerance: float) -> list:
    """Wrap each value in ``pytest.approx`` with a relative tolerance. None matches only None."""
    return [
        None if value is None else pytest.approx(value, rel=tolerance, abs=0)
        for value in values
    ]


def read_csv_rows(csv_dir: str | Path) -> list[list[str]]:
    """Read the rows of all CSV files in a directory in file name order, independently of Spark."""
    records = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.reader(file)
    return records


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by the relative tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        left, right = actual[name].to_pylist(), expected[name].to_pylist()
        is_equal = np.array(
            [a == b for a, b in zip(left, right, strict=True)], dtype=bool
        )
        if name in float_columns:
            is_close = np.isclose(
                np.array(left, float),
                np.array(right, float),
                tolerance,
                1e-12,
                equal_nan=True,
            )
            is_equal |= is_close & (
                np.array(actual[name].is_null(), bool)
                == np.array(expected[name].is_null(), bool)
            )
        if not is_equal.all():
            mismatch_index = int(np.argmin(is_equal))
            actual_row, expected_row = (
                data.slice(mismatch_index, 1).to_pylist()[0]
                for data in (actual, expected)
            )
            raise AssertionError(
                f"{np.count_nonzero(~is_equal)} value(s) of {name} differ, first\n{actual_row}\n{expected_row}"
            )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    records = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
