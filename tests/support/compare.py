"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from termbook.sources.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    return sort_rows(connect_duckdb(data_dir).sql(sql).fetchall())


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and float rounding error."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, data_dir
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(*values), (
                    data_dir,
                    name,
                    values,
                    expected.slice(index, 1).to_pylist(),
                )


def assert_within_five_sigma(count: float, probabilities: Iterable[float]) -> None:
    """Assert that ``count`` is within five standard deviations (plus 3) of the mean for independent trials."""
    probabilities = list(probabilities)
    stddev = math.sqrt(sum(p * (1 - p) for p in probabilities))
    assert abs(count - sum(probabilities)) <= 5 * stddev + 3, (
        count,
        sum(probabilities),
        stddev,
    )
