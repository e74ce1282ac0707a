"""Helpers for comparing Spark and DuckDB results row by row, ignoring row order."""

import math
import os
from collections.abc import Iterator

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.sources.datasets import TABLE_SCHEMAS, table_path


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = table_path(data_dir, table)
        file_glob = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(table)
    return connection


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match, comparing doubles to nine digits."""
    actual = result.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    if actual.columns == expected.columns:
        return
    for actual_row, expected_row in zip(_iter_rows(actual), _iter_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _iter_rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
