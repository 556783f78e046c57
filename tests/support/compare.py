"""Helpers for comparing query results against DuckDB reference queries."""

from __future__ import annotations

import math
import re
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firegrid.schemas import TABLE_SCHEMAS
from firegrid.sources.files import table_path
from firegrid.sql_files import load_duckdb_sql

_NUMBER_PATTERN = re.compile(r"(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)")


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(_normalize_schema(table.schema)).to_pylist()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query's DuckDB reference SQL against ``data_dir``."""
    return run_duckdb_sql(load_duckdb_sql(query_name), data_dir)


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order.

    Floats and numbers embedded in WKT or JSON are compared with a tolerance.
    """
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    actual_rows, expected_rows = (
        sorted(
            (_normalize_value(list(row.values())) for row in records(table)),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (len(actual_rows), mismatches[:1]) == (len(expected_rows), [])


def _normalize_schema(schema: pa.Schema) -> pa.Schema:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_list(dtype):
            return pa.list_(normalize_type(dtype.value_type))
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    return pa.schema([(field.name, normalize_type(field.type)) for field in schema])


def _normalize_value(value):
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, str) and value.startswith(("POLYGON", "MULTIPOLYGON", '{"')):
        return [
            float(part) if i % 2 else part
            for i, part in enumerate(_NUMBER_PATTERN.split(value))
        ]
    return value.isoformat() if isinstance(value, datetime) else value


def _sort_key(row: list) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    return a == b
