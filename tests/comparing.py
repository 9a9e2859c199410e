"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from pathlib import Path
from urllib.parse import urlparse

import duckdb

from tallyhouse.sources.datasets import LAYOUTS, input_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _sort_key(row):
    exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    found = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(found, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in LAYOUTS:
        connection.read_parquet(input_path(str(data_dir), table)).create_view(table)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True))
        assert_rows(df, result.fetchall())


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def list_stored_files(warehouse, *parts):
    """Map each file under a local warehouse folder to its modification time."""
    folder = Path(urlparse(warehouse.path(*parts)).path)
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
