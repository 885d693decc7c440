"""Assertion helpers that compare results as multisets of rows."""

import math
from functools import cache
from pathlib import Path

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrame


@cache
def table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_same_rows(actual, expected, rel_tol=1e-9):
    """Assert that the rows match, ignoring order but counting duplicates.

    If ``actual`` is a DataFrame, expected dicts are projected onto its columns.
    """
    if isinstance(actual, DataFrame):
        column_names = actual.columns
        expected = [
            [row[name] for name in column_names] if isinstance(row, dict) else row
            for row in expected
        ]
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _is_close(a, b, rel_tol) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df, query, data_dir):
    """Assert that the DataFrame's columns and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(query)
        expected_columns = [column[0] for column in result.description]
        expected_rows = result.fetchall()
    assert (
        actual_df.columns == expected_columns
    ), f"{actual_df.columns} != {expected_columns}"
    assert expected_rows, "the statement returns no rows, so it proves nothing"
    assert_same_rows(actual_df, expected_rows)


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(a, b, rel_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9)
    return type(a) is type(b) and a == b
