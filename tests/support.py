"""Test helpers for comparing DataFrames and simulating job interruptions."""

import math
import os
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lariat.sources.versioned import VersionedTable
from tests.awkward_tables import SCHEMAS


def get_test_data_dir(name: str) -> str:
    """Return the path to a dataset directory, such as `sf0.001`, under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()),
        key=_sort_key,
    )


def collect_as_dict(
    df: DataFrame, key: str = "feature_id", value: str = "coefficient"
) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = df.select(key, value).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan as a string."""
    df.explain("formatted")
    return capsys.readouterr().out


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Run a small query and return its final adaptive plan, where a reused exchange appears as a single line."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@contextmanager
def interrupt_before_version_commit():
    """Interrupt the enclosed code after it writes a table version's files but before it commits the version."""
    commit_patch = mock.patch.object(
        VersionedTable, "mark_complete", side_effect=InterruptedError
    )
    with commit_patch, pytest.raises(InterruptedError):
        yield


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB result, ignoring row order and rounding error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_tables = [
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    ]
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(*sorted_tables, strict=True)
        if not _is_close(actual_row, expected_row)
    ]
    assert mismatches[:3] == []


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    return exact_keys, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
