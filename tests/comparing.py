"""Helpers for comparing Spark results with DuckDB results computed from the same folder."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lakesounder.queries.definitions import with_shared_ctes


def run_sql(lake_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in ``lake_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table_path in Path(lake_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(statement).to_arrow_table()


def sql_rows(lake_dir: str, query: str) -> list[dict]:
    """Run a query that may reference the shared CTEs and return its rows as dicts."""
    return run_sql(lake_dir, with_shared_ctes(query)).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def plan_text(df: DataFrame) -> str:
    """Return the physical plan as text, with the final operator first."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_doubles = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            matches = (
                math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9)
                if both_doubles
                else actual_value == expected_value
            )
            assert (
                matches
            ), f"{name}: {actual.slice(index, 1).to_pylist()} is not {expected.slice(index, 1).to_pylist()}"
