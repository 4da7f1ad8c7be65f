"""Helpers for comparing Spark results with expected rows and with the jobs' reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(zip(*[column.to_pylist() for column in _to_arrow(result).columns]))


def records_of(result: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return result.toArrow().to_pylist()


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return result._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error can't misalign two results."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = rows_of(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the output of ``sql`` on the tables in ``data_dir``."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, rows_of(expected))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
