"""Helpers for comparing results and running the jobs' reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(query))


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to plain tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of a text output, in part file order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return "".join(path.read_text("utf-8") for path in part_files).split("\n")[:-1]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, allowing for floating-point error."""
    left_rows, right_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(left_rows, right_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(left_rows) == len(right_rows)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-14)
    return one == other


def _sort_key(row: tuple) -> tuple:
    exact = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(exact), [value for value in row if type(value) is float]
