"""Helpers for comparing query results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.sources.dataset import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a dataset's tables."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert (
        actual.column_names == expected.column_names
    ), f"columns are {actual.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    extra = _subtract_rows(actual, expected)
    missing = _subtract_rows(expected, actual)
    for got, wanted in zip(_sorted_rows(extra), _sorted_rows(missing), strict=True):
        assert all(map(_is_close, got, wanted)), f"{got} instead of {wanted}"


def _subtract_rows(left: pa.Table, right: pa.Table) -> pa.Table:
    """Return ``left EXCEPT ALL right``. Both tables must have the same column types."""
    with duckdb.connect() as conn:
        conn.register("these", left)
        conn.register("those", right)
        types = [conn.table(name).types for name in ("these", "those")]
        assert types[0] == types[1], f"the types differ: {types}"
        return pa.table(conn.sql("FROM these EXCEPT ALL FROM those"))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_sort_key(value) -> str:
        return f"{value + 0.0:.7f}" if isinstance(value, float) else str(value)

    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [to_sort_key(row[index]) for index in column_order]
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
