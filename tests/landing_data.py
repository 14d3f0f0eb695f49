"""Test tables, their DuckDB views, and comparison of rows.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with NULLs, repeated rows and keys).
"""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

LANDING_TABLES = ("source_files", "text_lines", "flow_lines", "count_lines",
                  "flow_records", "documents")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(name: str) -> str:
    path = data_dir() / name
    if not path.exists():
        pytest.skip(f"no test tables at {path}")
    return str(path)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landing tables of ``root`` as views."""
    con = duckdb.connect()
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0)
                 for v in row)


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected):
    a, e = as_rows(actual), as_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x!r} != {y!r}"
