"""Test-data locations and DuckDB views of the input tables."""

from __future__ import annotations

import os

import duckdb

from adpacer import schemas


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
