"""Helpers that compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("player_rows", "set_rows", "tournament_rows")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(spark_rows, duck_rows_, places=6):
    a = normalise([tuple(r) for r in spark_rows], places)
    b = normalise(duck_rows_, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
