"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def duck_rows(tables_dir: str, sql: str):
    con = duck_connection(tables_dir)
    return con.execute(sql).fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str, places: int = 6) -> int:
    """Same multiset of rows, column order as in ``df``; returns the row count."""
    got = normalise(df.collect(), places)
    want = normalise(duck_rows(tables_dir, sql), places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; sql-only {missing}; spark-only {extra}")
    return len(got)
