"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["chart_rows", "store_orders", "upload_files", "field_dictionary", "documents"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda r: repr(r)
    return sorted(a, key=key) == sorted(b, key=key)


def assert_same(df, con, sql: str):
    got = rows_of(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    if not same_multiset(got, want):
        gs = sorted(got, key=repr)
        ws = sorted(want, key=repr)
        diff = [(g, w) for g, w in zip(gs, ws) if g != w][:5]
        raise AssertionError(f"results differ, first pairs: {diff}")
