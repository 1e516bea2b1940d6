"""Comparison helpers for test results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

TABLES = ["site_config", "proxy_lines", "access_lines", "enriched_requests", "user_directory",
          "org_snapshots", "daily_rollup", "file_listing", "enriched_text", "mixed_lines", "layout_rules"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def assert_same(df, con, sql: str) -> None:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = bag(cur.fetchall())
    got = bag(tuple(r) for r in df.collect())
    assert df.columns == cols
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    assert got == expected, f"missing {missing} extra {extra}"
