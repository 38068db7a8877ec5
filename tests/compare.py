"""Helpers that compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("catalogue_rows", "feed_files", "product_facts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    return a == b


def _sort_key(row):
    return tuple("" if isinstance(x, float) else str(x) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False, tol: float = 0.0):
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    got = spark_df.collect()
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], (
        spark_df.columns, names)
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == \
               [tuple(_norm(x) for x in r) for r in expected]
    if tol:
        gs = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
        es = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
        assert len(gs) == len(es)
        for a, b in zip(gs, es):
            assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
        return
    g, e = bag(got), bag(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; "
                             f"missing {missing}; unexpected {extra}")
