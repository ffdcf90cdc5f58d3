"""Compare a Spark result with a DuckDB SQL statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["cards", "price_ticks", "price_pages", "picks", "card_sets", "seasons", "season_sets"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    def key(r):
        return tuple((x is None, str(type(x)), round(x, 5) if isinstance(x, float) else (x if x is not None else 0)) for x in r)

    return sorted(out, key=key)


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-6) -> int:
    """Assert the Spark frame and the SQL give the same rows (any order, floats close)."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()])
    con = duck(tables_dir)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
    return len(got)
