"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(root: str, sql: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.timedelta):
        return round(v.total_seconds(), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def assert_same(df, root: str, sql: str, ordered: bool = False):
    cols, expected = duck(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    want = [tuple(norm(x) for x in r) for r in expected]
    if ordered:
        assert got == want
    else:
        g, w = sorted(got, key=repr), sorted(want, key=repr)
        if g != w:
            missing = [r for r in w if r not in g][:5]
            extra = [r for r in g if r not in w][:5]
            raise AssertionError(f"{len(g)} rows vs {len(w)} expected; missing {missing}; extra {extra}")
