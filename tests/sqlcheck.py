"""Multiset comparison of a Spark result with DuckDB SQL over the same parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    return v


def duck_rows(sql, root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(df, sql, root):
    cols, rows = duck_rows(sql, root)
    assert df.columns == cols
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted(rows, key=_key)
    assert got == want
