"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-6):
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    for a, e in zip(act, exp):
        for c, x, y in zip(cols, a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x == y, (c, a, e)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (c, a, e)
            else:
                assert x == y, (c, a, e)
