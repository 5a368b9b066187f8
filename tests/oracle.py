"""Compare a Spark job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "stored_bars", "landed_bars", "frame_downloads", "api_responses",
    "refresh_requests", "session_exceptions", "forest_nodes",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= max(rel * abs(float(b)), abs_)
    return a == b


def compare(spark_df, con, sql, keys=None):
    """Assert equal row multisets, floats within tolerance; rows sorted by ``keys``."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c.lower() for c in want_cols] == [c.lower() for c in cols], (want_cols, cols)
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    if keys:
        idx = [cols.index(k) for k in keys]
    else:
        kinds = [f.dataType.typeName() for f in spark_df.schema.fields]
        idx = [i for i, k in enumerate(kinds) if k not in ("double", "float")]
        idx += [i for i, k in enumerate(kinds) if k in ("double", "float")]
    got.sort(key=lambda r: _key([r[i] for i in idx]))
    want.sort(key=lambda r: _key([r[i] for i in idx]))
    for g, w in zip(got, want):
        for name, a, b in zip(cols, g, w):
            assert close(a, b), (name, g, w)
