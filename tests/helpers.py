"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(got, expected) -> tuple[bool, str]:
    g = sorted((tuple(norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(norm(x) for x in r) for r in expected), key=_key)
    if g == e:
        return True, ""
    gs, es = set(g), set(e)
    return False, (f"{len(g)} vs {len(e)} rows; only in Spark {list(gs - es)[:3]}; "
                   f"only in SQL {list(es - gs)[:3]}")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
