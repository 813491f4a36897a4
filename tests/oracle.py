"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["ad_facts", "ad_rows_raw", "landing_files", "report_requests", "period_presets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=repr)[:limit], "only_sql": sorted(sb - sa, key=repr)[:limit], "n": (len(a), len(b))}
