"""Helpers to compare a Spark result with rows from DuckDB or Python as multisets."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "portfolio", "auto_portfolio", "retail_portfolio", "assignment_raw", "call_log", "send_log",
    "directory", "agent_logins",
)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values):
    out = [tuple(norm(x) for x in r) for r in values]
    return sorted(out, key=repr)


def duckdb_rows(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_left": sorted(sa - sb, key=repr)[:limit], "only_right": sorted(sb - sa, key=repr)[:limit],
            "len": (len(a), len(b))}
