"""Helpers to compare a Spark job's result with its DuckDB reference SQL."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["subscriber_snapshots", "contract_snapshots", "install_orders", "ticket_exports", "invoice_rows",
          "export_files", "listing_pages", "registry_docs", "project_feeds", "projects"]


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def diff(a, b, limit=5):
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]
