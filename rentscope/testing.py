"""Helpers to compare a Spark result with reference SQL run by DuckDB.

Both sides are brought to plain Python values (timestamps as naive UTC,
floats rounded) and compared as multisets of rows with equal column names.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = (
    "page_log",
    "fetch_log",
    "count_results",
    "url_registry",
    "seller_store",
    "seller_versions",
    "crawl_runs",
    "start_urls",
    "column_specs",
)


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duckdb_rows(base: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base.rstrip('/')}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df: DataFrame):
    cols = df.columns
    return cols, [tuple(_norm(v) for v in row) for row in df.collect()]


def diff(df: DataFrame, base: str, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (
        f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
        f"only spark: {only_s}; only sql: {only_d}"
    )
