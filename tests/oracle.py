"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "policies", "schedules", "template_columns", "table_inventory", "call_records", "invoices", "rates",
    "app_logs", "manifest", "archive_files", "archive_contents",
]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def spark_rows(df):
    import pyspark.sql

    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def compare(df, folder: str, sql: str, ignore: tuple[str, ...] = ()):
    """Return (missing_in_spark, extra_in_spark) row multisets; both empty when equal."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_raw = duckdb_rows(folder, sql)
    assert [c.lower() for c in d_cols] == [c.lower() for c in s_cols], (d_cols, s_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = Counter(tuple(r[i] for i in keep) for r in s_rows)
    d = Counter(tuple(_norm(r[i]) for i in keep) for r in d_raw)
    return d - s, s - d
