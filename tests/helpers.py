"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pandas as pd

TABLES = ("log_records", "captured_requests", "change_messages", "seen_devices", "report_requests",
          "mock_runs", "option_weights")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def cell(x):
    if x is None or x is pd.NaT or (isinstance(x, float) and pd.isna(x)):
        return None
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.isoformat()
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, dt.date):
        return pd.Timestamp(x).isoformat()
    if isinstance(x, float) and x == int(x):
        return str(int(x))
    if isinstance(x, dict):
        return json.dumps(x, sort_keys=True, default=str)
    if isinstance(x, str) and x[:1] in "{[":
        try:
            return json.dumps(json.loads(x), sort_keys=True)
        except ValueError:
            return x
    return str(x)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows in any order, else a description."""
    if sorted(spark_pdf.columns) != sorted(duck_pdf.columns):
        return f"columns {list(spark_pdf.columns)} != {list(duck_pdf.columns)}"
    a = spark_pdf.copy()
    b = duck_pdf[list(spark_pdf.columns)].copy()
    for f in (a, b):
        for c in f.columns:
            f[c] = f[c].map(cell)
    a = a.sort_values(list(a.columns), na_position="first").reset_index(drop=True)
    b = b.sort_values(list(b.columns), na_position="first").reset_index(drop=True)
    if a.shape != b.shape:
        return f"shape {a.shape} != {b.shape}"
    if a.equals(b):
        return None
    m = a.merge(b, how="outer", indicator=True)
    return m[m["_merge"] != "both"].head(10).to_string()


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
