"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def duck_rows(folder: str, sql: str, columns: list[str] | None = None):
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(folder, f)}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    if columns is not None:
        idx = [cols.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def spark_rows(df, columns: list[str] | None = None):
    if columns is not None:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None, digits: int = 6):
    cols = columns or spark_df.columns
    got = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows(spark_df, cols)), key=repr)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows(folder, sql, cols)), key=repr)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}\n extra in spark: {extra}\n missing in spark: {missing}"
        )
