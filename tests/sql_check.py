"""Helpers comparing Spark job output with DuckDB SQL of expected results over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["change_log", "bare_log", "after_log", "customer_replica", "offset_ranges", "target_schemas"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _value(x):
    if x is None:
        return None
    if isinstance(x, decimal.Decimal):
        x = float(x)
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, datetime.date):
        return x.isoformat()
    if isinstance(x, (bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, dict):
        return tuple(_value(v) for v in x.values())
    if isinstance(x, (list, tuple)):
        return tuple(_value(v) for v in x)
    if isinstance(x, float):
        if math.isnan(x):
            return None
        if x.is_integer() and abs(x) < 2**53:
            return int(x)
        return float(f"{x:.12g}")
    return x


def rows(records) -> list[tuple[str, ...]]:
    """Order-free, type-tolerant form of result rows for comparison."""
    return sorted(tuple(str(_value(v)) for v in rec) for rec in records)


def spark_result(df):
    return df.columns, [tuple(r) for r in df.collect()]


def duck_result(con, sql):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
