"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "landing_files", "raw_transactions", "accounts", "posted_transactions", "src_customers", "src_products",
    "src_orders", "src_order_items",
]


def _norm(value):
    if isinstance(value, Decimal):
        return ("dec", str(value.normalize()) if value == value else "nan")
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duckdb(sql: str, tables_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
