"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "org_units",
    "sku_master",
    "receipt_lines",
    "stock_moves",
    "stock_snapshots",
    "shipments",
    "reorder_lines",
    "model_outputs",
    "weekly_targets",
    "store_rules",
    "city_weather",
    "ops_log",
    "promotions",
    "calendar_days",
    "weather_places",
    "delivery_proposals",
)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    missing = [c for c in columns if c not in cols]
    assert not missing, f"reference lacks columns {missing}"
    data = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    return [tuple(_norm(x) for x in r) for r in data]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], name: str) -> None:
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    if a == e:
        return
    sa, se = set(a), set(e)
    only_a, only_e = list(sa - se)[:5], list(se - sa)[:5]
    raise AssertionError(f"{name}: {len(a)} rows vs {len(e)} expected; only in spark {only_a}; only expected {only_e}")
