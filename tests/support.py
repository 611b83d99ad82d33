"""Helpers for comparing Spark results with DuckDB statements and expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

FLIGHT_TABLES = ["airlines", "airports", "flights", "flight_files", "flight_status", "flight_movements"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.8g}")
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, str):
        return _norm(value.tolist())
    if value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of_pandas(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FLIGHT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = Counter(tuple(_norm(v) for v in rec) for rec in rel.fetchall())
    con.close()
    return cols, rows


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing sample {list(missing)[:3]}, unexpected sample {list(extra)[:3]}")


def assert_matches_sql(df, sql: str, folder: str, label: str = "") -> None:
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(spark_rows(df), expected, label)
