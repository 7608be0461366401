"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RAW_TABLES = [
    "ratings",
    "rating_lines",
    "watch_events",
    "adjacency_rows",
    "item_vectors",
    "pair_lines",
    "walk_lines",
    "lookup_requests",
    "neighbor_lines",
]


def normalize(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in df.collect())


def duckdb_rows(data_dir: str, sql: str, digits: int = 9) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return Counter(tuple(normalize(v, digits) for v in row) for row in con.execute(sql).fetchall())
