"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ["production_events", "output_messages", "catalog_messages", "statistic_data",
          "statistic_changes", "store_requests", "arrival_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    return v


def canonical(rows, copy_key: int | None = None) -> Counter:
    """Rows as a multiset; with ``copy_key``, rows sharing that column are copies
    whose other values may be spread over the copies in any order."""
    rows = [tuple(_value(v) for v in r) for r in rows]
    if copy_key is None:
        return Counter(rows)
    groups = defaultdict(list)
    for r in rows:
        groups[r[copy_key]].append(r)
    out = Counter()
    for group in groups.values():
        cols = list(zip(*group))
        cols = [sorted(c, key=lambda x: (x is None, str(type(x)), x if x is not None else 0))
                for c in cols]
        for r in zip(*cols):
            out[r] += 1
    return out


def assert_same(spark_df, con, sql: str, copy_key: str | None = None) -> None:
    got_rows = spark_df.collect()
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    exp_rows = exp.fetchall()
    assert list(spark_df.columns) == exp_cols, (spark_df.columns, exp_cols)
    idx = spark_df.columns.index(copy_key) if copy_key else None
    got, want = canonical(got_rows, idx), canonical(exp_rows, idx)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{len(got_rows)} rows vs {len(exp_rows)} expected\n"
                             f"only in Spark: {extra}\nonly expected: {missing}")
