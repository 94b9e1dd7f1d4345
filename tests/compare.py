"""Comparing a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RAW = ("crash_reports", "vehicle_reports", "person_reports", "load_requests", "street_volumes", "road_conditions")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_rows, expected_rows, columns=None) -> None:
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    want = Counter(tuple(_norm(v) for v in r) for r in expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
