"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["geo_locations", "cameras", "location_changes", "camera_detections",
          "detection_landing", "lineitem", "part", "customer", "nation", "events"]


def duckdb_result(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same(spark_df, sql: str, tables_dir: str) -> None:
    names, expected = duckdb_result(sql, tables_dir)
    assert spark_df.columns == names, (spark_df.columns, names)
    a, e = as_bag(spark_df.collect()), as_bag(expected)
    assert sum(a.values()) == sum(e.values()), (sum(a.values()), sum(e.values()))
    if a != e:
        extra = list((a - e).items())[:5]
        lost = list((e - a).items())[:5]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in DuckDB: {lost}")
