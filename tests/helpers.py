"""Comparison helpers: run DuckDB SQL over a table folder and compare row multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    return norm(float(v))


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    g, e = multiset(got), multiset(expected)
    assert g == e, f"spark-only {list((g - e).items())[:3]} duckdb-only {list((e - g).items())[:3]}"
