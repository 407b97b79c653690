"""Comparison helpers: results as order-free multisets with rounded doubles."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 7) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalize(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("train_lines", "test_lines", "incoming_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(spark_df, folder: str, sql: str):
    names, expected = duck(folder, sql)
    assert spark_df.columns == names
    got = normalize(spark_df.collect())
    want = normalize(expected)
    assert len(got) == len(want)
    assert got == want
