"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, limit=5):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} duckdb {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
