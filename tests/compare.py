"""Compare a Spark DataFrame with DuckDB SQL over the same tables, as multisets
of rows with floats rounded, timestamps in UTC and lists as tuples."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - 1 - mag, 0) if abs(v) >= 1 else digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and isinstance(v, list) and all(
                isinstance(x, tuple) for x in v):
            return tuple(sorted((k, _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    from decimal import Decimal
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def rows_of_spark(df, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall()]


def assert_same(df, con, sql, digits=9, ignore=()):
    """Assert equal column names and equal multisets of rows."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    keep = [i for i, c in enumerate(df.columns) if c not in ignore]
    a = Counter(tuple(r[i] for i in keep) for r in rows_of_spark(df, digits))
    b = Counter(tuple(r[i] for i in keep) for r in rows_of_duck(con, sql, digits))
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"spark-only {sum(only_a.values())}: {list(only_a)[:5]}\n"
        f"sql-only {sum(only_b.values())}: {list(only_b)[:5]}")
