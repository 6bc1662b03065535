"""Compare a Spark result with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df: DataFrame, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Same rows (as a multiset, or in order when `ordered`); returns the row count."""
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        g, w = Counter(got), Counter(want)
        assert g == w, _diff(list((g - w).elements()), list((w - g).elements()), label=("only spark", "only duckdb"))
    return len(got)


def _diff(a, b, label=("spark", "duckdb")):
    return f"{label[0]}: {len(a)} rows {a[:5]}\n{label[1]}: {len(b)} rows {b[:5]}"
