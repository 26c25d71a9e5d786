"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", round(float(value), 6)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    return ("v", value)


def spark_rows(df: DataFrame) -> Counter:
    cols, is_ts = [], []
    for f in df.schema.fields:
        ts = isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
        is_ts.append(ts)
        cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name) if ts else F.col(f.name))
    out = Counter()
    for row in df.select(*cols).collect():
        out[tuple(("ts", v) if ts and v is not None else _norm(v) for v, ts in zip(row, is_ts))] += 1
    return out


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duck_connection(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        out[tuple(_norm(v) for v in row)] += 1
    return names, out


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    names, expected = duck_rows(folder, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(expected.values())}; "
            f"missing {missing}; extra {extra}")
