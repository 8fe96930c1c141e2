"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = datetime(1970, 1, 1)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return (v - EPOCH) // timedelta(microseconds=1)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    """Exact columns first, then floats rounded, so near-equal floats sort alike."""
    exact = tuple((x is None, str(type(x)), x if x is not None else 0)
                  for x in row if not isinstance(x, float))
    approx = tuple(round(x, 4) for x in row if isinstance(x, float))
    return exact + approx


def normalize(rows, digits: int = 6):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=_key)


def _same(a, b, digits: int) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=10 ** -digits, abs_tol=10 ** -digits)
    return a == b


def spark_rows(df: DataFrame):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols).collect()


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6):
    result = con.execute(sql)
    duck_cols = [d[0] for d in result.description]
    expected = normalize(result.fetchall(), digits)
    assert duck_cols == df.columns, (duck_cols, df.columns)
    actual = normalize(spark_rows(df), digits)
    assert len(actual) == len(expected), (len(actual), len(expected))
    mismatched = [(a, e) for a, e in zip(actual, expected)
                  if len(a) != len(e) or not all(_same(x, y, digits) for x, y in zip(a, e))]
    assert not mismatched, mismatched[:5]
