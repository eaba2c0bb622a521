"""Shared test helpers: small tables, DuckDB runs of equivalent SQL, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import numpy as np

from ledgerwatch.schemas import TABLES


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write small tables (rows as dicts, missing keys null) into a new folder."""
    root = tempfile.mkdtemp(prefix="ledgerwatch-tables-")
    for name, rows in tables.items():
        schema = TABLES[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    for name, schema in TABLES.items():
        if name not in tables:
            spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for entry in os.listdir(tables_dir):
        if not entry.endswith(".parquet"):
            continue
        path = f"{tables_dir}/{entry}"
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.sql(f"CREATE VIEW {entry[:-8]} AS SELECT * FROM read_parquet('{source}')")
    return con


def _value(x):
    if x is None:
        return None
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 6)
    if isinstance(x, decimal.Decimal):
        return round(float(x), 6)
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x.isoformat(sep=" ")
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_value(v) for v in x)
    if isinstance(x, dict):
        return tuple(sorted((k, _value(v)) for k, v in x.items()))
    if isinstance(x, bytes | bytearray):
        return bytes(x)
    return x


def canon(rows) -> list[tuple]:
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return canon(tuple(r[i] for i in idx) for r in rel.fetchall())


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(duck(tables_dir), sql, df.columns)
    if got != want:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:3]
        extra = list((g - w).elements())[:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing} extra {extra}")
