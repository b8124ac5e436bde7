"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from bazaar.sources.schema import TABLE_NAMES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the six tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v != 0 else Decimal(0)
    if isinstance(v, (dt.datetime, dt.date, str, int, bool)):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same(df, con, sql: str) -> None:
    cols, rows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert cols == dcols, (cols, dcols)
    a, b = normalized(rows), normalized(drows)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
