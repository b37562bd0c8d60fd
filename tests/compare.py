"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "access_lines",
    "log_files",
    "listens",
    "text_lines",
    "ip_counts_prior",
    "url_counts_prior",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row: tuple):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    only_a = [r for r in sa if r not in sb][:3]
    only_b = [r for r in sb if r not in sa][:3]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
