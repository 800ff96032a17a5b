"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

TABLES = ("ticket_topic", "ticket_archive", "db_tickets_enriched", "stream_start_offsets")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the ticket tables as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _normal(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    return value


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame, timestamps as naive UTC values."""
    return [tuple(_normal(v) for v in row) for row in df.collect()]


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in con.execute(sql).fetchall()]


def multiset_difference(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description of the difference."""
    a, b = collections.Counter(left), collections.Counter(right)
    if a == b:
        return ""
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only in first: {only_left}; only in second: {only_right}"
