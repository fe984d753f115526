"""Helpers to compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("raw_markets", "raw_events", "response_pages", "landing_lines", "ingest_ledger")


class Approx(float):
    """A float that compares equal to floats within a relative tolerance."""

    def __eq__(self, other):
        if not isinstance(other, float):
            return False
        return math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return Approx(value + 0.0)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9) + 0.0
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    # Order by the non-float values first, then by floats rounded coarsely, so
    # that rows equal within tolerance land in the same position.
    exact = tuple(repr(v) for v in row if not isinstance(v, Approx))
    approx = tuple(round(float(v), 6) for v in row if isinstance(v, Approx))
    return exact, approx


def rows_of(values) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in values]
    return sorted(out, key=_sort_key)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)}, reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y][:limit]
    return "first differing rows (spark, reference): " + repr(bad)
