"""Comparing results: rows of a DataFrame and of a DuckDB statement in one comparable, sorted form."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["readings", "country_codes", "emissions", "vehicles", "glaciers", "glims", "places", "station_lines"]


class Num(float):
    """A float cell that compares equal within a relative and absolute tolerance of 1e-9.

    Engines may sum in different orders, so exact bits differ; rounding to a
    fixed number of places would still split values that sit on a boundary.
    """

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__


def normalise(value):
    """Comparable form of a cell: doubles within a tolerance, decimals as floats, instants in UTC."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return Num(value)
    if isinstance(value, decimal.Decimal):
        return Num(float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, isinstance(v, float), f"{v:.4g}" if isinstance(v, float) else str(v)) for v in row)


def rows_of(df) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted((tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)
