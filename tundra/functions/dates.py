"""Dates stored as ``yyyyMMdd`` text, with missing-value codes and impossible days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds in a day, for day arithmetic on UTC instants.
DAY_MICROS = 86_400_000_000


def calendar_date(text: Column) -> Column:
    """The date when ``text`` is eight digits naming a real calendar day, else NULL.

    ``20090230``, ``20019999`` and ``-9999999`` all give NULL.
    """
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def month_start(date_text: Column) -> Column:
    """First day of the month named by the first six characters of a ``yyyyMMdd`` date."""
    ym = F.substring(date_text, 1, 6)
    return F.when(ym.rlike("^[0-9]{6}$"), F.try_to_date(F.concat(ym, F.lit("01")), "yyyyMMdd"))


def next_month_start(date_text: Column) -> Column:
    """First day of the month after the one a ``yyyyMMdd`` date falls in."""
    return F.add_months(month_start(date_text), 1)


def day_start_micros(day: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``day``, independent of the session time zone."""
    return F.unix_date(day).cast("long") * F.lit(DAY_MICROS)


def whole_days_since(instant: Column, day: Column) -> Column:
    """Whole days from 00:00 UTC of ``day`` to ``instant``, rounded down."""
    return F.floor((F.unix_micros(instant) - day_start_micros(day)) / F.lit(DAY_MICROS)).cast("int")


def utc_year(instant: Column) -> Column:
    """Calendar year of an instant in UTC, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(DAY_MICROS)).cast("int")))
