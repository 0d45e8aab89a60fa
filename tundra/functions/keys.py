"""Column expressions that derive join and grouping keys from raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def country_code(station: Column | str = "station") -> Column:
    """Country code of a station: the first two characters of its id."""
    return F.substring(F.col(station) if isinstance(station, str) else station, 1, 2)


def year_text(date: Column | str = "date") -> Column:
    """Year of a ``yyyyMMdd`` date as its first four characters."""
    return F.substring(F.col(date) if isinstance(date, str) else date, 1, 4)


def month_text(date: Column | str = "date") -> Column:
    """Month of a ``yyyyMMdd`` date as ``yyyyMM``."""
    return F.substring(F.col(date) if isinstance(date, str) else date, 1, 6)


def four_digit_year(text: Column) -> Column:
    """The trimmed text as an int when it is exactly four digits, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]{4}$"), t.try_cast("int"))


def is_blank(text: Column) -> Column:
    """NULL, or empty after trimming spaces."""
    return text.isNull() | (F.length(F.trim(text)) == 0)


def collapse_spaces(text: Column) -> Column:
    """Trim and turn every run of spaces into one."""
    return F.regexp_replace(F.trim(text), " +", " ")


def fold_case(text: Column) -> Column:
    """Case-insensitive form of a name: full upper-casing then lower-casing.

    Upper-casing first expands letters such as the sharp s, so the result
    agrees with Unicode case folding for the letters names use.
    """
    return F.lower(F.upper(text))


def name_key(text: Column) -> Column:
    """Normal form used to match country names across sources."""
    return fold_case(collapse_spaces(text))
