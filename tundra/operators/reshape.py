"""Reshaping: wide year columns to long rows, and named measures to (name, value) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_years(
    df: DataFrame,
    ids: list[str | Column],
    year_columns: dict[int, str],
    value_name: str,
    year_name: str = "year",
) -> DataFrame:
    """One row per input row and year: ids, the year as int and that year's value.

    A single ``Expand`` over one scan (rather than one projection per year
    and a union), NULL values and repeated rows kept.
    """
    pairs = [F.struct(F.lit(y).alias(year_name), F.col(c).alias(value_name)) for y, c in year_columns.items()]
    return df.select(*ids, F.inline(F.array(*pairs)))


def measures_long(df: DataFrame, ids: list[str], measures: list[str], name_col: str, value_col: str) -> DataFrame:
    """One row per input row and measure: ids, the measure name and its value."""
    return df.unpivot(ids, measures, name_col, value_col)
