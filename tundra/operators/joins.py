"""Joins on the columns two tables share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [c for c in left.columns if c in set(right.columns)]


def outer_merge(left: DataFrame, right: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Full outer join on ``on`` (default: every column both tables share).

    Tables that share no column are rejected: joining them would pair every
    row with every row instead of matching anything.
    """
    keys = list(on) if on is not None else shared_columns(left, right)
    if not keys:
        raise ValueError("outer_merge needs at least one shared key column")
    return left.join(right, keys, "full_outer")
