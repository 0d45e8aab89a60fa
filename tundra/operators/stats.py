"""Guarded statistics as aggregate expressions.

Built-in ``regr_*`` and covariance aggregates run with partial aggregation,
so they group any number of rows without gathering them. The guards give
NULL instead of an error or a meaningless value when fewer than two points
exist or a variable is constant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def paired(x: Column, y: Column) -> tuple[Column, Column]:
    """x and y restricted to rows where both are present."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double"))


def pair_count(x: Column, y: Column) -> Column:
    return F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))


def varies(x: Column) -> Column:
    """Whether a group holds two different values. A variance merged from parts can exceed 0 for equal values."""
    return F.min(x) < F.max(x)


def slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x; NULL with fewer than two points or constant x."""
    px, py = paired(x, y)
    return F.when(varies(px), F.regr_slope(py, px))


def intercept(y: Column, x: Column) -> Column:
    px, py = paired(x, y)
    return F.when(varies(px), F.regr_intercept(py, px))


def r2(y: Column, x: Column) -> Column:
    """Coefficient of determination; NULL when either variable is constant."""
    px, py = paired(x, y)
    return F.when(varies(px) & varies(py), F.regr_r2(py, px))


def correlation(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL with fewer than two pairs or a constant variable."""
    px, py = paired(x, y)
    sx, sy = F.stddev_samp(px), F.stddev_samp(py)
    return F.when(varies(px) & varies(py), F.covar_samp(px, py) / (sx * sy))


def slope_strict(y: Column, x: Column) -> Column:
    """Slope that is also NULL when y is constant."""
    px, py = paired(x, y)
    return F.when(varies(px) & varies(py), F.regr_slope(py, px))
