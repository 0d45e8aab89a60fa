"""Unit conversions and exact means for values stored in tenths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_to_degrees(value: Column | str = "value") -> Column:
    """Exact decimal division by ten: an int in tenths becomes decimal(14,6) in units."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("decimal(10,2)") / F.lit(10)


def tenths_mean(total: Column, count: Column) -> Column:
    """Mean in units from the sum and count of tenths, NULL when the count is zero.

    Both operands are exact in a double, so the one division rounds once and
    the mean is the double nearest to the exact value. Sums and counts can be
    added across partial groups, which lets the mean be assembled after a
    pre-aggregation.
    """
    return F.when(count > 0, total.cast("double") / (count.cast("double") * F.lit(10.0)))


def mean_text(total: Column, count: Column, scale: int = 10) -> Column:
    """Exact mean of tenths as decimal text with ``scale`` digits, rounded half up (away from zero).

    Computed in integer arithmetic from the sum and count, so it is exact for
    any group size.
    """
    shift = 10 ** (scale - 1)  # tenths to units, then ``scale`` digits
    numerator = F.abs(total).cast("decimal(38,0)") * F.lit(shift)
    n = count.cast("decimal(38,0)")
    # The decimal division keeps six digits, so its floor can exceed the true
    # integer quotient by one; the remainder's sign corrects that.
    approx = F.floor(numerator / n).cast("decimal(38,0)")
    quotient = F.when(numerator - approx * n < 0, approx - 1).otherwise(approx)
    remainder = numerator - quotient * n
    rounded = quotient + F.when(remainder * 2 >= n, 1).otherwise(0)
    unit = F.lit(10**scale).cast("decimal(38,0)")
    whole = F.floor(rounded / unit).cast("decimal(38,0)")
    frac = (rounded - whole * unit).cast("long").cast("string")
    sign = F.when((total < 0) & (rounded > 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(
        count > 0,
        F.concat(sign, whole.cast("string"), F.lit("."), F.lpad(frac, scale, "0")),
    )
