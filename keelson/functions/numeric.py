"""Exact numeric expressions.

Rates and money are computed from integer counts and cents, so rounding is exact: the quotient is
formed in integers and rounded half away from zero, never through a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division, for ``b > 0``, in ``decimal(38,0)`` (no 64-bit overflow)."""
    a, b = a.cast("decimal(38,0)"), b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, scale: int = 2, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as ``decimal(precision, scale)``.

    The quotient is formed in 38-digit integers, so sums of any realistic size stay exact.
    NULL when either side is NULL or ``den`` is not positive.
    """
    n = num.cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = floor_div(F.abs(n) * F.lit(2).cast("decimal(38,0)") + d, d * F.lit(2).cast("decimal(38,0)"))
    signed = F.when(n < 0, -q).otherwise(q)
    value = signed / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(d > 0, value.cast(f"decimal({precision},{scale})"))


def percent(part: Column, whole: Column, precision: int = 7) -> Column:
    """``100 * part / whole`` rounded to two places, half away from zero, as a decimal."""
    return rounded_ratio(part.cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)"), whole, 2,
                         precision)


def dollars(cents: Column, precision: int = 12) -> Column:
    """Cents as exact dollars with two places."""
    return (cents.cast("decimal(38,0)") / F.lit(100).cast("decimal(38,0)")).cast(
        f"decimal({precision},2)")


def mean_dollars(cents_sum: Column, n: Column, precision: int = 14) -> Column:
    """Mean of cents as dollars, ``sum / n / 100`` rounded to cents half away from zero."""
    return rounded_ratio(cents_sum, n * 100, 2, precision)


def round_half_even(x: Column, scale: int = 0) -> Column:
    """Banker's rounding: ``0.5`` -> ``0``, ``1.5`` -> ``2``."""
    return F.bround(x, scale)


def missing(c: Column, is_floating: bool = False) -> Column:
    """NULL, or NaN for floating columns: both count as missing."""
    return (c.isNull() | F.isnan(c)) if is_floating else c.isNull()
