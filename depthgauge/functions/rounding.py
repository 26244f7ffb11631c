"""Exact integer arithmetic: integral division and half-up rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integral division ``a div b`` of two integer columns (exact, no floating point)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def round_ratio_half_up(n: Column, d: Column) -> Column:
    """Round the ratio ``n / d`` of non-negative integers to two places, ties up.

    Computed in integers as ``(200 n + d) div (2 d)`` hundredths, so the result
    never depends on binary floating point: 1.005 gives 1.01, and 26,912 of
    29,903 positions give 90.0 while 26,911 give 89.99.  Null when ``d`` is 0.
    """
    n = n.cast("long")
    d = d.cast("long")
    hundredths = F.when(d > 0, int_div(n * 200 + d, d * 2))
    return hundredths.cast("double") / F.lit(100.0)


def percent_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to two places (null when whole is 0)."""
    return round_ratio_half_up(part.cast("long") * 100, whole)


def ratio(n: Column, d: Column) -> Column:
    """Unrounded ratio as a double, null when the denominator is 0."""
    return F.when(d.cast("long") > 0, n.cast("double") / d.cast("double"))
