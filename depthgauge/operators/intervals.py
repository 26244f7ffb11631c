"""Interval overlap as a binned equi-join.

Spark has no interval join; a condition like ``a.start <= b.stop AND
b.start <= a.stop`` alone becomes a nested loop.  Both sides are cut into
fixed bins, joined on (keys, bin), and each overlap is clipped to its bin so
that every overlapping position is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.functions.rounding import int_div


def _binned(df: DataFrame, start: str, stop: str, bin_size: int, name: str) -> DataFrame:
    first = int_div(F.col(start) - 1, F.lit(bin_size))
    last = int_div(F.col(stop) - 1, F.lit(bin_size))
    return df.filter(F.col(stop) >= F.col(start)).withColumn(name, F.explode(F.sequence(first, last)))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str],
                 right_span: tuple[str, str], bin_size: int) -> DataFrame:
    """Pairs of overlapping intervals (1-based, inclusive) with their overlap length.

    Returns all columns of both sides (span columns of the right side must have
    names distinct from the left) plus ``overlap``, the number of shared
    positions, once per pair.  Work grows with the number of overlapping pairs
    plus intervals times the bins they span, never with left times right.
    """
    ls, le = left_span
    rs, re = right_span
    lb = _binned(left, ls, le, bin_size, "_bin")
    rb = _binned(right, rs, re, bin_size, "_bin")
    joined = lb.join(rb, [*keys, "_bin"])
    bin_lo = F.col("_bin") * bin_size + 1
    bin_hi = bin_lo + bin_size - 1
    lo = F.greatest(F.col(ls), F.col(rs), bin_lo)
    hi = F.least(F.col(le), F.col(re), bin_hi)
    return joined.withColumn("overlap", hi - lo + 1).filter(F.col("overlap") > 0)
