"""Shared steps of the operators on embeddings: usable vectors, array conversion, and meeting in buckets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 4096  # members of a bucket that one task compares at once


def usable(vectors: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``embedding`` (doubles) of rows whose vector has a length and only finite numbers."""
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists(x, lambda v: v != 0)
    return vectors.select(*columns, x.alias("embedding")).where(F.col(columns[0]).isNotNull() & F.coalesce(fine, F.lit(False)))


def by_size(vectors: DataFrame) -> list[tuple[int, int]]:
    """Every number of components that vectors have, and how many have it.  Only vectors of one size can be compared."""
    found = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy("size")
    return [(r["size"], r.n) for r in found.collect()]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors, drawn by a hash of their values: what an index is fitted to."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(most).toArrow()
    return matrix(rows["embedding"])


def meet(members: DataFrame, queries: DataFrame, keys: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table],
         schema: str, most: int = SLICE) -> DataFrame:
    """Runs ``compare`` on the queries and members of every bucket (``keys``).

    Members of a large bucket are dealt by ``id`` to slices of about ``most``, each of which gets all queries of the bucket;
    so no task holds more than a slice's members, however full a bucket is.
    """
    slices = members.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias("slices"))
    dealt = members.join(slices, keys).withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int")).drop("slices")
    asked = queries.join(slices, keys).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    return asked.groupBy(*keys, "slice").cogroup(dealt.groupBy(*keys, "slice")).applyInArrow(compare, schema)
