"""Row numbers in a full sort order, without ever bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, part: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` with ``name``: the 1-based place of each row among those with equal ``part``, in the given order.

    Rows are range-partitioned on ``part`` and the whole order, so a group or a position that holds a third of all rows is
    spread over many tasks.  A row's number is its place in its partition plus the sizes of the partitions before it.
    The sorted rows are written once, because their partitions must not change between counting and numbering; ``df``
    itself is computed twice, once to find the range bounds.  Nulls in ``part`` form a group; rows that are equal in the
    whole order get their numbers in any order.
    """
    keys = [*[F.col(c).asc_nulls_first() for c in part], *order]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(rows.select("*", F.spark_partition_id().alias("_slice"), F.monotonically_increasing_id().alias("_row")), name)
    sizes = rows.groupBy(*part, "_slice").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*part).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(c).alias(f"_of_{c}") for c in part], F.col("_slice").alias("_at"),
                          (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = F.col("_slice") == F.col("_at")
    for c in part:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_row") + F.col("_shift")).cast("long").alias(name))
