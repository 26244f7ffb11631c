"""Row numbers in sort order against a plain window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from depthgauge.operators.ranking import numbered


def test_numbers_equal_a_window_and_hot_groups_spread(spark):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else rng.choice(["a", "b", None]), rng.choice([None, rng.randrange(50)]), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, x int, id long")
    got = numbered(df, ["g"], [F.col("x").asc_nulls_last(), "id"], "place")
    window = Window.partitionBy("g").orderBy(F.col("x").asc_nulls_last(), "id")
    assert sorted(map(str, got.collect())) == sorted(map(str, df.select("*", F.row_number().over(window).cast("long").alias("place")).collect()))
    assert got.columns == ["g", "x", "id", "place"]
    assert numbered(df, [], ["id"], "place").where("place != id + 1").count() == 0


def test_one_position_with_a_third_of_the_rows_spreads_over_tasks(spark):
    df = spark.range(9000).select((F.col("id") % 3).alias("pos"), F.sha2(F.col("id").cast("string"), 256).alias("read_id"))
    keys = ["pos", "read_id"]
    slices = df.repartitionByRange(12, *keys).where("pos = 1").groupBy(F.spark_partition_id()).count().count()
    assert slices >= 4


def test_empty_table(spark):
    assert numbered(spark.createDataFrame([], "g string, x int"), ["g"], ["x"], "place").collect() == []
