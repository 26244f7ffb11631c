"""What became of every read of a run on its way to the coverage figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import FLAG_UNMAPPED
from depthgauge.operators.depth import counts_toward_depth


def file_fates(files: DataFrame, derived: DataFrame, workflow: DataFrame, aligned: DataFrame, copies: DataFrame) -> DataFrame:
    """Files (run_id, path) with what all of their reads share: ``lost``, the step that drops them (null: none), and ``copied``."""
    barcodes = derived.filter(F.col("barcode").isNotNull()).select("run_id", "path", "barcode_path")
    matched = workflow.select("run_id", "barcode_path").distinct().withColumn("matched", F.lit(True))
    found = (files.join(barcodes, ["run_id", "path"], "left").join(matched, ["run_id", "barcode_path"], "left")
             .join(aligned.select("path").distinct().withColumn("aligned", F.lit(True)), "path", "left")
             .join(copies.select("path").withColumn("copied", F.lit(True)), "path", "left"))
    lost = (F.when(F.col("barcode_path").isNull(), "unassigned").when(F.col("matched").isNull(), "no_sample")
            .when(F.col("aligned").isNull(), "not_aligned"))
    return found.select("run_id", "path", lost.alias("lost"), F.coalesce("copied", F.lit(False)).alias("copied"))


def read_fates(reads: DataFrame, files: DataFrame, records: DataFrame) -> DataFrame:
    """Reads and bases per run and fate, and their share of the run's bases: run_id, fate, reads, bases, percent_of_bases.

    ``reads`` has path, read_id and read_length, ``files`` is from :func:`file_fates`, and ``records`` are the alignment
    records with source_file.  A read's records are summed up before they meet it, so it is counted once however many it has.
    """
    mapped = F.coalesce(F.col("flag").bitwiseAND(F.lit(FLAG_UNMAPPED)) == 0, F.lit(False))
    outcome = records.groupBy(F.col("source_file").alias("path"), "read_id").agg(
        F.max(mapped).alias("mapped"), F.max(F.coalesce(counts_toward_depth(), F.lit(False))).alias("counted"))
    own = reads.select("path", "read_id", "read_length").join(files, "path")
    fate = (F.when(F.col("lost").isNotNull(), F.col("lost")).when(~F.coalesce("mapped", F.lit(False)), "unmapped")
            .when(~F.col("counted"), "not_counted").when(F.col("copied"), "counted_again").otherwise("counted"))
    sums = own.join(outcome, ["path", "read_id"], "left").groupBy("run_id", fate.alias("fate")).agg(
        F.count("*").alias("reads"), F.coalesce(F.sum("read_length"), F.lit(0)).cast("long").alias("bases"))
    total = F.sum("bases").over(Window.partitionBy("run_id"))
    return sums.withColumn("percent_of_bases", F.when(total > 0, F.col("bases") * 100 / total))
