"""Sinks: sheet snapshots, per-base depth files, the alignment store and the published report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SNAPSHOT_COLUMNS = ("sheet_ord", "barcode", "sample_id", "reference")
# Cells keep outer spaces, tabs, quotes and line breaks; an empty text is written as "" and a missing value as NA,
# so a cell with the text NA can't be told from a missing one.
SNAPSHOT_FORMAT = {"sep": "\t", "header": True, "nullValue": "NA", "escape": '"',
                   "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

LINES_PER_ROW = 10_000  # lines of a depth file that are put together at a time


def write_sheet_snapshot(clean: DataFrame, out_dir: str) -> str:
    """Write each run's cleaned sheet as one tab-separated file with a header and NA for missing values.

    Files land under ``out_dir/run_id=<run>/``; sheets are small, so each run is
    written by one task and yields one file.
    """
    (clean.select("run_id", *SNAPSHOT_COLUMNS).repartition("run_id")
     .sortWithinPartitions("run_id", "sheet_ord")
     .write.mode("overwrite").partitionBy("run_id")
     .options(**SNAPSHOT_FORMAT).csv(out_dir))
    return out_dir


def read_sheet_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshots back as written: every value a string (no type guessing), NA as null."""
    schema = StructType([StructField(c, StringType()) for c in (*SNAPSHOT_COLUMNS, "run_id")])
    df = spark.read.schema(schema).options(**SNAPSHOT_FORMAT).option("emptyValue", "").option("multiLine", True).csv(path)
    return df.select("run_id", F.col("sheet_ord").cast("int").alias("sheet_ord"), "barcode", "sample_id",
                     "reference")


def write_depth(pieces: DataFrame, out_dir: str) -> str:
    """Write per-base depth as gzipped, headerless TSV (contig, pos, depth) partitioned by run and barcode.

    ``pieces`` of constant depth (run_id, barcode, contig, contig_ord, bin, start, stop, depth) are spread over tasks by
    (sample, contig, bin), so one deep sample or long chromosome is written by many tasks, and become lines only where
    they are written; each file is in contig order and position.  Dynamic partition overwrite replaces only the
    partitions of the samples being written.
    """
    begin = F.explode(F.sequence("start", "stop", F.lit(LINES_PER_ROW).cast("long"))).alias("begin")
    parts = pieces.repartition("run_id", "barcode", "contig", "bin").select("run_id", "barcode", "contig", "contig_ord", "stop", "depth", begin)
    parts = parts.sortWithinPartitions("run_id", "barcode", "contig_ord", "begin")
    before, after = F.concat(F.to_csv(F.struct("contig"), {"sep": "\t"}), F.lit("\t")), F.concat(F.lit("\t"), F.col("depth").cast("string"))
    positions = F.sequence("begin", F.least("stop", F.col("begin") + (LINES_PER_ROW - 1))).cast("array<string>")
    # Between two positions stand the end of one line and the beginning of the next.
    text = F.concat(before, F.array_join(positions, "\0"), after)
    lines = F.replace(text, F.lit("\0"), F.concat(after, F.lit("\n"), before))
    (parts.select("run_id", "barcode", lines.alias("value")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy("run_id", "barcode").text(out_dir))
    return out_dir


def read_depth_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read depth written by :func:`write_depth` back as run_id, barcode, contig, pos, depth."""
    schema = "contig string, pos long, depth long, run_id string, barcode string"
    return spark.read.schema(schema).option("sep", "\t").csv(path).select(
        "run_id", "barcode", "contig", "pos", "depth")


def write_partitioned(df: DataFrame, path: str, *keys: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``keys`` and read it back with its own types.

    The explicit schema keeps a run named ``007`` a text, and lets a table without rows be read.
    """
    df.write.mode(mode).partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_tables(tables: dict[str, DataFrame], out_dir: str, threshold_col: str = "threshold",
                   report_date: _dt.date | None = None) -> dict[str, DataFrame]:
    """Write each result table as Parquet partitioned by run, stamped with the report date; returns what was stored."""
    day = report_date or _dt.date.today()
    stored = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        stored[name] = write_partitioned(df.withColumn("report_date", F.lit(day)), path, "run_id")
    return stored
