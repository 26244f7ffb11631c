"""FASTQ records: typed reads, delivered yield, read-length quantiles and copied files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.operators.depth import SAMPLE_KEY


def scan_fastq(records: DataFrame) -> DataFrame:
    """Typed read rows: path, record_no, read_id, description, seq, qual, read_length, valid, start_time.

    The read id is the header without its leading '@' up to the first white
    space; ``valid`` requires the '@' and a quality line as long as the
    sequence.  ``start_time`` is parsed from the description's start_time= tag.
    """
    h = F.col("header")
    desc = F.regexp_extract(h, r"^\S*\s+(.*)$", 1)
    stamp = F.regexp_extract(desc, r"(?:^|\s)start_time=(\S+)", 1)
    return records.select(
        "path", "record_no",
        F.regexp_extract(h, r"^@?(\S*)", 1).alias("read_id"),
        F.when(desc != "", desc).alias("description"),
        "seq", "qual",
        F.length("seq").cast("int").alias("read_length"),
        (h.startswith("@") & (F.length("seq") == F.length("qual"))).alias("valid"),
        F.when(stamp != "", stamp).try_cast("timestamp").alias("start_time"),
    )


def matched_records(typed: DataFrame, derived: DataFrame, workflow: DataFrame) -> DataFrame:
    """Typed records of read files whose barcode folder is matched in the workflow table, with their sample."""
    files = derived.join(workflow.select("run_id", "barcode_path").distinct(), ["run_id", "barcode_path"],
                         "left_semi").select("run_id", "barcode", "path")
    return typed.join(files, "path")


def length_histogram(records: DataFrame) -> DataFrame:
    """Reads per (sample, read_length): small however many reads a sample has."""
    return records.groupBy(*SAMPLE_KEY, "read_length").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("valid"), 1).otherwise(0)).alias("valid_n"))


def sample_yield(records: DataFrame) -> DataFrame:
    """Per sample: reads, valid_reads, bases, longest and N50.

    N50 is the greatest length L such that reads of length >= L hold at least
    half of all bases; it is read off the cumulative length histogram.
    """
    hist = length_histogram(records)
    w = Window.partitionBy(*SAMPLE_KEY).orderBy(F.col("read_length").desc())
    cum = hist.select(
        *SAMPLE_KEY, "read_length", "n", "valid_n",
        F.sum(F.col("read_length").cast("long") * F.col("n")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum_bases"),
        F.sum(F.col("read_length").cast("long") * F.col("n")).over(Window.partitionBy(*SAMPLE_KEY)).alias("bases"),
    )
    return cum.groupBy(*SAMPLE_KEY).agg(
        F.sum("n").cast("long").alias("reads"),
        F.sum("valid_n").cast("long").alias("valid_reads"),
        F.max("bases").cast("long").alias("bases"),
        F.max("read_length").cast("int").alias("longest"),
        F.coalesce(F.max(F.when((F.col("cum_bases") * 2 >= F.col("bases")) & (F.col("bases") > 0),
                                F.col("read_length"))), F.lit(0)).cast("int").alias("n50"),
    )


def read_length_quantiles(records: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Read length at each quantile (rank max(1, ceil(q N)) in ascending order), found exactly."""
    hist = length_histogram(records)
    w = Window.partitionBy(*SAMPLE_KEY).orderBy("read_length")
    cum = hist.select(
        *SAMPLE_KEY, "read_length",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy(*SAMPLE_KEY)).alias("total"),
    )
    picks = [F.min(F.when(F.col("cum") >= F.greatest(F.lit(1), F.ceil(F.col("total") * q)), F.col("read_length")))
             .cast("int").alias(name) for name, q in quantiles.items()]
    return cum.groupBy(*SAMPLE_KEY).agg(F.max("total").cast("long").alias("reads"), *picks)


def duplicate_input_files(records: DataFrame) -> DataFrame:
    """Files whose records repeat another file's records (same count; equal header, seq, qual per record_no).

    Every file gets an order-independent fingerprint (record count and two
    XOR-combined 64-bit hashes of its records), files are grouped by it, and
    each non-least member is then checked record by record against the
    group's least path, so a hash collision can never report a false copy.
    Columns: path, original, records.
    """
    rec = F.struct("record_no", "header", "seq", "qual")
    prints = records.groupBy("path").agg(
        F.count("*").alias("records"),
        F.bit_xor(F.xxhash64(rec)).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), rec)).alias("_h2"),
    )
    w = Window.partitionBy("records", "_h1", "_h2")
    grouped = prints.withColumn("original", F.min("path").over(w)).filter(F.col("path") != F.col("original"))
    cand = grouped.select("path", "original", "records")
    # Only records of candidate copies and of their originals take part in the check.
    mine = records.join(cand.select("path"), "path", "left_semi").select(
        "path", "record_no", F.struct("header", "seq", "qual").alias("_mine"))
    theirs = records.join(cand.select(F.col("original").alias("path")).distinct(), "path", "left_semi").select(
        F.col("path").alias("original"), "record_no", F.struct("header", "seq", "qual").alias("_theirs"))
    checked = (cand.join(mine, "path").join(theirs, ["original", "record_no"])
               .groupBy("path", "original", "records")
               .agg(F.sum(F.when(F.col("_mine") == F.col("_theirs"), 1).otherwise(0)).alias("_same")))
    return checked.filter(F.col("_same") == F.col("records")).select("path", "original", "records")
