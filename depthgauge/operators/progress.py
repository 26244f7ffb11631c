"""How coverage grew as a sample's alignment files arrived."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS
from depthgauge.functions.rounding import percent_half_up, round_ratio_half_up
from depthgauge.operators.changes import whole_groups
from depthgauge.operators.depth import SAMPLE_KEY, depth_changes, sample_contigs
from depthgauge.operators.stats import with_settings


def file_order(alignments: DataFrame, run_files: DataFrame) -> DataFrame:
    """Each sample's distinct source files in arrival order: run_id, barcode, source_file, arrived_at, files_so_far."""
    files = alignments.select(*SAMPLE_KEY, "source_file").distinct().join(
        run_files.select(F.col("path").alias("source_file"), F.col("modified").alias("arrived_at")),
        "source_file", "left")
    w = Window.partitionBy(*SAMPLE_KEY).orderBy(F.col("arrived_at").asc_nulls_last(), "source_file")
    return files.select(*SAMPLE_KEY, "source_file", "arrived_at",
                        F.row_number().over(w).cast("long").alias("files_so_far"),
                        F.count("*").over(Window.partitionBy(*SAMPLE_KEY)).alias("files_total"))


# Positions per group of the progress sweep: what a task holds at a time is one depth value for each.
PROGRESS_BIN = 10_000


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch and step: positions that first reach the threshold and the covered bases that the step adds.

    Rows are packed depth changes in order of stretch and step; depth only grows from step to step.
    """
    names = ["run_id", "barcode", "step", "crossed", "added"]
    key, depth, covered = None, np.zeros(0, np.int64), 0
    for heads, owner, at, delta in whole_groups(batches, [*SAMPLE_KEY, "contig", "bin", "step"]):
        first, found = np.searchsorted(owner, np.arange(heads.num_rows + 1)), []
        columns = [heads[c].to_pylist() for c in (*SAMPLE_KEY, "contig", "bin", "step", "size", "threshold")]
        for i, (run_id, barcode, contig, number, step, size, threshold) in enumerate(zip(*columns, strict=True)):
            if (run_id, barcode, contig, number) != key:
                key, depth, covered = (run_id, barcode, contig, number), np.zeros(size, np.int64), 0
            mine = slice(first[i], first[i] + np.searchsorted(at[first[i]:first[i + 1]], size))  # changes past the contig's end are left out
            change = np.zeros(size, np.int64)
            change[at[mine]] = delta[mine]
            change = np.cumsum(change)
            depth += change
            now = int(np.count_nonzero(depth >= threshold)) if threshold > 0 else 0
            found.append((run_id, barcode, step, max(now - covered, 0), int(change.sum())))
            covered = max(now, covered)
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)


def positions_covered(changes: DataFrame, runs: DataFrame, bin_size: int = PROGRESS_BIN) -> DataFrame:
    """What each step adds to a sample: run_id, barcode, step, crossed (positions that first reach the run's threshold), added (covered bases).

    ``changes`` are packed depth changes with their ``step`` and the contig's ``length``.  A task adds up the steps of a
    stretch of ``bin_size`` bases as they pass, however many there are.
    """
    key = [*SAMPLE_KEY, "contig", "bin"]
    size = F.least(F.lit(bin_size).cast("long"), F.col("length") - F.col("bin") * bin_size)
    rows = with_settings(changes.withColumn("size", size).filter("size > 0"), runs).select(
        *key, "step", "size", "threshold", "at", "delta")
    crossed = rows.repartition(*key).sortWithinPartitions(*key, "step").mapInArrow(
        _crossings, "run_id string, barcode string, step long, crossed long, added long")
    return crossed.groupBy(*SAMPLE_KEY, "step").agg(*[F.sum(c).cast("long").alias(c) for c in ("crossed", "added")])


def coverage_progress(alignments: DataFrame, run_files: DataFrame, sample_ctgs: DataFrame, runs: DataFrame,
                      bin_size: int = PROGRESS_BIN) -> DataFrame:
    """Mean depth and breadth of each sample after each of its files, in arrival order.

    Depth after step f is the sum of the depth of files 1..f.  The depth sum
    per step is additive, so each file's covered bases are summed once and
    accumulated over steps.  Breadth adds up the positions that first reach the
    threshold at each step (:func:`positions_covered`).
    """
    order = file_order(alignments, run_files)
    changes = depth_changes(alignments, bin_size, keys=(*SAMPLE_KEY, "source_file")).join(
        order.select(*SAMPLE_KEY, "source_file", F.col("files_so_far").alias("step")), [*SAMPLE_KEY, "source_file"]).drop("source_file")
    grown = positions_covered(changes.join(sample_ctgs.select(*SAMPLE_KEY, "contig", "length"), [*SAMPLE_KEY, "contig"]), runs, bin_size)

    genome = sample_ctgs.groupBy(*SAMPLE_KEY).agg(F.sum("length").cast("long").alias("genome_length"))
    steps = order.join(grown.withColumnRenamed("step", "files_so_far"), [*SAMPLE_KEY, "files_so_far"], "left")
    upto = Window.partitionBy(*SAMPLE_KEY).orderBy("files_so_far").rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
    steps = steps.select(
        *SAMPLE_KEY, "source_file", "arrived_at", "files_so_far",
        F.sum(F.coalesce("added", F.lit(0))).over(upto).alias("depth_sum"),
        F.sum(F.coalesce("crossed", F.lit(0))).over(upto).alias("at_pos"))
    out = with_settings(steps.join(genome, list(SAMPLE_KEY), "left"), runs)
    at = F.when(F.col("threshold") <= 0, F.col("genome_length")).otherwise(F.col("at_pos"))
    return out.select(
        *SAMPLE_KEY, "source_file", "arrived_at", "files_so_far",
        round_ratio_half_up(F.col("depth_sum"), F.col("genome_length")).alias("mean_coverage"),
        percent_half_up(at, F.col("genome_length")).alias("percent_over_threshold"),
    )


def time_to_qc_pass(progress: DataFrame, runs: DataFrame, qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """When each sample first reached the QC breadth, after how many files, and hours after submission."""
    passed = F.when(F.col("percent_over_threshold") >= qc_percent, F.struct("arrived_at", "files_so_far"))
    # Samples that never pass stay too, so the progress is gone through once.
    samples = progress.groupBy(*SAMPLE_KEY).agg(
        F.min_by(passed, F.when(passed.isNotNull(), F.col("files_so_far"))).alias("_first")).join(
        runs.select("run_id", "submitted_at"), "run_id", "left")
    passed_at = F.col("_first.arrived_at")
    hours = (F.unix_micros(passed_at) - F.unix_micros("submitted_at")) / F.lit(3_600_000_000.0)
    return samples.select(*SAMPLE_KEY, passed_at.alias("passed_at"),
                          F.col("_first.files_so_far").alias("files_needed"), hours.alias("hours_from_start"))


def report_log(changes: DataFrame, samples: DataFrame, files: DataFrame, contigs: DataFrame, runs: DataFrame, clean_sheet: DataFrame,
               bin_size: int = PROGRESS_BIN, stride: int = DEFAULTS.stride, qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """What a run's report holds after each newly arrived file: run_id, step, samples, failing and track_rows.

    ``files`` numbers the new files of each run from 1 (run_id, step).  ``changes`` are packed depth changes of each sample and
    ``samples`` (run_id, barcode, ref_id, step) tells when each was first seen; step 0 stands for all that came earlier.
    Everything a report counts only grows with more files, so the counts are sums over samples of the step at which
    each appears and the step at which it passes, and no report is computed anew for each file.
    """
    own = sample_contigs(samples, contigs)
    inside = changes.join(own.select(*SAMPLE_KEY, "contig", "length"), [*SAMPLE_KEY, "contig"])
    genome = own.groupBy(*SAMPLE_KEY).agg(F.sum("length").cast("long").alias("genome_length"),
                                          F.sum(F.expr(f"length div {stride}")).alias("track_rows"))
    upto = Window.partitionBy(*SAMPLE_KEY).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = positions_covered(inside, runs, bin_size).withColumn("covered", F.sum("crossed").over(upto))
    passed = covered.join(genome, list(SAMPLE_KEY)).filter(percent_half_up(F.col("covered"), F.col("genome_length")) >= qc_percent)
    passed = passed.groupBy(*SAMPLE_KEY).agg(F.min("step").alias("passed"))
    lines = clean_sheet.groupBy(*SAMPLE_KEY).agg(F.count("*").alias("lines"))
    each = with_settings(samples, runs).join(genome, list(SAMPLE_KEY), "left").join(passed, list(SAMPLE_KEY), "left").join(
        lines, list(SAMPLE_KEY), "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    at_once = (F.col("threshold") <= 0) & F.col("genome_length").isNotNull()  # positions without depth reach it too
    none = F.lit(0).cast("long")
    seen = each.select("run_id", "step", F.when(F.col("lines") == 0, 1).otherwise(0).alias("samples"), none.alias("passing"),
                       F.coalesce("track_rows", none).alias("track_rows"))
    good = each.select("run_id", F.when(at_once, F.col("step")).otherwise(F.col("passed")).alias("step"), none.alias("samples"),
                       F.greatest("lines", F.lit(1)).alias("passing"), none.alias("track_rows")).filter("step IS NOT NULL")
    listed = clean_sheet.join(files.select("run_id").distinct(), "run_id", "left_semi").groupBy("run_id").agg(F.count("*").alias("samples")).select(
        "run_id", none.alias("step"), "samples", none.alias("passing"), none.alias("track_rows"))
    steps = files.select("run_id", "step", none.alias("samples"), none.alias("passing"), none.alias("track_rows"))
    counts = ("samples", "passing", "track_rows")
    sums = steps.unionByName(seen).unionByName(good).unionByName(listed).groupBy("run_id", "step").agg(*[F.sum(c).alias(c) for c in counts])
    so_far = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.select("run_id", "step", *[F.sum(c).over(so_far).cast("long").alias(c) for c in counts])
    return sums.join(files.select("run_id", "step"), ["run_id", "step"]).select(
        "run_id", "step", "samples", (F.col("samples") - F.col("passing")).alias("failing"), "track_rows")
