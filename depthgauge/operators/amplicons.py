"""Per-region (amplicon) coverage and dropouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.functions.rounding import percent_half_up, round_ratio_half_up
from depthgauge.operators.depth import SAMPLE_KEY
from depthgauge.operators.intervals import overlap_join
from depthgauge.operators.stats import with_settings

# Bin size of the region-to-depth overlap join; about one amplicon, so each
# depth piece meets only the few regions that actually overlap it.
REGION_BIN = 2_000


def amplicon_coverage(pieces: DataFrame, sample_ctgs: DataFrame, run_regs: DataFrame, runs: DataFrame,
                      bin_size: int = REGION_BIN) -> DataFrame:
    """Mean depth and breadth of every region for every sample of runs with a region file.

    Region positions are start+1 through stop (BED is 0-based, half-open),
    clipped to the contig.  Columns: run_id, barcode, region_ord, contig,
    positions, depth_sum, mean_depth, percent_over_threshold (both null when
    positions is 0).  Regions on contigs outside the sample's genome give no row.
    """
    regs = run_regs.select("run_id", "region_ord", "contig", "start", "stop")
    per_sample = sample_ctgs.select(*SAMPLE_KEY, "contig", "length").join(regs, ["run_id", "contig"])
    per_sample = per_sample.select(
        *SAMPLE_KEY, "region_ord", "contig",
        F.greatest(F.col("start") + 1, F.lit(1)).alias("r_lo"),
        F.least(F.col("stop"), F.col("length")).alias("r_hi"),
    ).withColumn("positions", F.greatest(F.col("r_hi") - F.col("r_lo") + 1, F.lit(0)).cast("long"))
    p = with_settings(pieces, runs).select(*SAMPLE_KEY, "contig", "start", "stop", "depth", "threshold")
    hits = overlap_join(p, per_sample.filter(F.col("positions") > 0), [*SAMPLE_KEY, "contig"],
                        ("start", "stop"), ("r_lo", "r_hi"), bin_size)
    sums = hits.groupBy(*SAMPLE_KEY, "region_ord").agg(
        F.sum(F.col("depth") * F.col("overlap")).cast("long").alias("depth_sum"),
        F.sum(F.when(F.col("depth") >= F.col("threshold"), F.col("overlap")).otherwise(0)).cast("long")
        .alias("at_threshold"),
    )
    out = per_sample.join(sums, [*SAMPLE_KEY, "region_ord"], "left").fillna(0, ["depth_sum", "at_threshold"])
    return out.select(
        *SAMPLE_KEY, "region_ord", "contig", "positions", "depth_sum",
        round_ratio_half_up(F.col("depth_sum"), F.col("positions")).alias("mean_depth"),
        percent_half_up(F.col("at_threshold"), F.col("positions")).alias("percent_over_threshold"),
    )


def amplicon_dropouts(coverage: DataFrame, runs: DataFrame) -> DataFrame:
    """Regions whose unrounded mean depth is below the run's threshold, with a per-sample count."""
    c = with_settings(coverage, runs)
    low = c.filter((F.col("positions") > 0)
                   & (F.col("depth_sum") < F.col("threshold").cast("long") * F.col("positions")))
    w = Window.partitionBy(*SAMPLE_KEY)
    return low.select(*SAMPLE_KEY, "region_ord", "contig", "mean_depth",
                      F.count("*").over(w).cast("long").alias("dropouts_in_sample"))


def region_dropout_counts(coverage: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and region: samples measured, samples whose region mean stays below the threshold, and their share.

    A region that drops out in many samples of a run points at a failing
    primer pair rather than at weak samples.  Columns: run_id, region_ord,
    contig, samples, dropouts, percent_dropped (rounded half up).
    """
    c = with_settings(coverage, runs).filter(F.col("positions") > 0)
    low = F.col("depth_sum") < F.col("threshold").cast("long") * F.col("positions")
    agg = c.groupBy("run_id", "region_ord", "contig").agg(
        F.count("*").alias("samples"), F.sum(F.when(low, 1).otherwise(0)).cast("long").alias("dropouts"))
    return agg.withColumn("percent_dropped", percent_half_up(F.col("dropouts"), F.col("samples")))


def region_dropout_history(counts: DataFrame, regions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each amplicon region's dropouts run by run, to spot a primer pair that degrades.

    ``counts`` comes from :func:`region_dropout_counts`.  ``earlier_percent`` is the share over all the region's earlier
    runs together; ``worse`` tells whether this run's share is greater, compared as fractions.  Both are null for a
    region's first run.
    """
    c = counts.select("run_id", "region_ord", "samples", "dropouts").join(
        runs.select("run_id", F.col("region_file").alias("bed_file"), "submitted_at"), "run_id").join(
        regions, ["bed_file", "region_ord"])
    w = Window.partitionBy("bed_file", "region_ord").orderBy("submitted_at", "run_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    c = c.select("*", F.row_number().over(w).cast("long").alias("run_no"),
                 F.sum("samples").over(before).alias("_samples"), F.sum("dropouts").over(before).alias("_dropouts"))
    return c.select(
        "bed_file", "region_ord", "run_id", "contig", "start", "stop", "submitted_at", "run_no", "samples", "dropouts",
        (F.col("dropouts") * 100 / F.col("samples")).alias("dropout_percent"),
        (F.col("_dropouts") * 100 / F.col("_samples")).alias("earlier_percent"),
        (F.col("dropouts") * F.col("_samples") > F.col("_dropouts") * F.col("samples")).alias("worse"))
