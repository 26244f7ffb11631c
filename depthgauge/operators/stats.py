"""Coverage statistics from constant-depth pieces: means, breadth, histograms, quantiles, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS, NON_PRIMARY_FLAGS, FLAG_DUPLICATE, FLAG_QC_FAIL, FLAG_SECONDARY, \
    FLAG_SUPPLEMENTARY, FLAG_UNMAPPED
from depthgauge.functions.rounding import percent_half_up, ratio, round_ratio_half_up
from depthgauge.operators.depth import SAMPLE_KEY, merge_across_bins


def run_settings(runs: DataFrame) -> DataFrame:
    """run_id, threshold, max_depth with the defaults filled in (30 and 400)."""
    return runs.select(
        "run_id",
        F.coalesce(F.col("threshold"), F.lit(DEFAULTS.threshold)).cast("int").alias("threshold"),
        F.coalesce(F.col("max_depth"), F.lit(DEFAULTS.max_depth)).cast("int").alias("max_depth"),
    )


def with_settings(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each row's run threshold and max_depth; runs absent from ``runs`` get the defaults."""
    return df.join(run_settings(runs), "run_id", "left").withColumn(
        "threshold", F.coalesce("threshold", F.lit(DEFAULTS.threshold)).cast("int")
    ).withColumn("max_depth", F.coalesce("max_depth", F.lit(DEFAULTS.max_depth)).cast("int"))


def contig_histogram(pieces: DataFrame) -> DataFrame:
    """Positions per depth value: run_id, barcode, contig, depth, positions.

    Small however deep the data: at most one row per distinct depth value per contig.
    """
    return pieces.groupBy(*SAMPLE_KEY, "contig", "depth").agg(
        F.sum(F.col("stop") - F.col("start") + 1).cast("long").alias("positions"))


def _at_threshold(positions: F.Column) -> F.Column:
    return F.sum(F.when(F.col("depth") >= F.col("threshold"), positions).otherwise(0)).cast("long")


def sample_stats(histogram: DataFrame, runs: DataFrame) -> DataFrame:
    """Per sample: threshold, genome_length, depth_sum, at_threshold and raw and rounded mean and breadth."""
    h = with_settings(histogram, runs)
    agg = h.groupBy(*SAMPLE_KEY, "threshold").agg(
        F.sum("positions").cast("long").alias("genome_length"),
        F.sum(F.col("depth") * F.col("positions")).cast("long").alias("depth_sum"),
        _at_threshold(F.col("positions")).alias("at_threshold"),
    )
    return agg.select(
        *SAMPLE_KEY, "threshold", "genome_length", "depth_sum", "at_threshold",
        ratio(F.col("depth_sum"), F.col("genome_length")).alias("mean_raw"),
        round_ratio_half_up(F.col("depth_sum"), F.col("genome_length")).alias("mean_coverage"),
        ratio(F.col("at_threshold") * 100, F.col("genome_length")).alias("breadth_raw"),
        percent_half_up(F.col("at_threshold"), F.col("genome_length")).alias("percent_over_threshold"),
    )


def contig_stats(histogram: DataFrame, runs: DataFrame) -> DataFrame:
    """Per sample and contig: length, depth_sum, at_threshold, rounded mean and breadth."""
    h = with_settings(histogram, runs)
    agg = h.groupBy(*SAMPLE_KEY, "contig", "threshold").agg(
        F.sum("positions").cast("long").alias("length"),
        F.sum(F.col("depth") * F.col("positions")).cast("long").alias("depth_sum"),
        _at_threshold(F.col("positions")).alias("at_threshold"),
    )
    return agg.select(
        *SAMPLE_KEY, "contig", "length", "depth_sum", "at_threshold",
        round_ratio_half_up(F.col("depth_sum"), F.col("length")).alias("mean_coverage"),
        percent_half_up(F.col("at_threshold"), F.col("length")).alias("percent_over_threshold"),
    )


def capped_histogram(histogram: DataFrame, runs: DataFrame) -> DataFrame:
    """Positions per capped depth value: run_id, barcode, depth, positions."""
    h = with_settings(histogram, runs)
    return h.groupBy(*SAMPLE_KEY, F.least(F.col("depth"), F.col("max_depth").cast("long")).alias("depth")).agg(
        F.sum("positions").cast("long").alias("positions"))


def depth_quantiles(histogram: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Depth at the given quantiles of each sample's positions, zeros included.

    For each quantile q the value is the depth of the position of rank
    max(1, ceil(q N)) in ascending order, found exactly from the cumulative
    histogram rather than by sorting positions.
    """
    per_sample = histogram.groupBy(*SAMPLE_KEY, "depth").agg(F.sum("positions").alias("n"))
    w = Window.partitionBy(*SAMPLE_KEY).orderBy("depth")
    cum = per_sample.select(
        *SAMPLE_KEY, "depth",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy(*SAMPLE_KEY)).alias("total"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.greatest(F.lit(1), F.ceil(F.col("total") * q)), F.col("depth"))).alias(name)
        for name, q in quantiles.items()
    ]
    return cum.groupBy(*SAMPLE_KEY).agg(F.max("total").cast("long").alias("positions"), *picks)


def low_coverage_intervals(pieces: DataFrame, runs: DataFrame, bin_size: int = DEFAULTS.bin_size) -> DataFrame:
    """Maximal stretches with depth below the run's threshold.

    Columns: run_id, barcode, contig, start, stop, length, max_depth_in.  No
    rows when the threshold is 0 or less.
    """
    low = with_settings(pieces, runs).filter(F.col("depth") < F.col("threshold"))
    w = Window.partitionBy(*SAMPLE_KEY, "contig", "bin").orderBy("start")
    low = low.withColumn("_new", F.when(F.lag("stop").over(w) + 1 == F.col("start"), 0).otherwise(1))
    low = low.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs_in_bin = low.groupBy(*SAMPLE_KEY, "contig", "bin", "_grp").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.max("depth").alias("max_depth_in")
    ).drop("_grp")
    merged = merge_across_bins(runs_in_bin, [*SAMPLE_KEY, "contig"], [], bin_size,
                               {"max_depth_in": F.max("max_depth_in")})
    return merged.select(*SAMPLE_KEY, "contig", "start", "stop",
                         (F.col("stop") - F.col("start") + 1).alias("length"),
                         F.col("max_depth_in").cast("long"))


def mapping_rate(alignments: DataFrame) -> DataFrame:
    """Mapped share of primary records per sample, with secondary, supplementary, QC-fail and duplicate counts."""
    flag = F.col("flag")

    def count_if(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    primary = flag.bitwiseAND(F.lit(NON_PRIMARY_FLAGS)) == 0
    agg = alignments.groupBy(*SAMPLE_KEY).agg(
        count_if(primary).alias("primary"),
        count_if(primary & (flag.bitwiseAND(F.lit(FLAG_UNMAPPED)) == 0)).alias("mapped"),
        count_if(flag.bitwiseAND(F.lit(FLAG_SECONDARY)) != 0).alias("secondary"),
        count_if(flag.bitwiseAND(F.lit(FLAG_SUPPLEMENTARY)) != 0).alias("supplementary"),
        count_if(flag.bitwiseAND(F.lit(FLAG_QC_FAIL)) != 0).alias("qc_fail"),
        count_if(flag.bitwiseAND(F.lit(FLAG_DUPLICATE)) != 0).alias("duplicate"),
    )
    return agg.withColumn("percent_mapped", percent_half_up(F.col("mapped"), F.col("primary")))


def approx_distinct_reads(alignments: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Exact record count and a HyperLogLog++ estimate of distinct read ids per sample.

    The sketch is a fixed-size partial aggregate, so a sample with billions of
    records costs no more shuffle than a small one.  The default relative
    standard deviation keeps the estimate within 2 percent with a wide margin.
    """
    return alignments.groupBy(*SAMPLE_KEY).agg(
        F.count("*").alias("records"),
        F.approx_count_distinct("read_id", rsd).cast("long").alias("distinct_reads"),
    )


def depth_uniformity(histogram: DataFrame) -> DataFrame:
    """How evenly each sample's depth is spread over its genome, from the depth histogram.

    Columns: run_id, barcode, genome_length, mean_coverage (rounded), p20_depth
    (the depth that 80 % of positions reach: rank max(1, ceil(0.2 N))),
    fold_80_penalty (mean / p20_depth, rounded; null when p20_depth is 0),
    percent_within_20pct_of_mean (positions whose depth is within 20 % of the
    unrounded mean) and zero_positions.  All comparisons are exact integer
    arithmetic: |d - S/N| <= S/(5N) is tested as 5 |d N - S| <= S.
    """
    per = histogram.groupBy(*SAMPLE_KEY, "depth").agg(F.sum("positions").cast("long").alias("n"))
    w = Window.partitionBy(*SAMPLE_KEY)
    wo = w.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per.select(*SAMPLE_KEY, "depth", "n", F.sum("n").over(wo).alias("cum"),
                     F.sum("n").over(w).alias("total"),
                     F.sum(F.col("depth") * F.col("n")).over(w).alias("depth_sum"))
    within = F.abs(F.col("depth") * F.col("total") - F.col("depth_sum")) * 5 <= F.col("depth_sum")
    agg = cum.groupBy(*SAMPLE_KEY).agg(
        F.max("total").alias("genome_length"), F.max("depth_sum").alias("depth_sum"),
        F.min(F.when(F.col("cum") >= F.greatest(F.lit(1), F.ceil(F.col("total") * 0.2)), F.col("depth")))
        .alias("p20_depth"),
        F.sum(F.when(within, F.col("n")).otherwise(0)).cast("long").alias("within"),
        F.sum(F.when(F.col("depth") == 0, F.col("n")).otherwise(0)).cast("long").alias("zero_positions"),
    )
    return agg.select(
        *SAMPLE_KEY, F.col("genome_length").cast("long"),
        round_ratio_half_up(F.col("depth_sum"), F.col("genome_length")).alias("mean_coverage"),
        F.col("p20_depth").cast("long"),
        round_ratio_half_up(F.col("depth_sum"), F.col("genome_length") * F.col("p20_depth")).alias("fold_80_penalty"),
        percent_half_up(F.col("within"), F.col("genome_length")).alias("percent_within_20pct_of_mean"),
        "zero_positions",
    )
