"""Depth and coverage QC plans over alignments kept by the monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.operators import depth as dep
from depthgauge.operators import forecast, pooling
from depthgauge.operators import stats as st
from depthgauge.operators import summary as sm
from depthgauge.plans.context import Context


def filter_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment records that count toward depth (mapped, primary or supplementary, not QC-failed or duplicate)."""
    return dep.filter_alignments(Context.of(spark, data_dir).t.alignments)


def aligned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome intervals covered by each counted alignment, from its position and CIGAR."""
    return dep.aligned_blocks(Context.of(spark, data_dir).t.alignments)


def base_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal constant-depth intervals (depth > 0) per sample and contig."""
    return dep.base_depth(Context.of(spark, data_dir).t.alignments)


def dense_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth at every position of each sample's genome, zeros included."""
    return Context.of(spark, data_dir).depth.dense()


def mean_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean uncapped depth per sample over all positions of its genome."""
    return Context.of(spark, data_dir).stats.select("run_id", "barcode", "genome_length", "depth_sum", "mean_coverage")


def coverage_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each sample's positions whose depth reaches the run's threshold."""
    return Context.of(spark, data_dir).stats.select("run_id", "barcode", "threshold", "genome_length", "at_threshold",
                                                 "percent_over_threshold")


def round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and exactly rounded (half up, two places) mean and breadth per sample."""
    return Context.of(spark, data_dir).stats.select("run_id", "barcode", "mean_raw", "mean_coverage", "breadth_raw",
                                                 "percent_over_threshold")


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample statistics fully joined with the cleaned sample sheets."""
    return Context.of(spark, data_dir).summary


def failing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose rounded breadth is below 90 percent, including those without data."""
    return sm.failing_samples(Context.of(spark, data_dir).summary)


def sequencing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more sequencing each failing sample needs to pass, and which cannot pass however long the run goes on."""
    ctx = Context.of(spark, data_dir)
    return forecast.sequencing_forecast(
        sm.failing_samples(ctx.summary), forecast.depth_factor(ctx.histogram, ctx.t.seq_runs),
        forecast.hours_so_far(ctx.t.alignments, ctx.t.run_files, ctx.t.seq_runs))


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The QC table numbered in report order (run, barcode, sheet line)."""
    return sm.sort_summary(Context.of(spark, data_dir).summary)


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: samples, samples with data, passing and failing."""
    ctx = Context.of(spark, data_dir)
    return sm.run_overview(ctx.summary, ctx.samples_with_data)


def sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample id across runs: how often seen, best breadth, latest run."""
    ctx = Context.of(spark, data_dir)
    return sm.sample_history(ctx.summary, ctx.t.seq_runs)


def contig_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth and breadth per sample and contig."""
    ctx = Context.of(spark, data_dir)
    return st.contig_stats(ctx.histogram, ctx.t.seq_runs)


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions per capped depth value for every sample."""
    ctx = Context.of(spark, data_dir)
    return st.capped_histogram(ctx.histogram, ctx.t.seq_runs)


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile depth over each sample's positions."""
    ctx = Context.of(spark, data_dir)
    return st.depth_quantiles(ctx.histogram, {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def low_coverage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal stretches of each sample's genome with depth below the run's threshold."""
    ctx = Context.of(spark, data_dir)
    return st.low_coverage_intervals(ctx.depth.pieces, ctx.t.seq_runs, ctx.bin_size)


def mapping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped share of primary records, with counts of other record kinds, per sample."""
    return st.mapping_rate(Context.of(spark, data_dir).t.alignments)


def approx_distinct_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct reads behind each sample's records."""
    return st.approx_distinct_reads(Context.of(spark, data_dir).t.alignments)


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-samples QC table with threshold and verdict (computed, not published)."""
    return Context.of(spark, data_dir).qc_summary


def entry_summary(ctx: Context) -> DataFrame:
    return ctx.qc_summary.orderBy("run_id", "barcode", F.col("sheet_ord").asc_nulls_last())


def depth_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenness of each sample's depth: fold-80 penalty and share of positions near the mean."""
    return st.depth_uniformity(Context.of(spark, data_dir).histogram)


def pooled_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether all libraries of a sample together pass QC where single ones fail."""
    ctx = Context.of(spark, data_dir)
    return pooling.pooled_sample_coverage(ctx.depth, ctx.histogram, ctx.sheets.clean, ctx.t.seq_runs)
