"""Plans over per-base depth files kept from earlier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.operators import depth_files as dfo
from depthgauge.operators import summary as sm
from depthgauge.operators.ranking import stored
from depthgauge.operators.stats import with_settings
from depthgauge.plans.context import Context
from depthgauge.session import work_dir
from depthgauge.sources import sinks


def scan_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth rows of '.depth' files with run and barcode taken from the path."""
    ctx = Context.of(spark, data_dir)
    return dfo.scan_depth(ctx.t.seq_runs, ctx.t.depth_files).drop("path")


def depth_file_mean_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth and breadth per sample straight from kept depth files."""
    ctx = Context.of(spark, data_dir)
    return dfo.depth_file_stats(dfo.scan_depth(ctx.t.seq_runs, ctx.t.depth_files), ctx.t.seq_runs)


def stack_sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample statistics from alignments and from depth files in one table."""
    ctx = Context.of(spark, data_dir)
    files = dfo.depth_file_stats(dfo.scan_depth(ctx.t.seq_runs, ctx.t.depth_files), ctx.t.seq_runs)
    return sm.stack_sample_stats({"alignments": ctx.stats, "depth_files": files})


def depth_file_track(ctx: Context, scanned: DataFrame, stride: int = 10) -> DataFrame:
    """Coverage track of depth-file rows: every stride-th base, capped, on the genome axis.

    Contig order and offsets come from the run's genome when it names a FASTA
    file, otherwise from the sample's own reference; other contigs keep
    their own positions (offset 0).
    """
    refs = ctx.sheets.references().groupBy("run_id", "barcode").agg(F.min("ref_id").alias("_sample_ref"))
    genome = ctx.t.seq_runs.select("run_id", F.col("genome").alias("_run_genome"))
    thin = scanned.filter(F.col("pos") % stride == 0).join(genome, "run_id", "left").join(
        refs, ["run_id", "barcode"], "left")
    layout = ctx.layout.select("fasta_path", "contig", "offset", "contig_nr", "color_grp")
    by_run = layout.select(F.col("fasta_path").alias("_run_genome"), "contig",
                           F.col("offset").alias("_o1"), F.col("contig_nr").alias("_n1"), F.col("color_grp").alias("_g1"))
    by_ref = layout.select(F.col("fasta_path").alias("_sample_ref"), "contig",
                           F.col("offset").alias("_o2"), F.col("contig_nr").alias("_n2"), F.col("color_grp").alias("_g2"))
    j = thin.join(by_run, ["_run_genome", "contig"], "left").join(by_ref, ["_sample_ref", "contig"], "left")
    j = with_settings(j, ctx.t.seq_runs)
    return j.select(
        "run_id", "barcode", "contig", "pos",
        (F.coalesce("_o1", "_o2", F.lit(0)) + F.col("pos")).alias("idx"),
        F.least(F.col("depth"), F.col("max_depth").cast("long")).alias("depth"),
        F.coalesce("_n1", "_n2").alias("contig_nr"), F.coalesce("_g1", "_g2").alias("color_grp"))


def qc_report_from_depth_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """QC tables of runs kept as depth files, joined to their sheets; writes the report tables.

    Writes ``all_samples``, ``failing_samples`` and ``coverage_track`` under
    ``out_dir`` (a fresh folder in the shared checkpoint folder by default) and
    returns the all-samples table read back from its Parquet output.
    """
    ctx = Context.of(spark, data_dir)
    scanned = dfo.scan_depth(ctx.t.seq_runs, ctx.t.depth_files)
    # One row per file, kept for all that follows; only the track goes back to the per-base rows.
    stats = stored(dfo.depth_file_stats(scanned, ctx.t.seq_runs, per_file=True), "depth_file_stats")
    scope = stats.select("run_id").distinct()
    summary = sm.with_verdict(sm.sample_summary(stats, ctx.sheets.clean, scope), ctx.settings)
    path = (out_dir or work_dir(spark, "qc_from_depth_files")).rstrip("/")
    published = sinks.publish_tables({
        "all_samples": summary,
        "failing_samples": summary.filter(~F.col("passes")),
        "coverage_track": depth_file_track(ctx, scanned),
    }, path)
    return published["all_samples"].select(
        "run_id", "barcode", "sheet_ord", "sample_id", "reference", "mean_coverage", "percent_over_threshold",
        "passes")
