"""Plans that keep per-sample stores and incremental state: alignment store, depth store, resume, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.operators import progress as pg
from depthgauge.operators import store as so
from depthgauge.operators.depth import SAMPLE_KEY, DepthModel
from depthgauge.operators.stats import contig_histogram, sample_stats
from depthgauge.plans.context import Context
from depthgauge.session import work_dir
from depthgauge.sources import sinks


def alignment_store_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load alignments into a per-sample store in genome-coordinate order; returns the stored rows."""
    ctx = Context.of(spark, data_dir)
    path = out_dir or work_dir(spark, "alignment_store")
    rows = so.sort_alignments(ctx.t.alignments, ctx.contigs)
    so.write_alignment_store(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(
        "run_id", "barcode", "ref_id", "source_file", "read_id", "flag", "contig", "pos", "mapq", "cigar",
        "contig_ord", "sort_ord")


def repair_alignment_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the alignments anew without repeated records, in genome order; returns what that changed for each sample."""
    ctx = Context.of(spark, data_dir)
    path = out_dir or work_dir(spark, "repaired_store")
    rows = so.sort_alignments(so.without_repeats(ctx.t.alignments), ctx.contigs)
    so.write_alignment_store(rows, path)
    repaired = spark.read.schema(rows.schema).parquet(path)
    depth = DepthModel(repaired, ctx.contigs, ctx.bin_size)
    return so.repair_report(ctx.t.alignments, repaired, ctx.stats, sample_stats(contig_histogram(depth.pieces), ctx.t.seq_runs))


def merge_alignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append newly arrived records to the per-sample store of stopped runs; returns per-sample row counts.

    The store first holds the rows of files the run's ledger records; the
    rows of all other files are then appended, without deduplication.
    """
    ctx = Context.of(spark, data_dir)
    path = (out_dir or work_dir(spark, "merged_store")).rstrip("/")
    ledger = ctx.t.processed_files
    consumed = ledger.select("run_id", F.col("path").alias("source_file")).distinct()
    runs = ledger.select("run_id").distinct()
    rows = ctx.t.alignments.join(runs, "run_id", "left_semi")
    stored = rows.join(consumed, ["run_id", "source_file"], "left_semi")
    new = rows.join(consumed, ["run_id", "source_file"], "left_anti")
    before = sinks.write_partitioned(stored, path, "run_id", "barcode")  # lists the files of this moment
    after = sinks.write_partitioned(new, path, "run_id", "barcode", mode="append")
    return so.merge_counts(before, after)


def depth_store_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-base depth of every sample as TSV partitioned by run and barcode; returns the rows with contig_ord."""
    ctx = Context.of(spark, data_dir)
    ords = ctx.depth.contigs.select(*SAMPLE_KEY, "contig", "contig_ord")
    pieces = ctx.depth.pieces.join(ords, [*SAMPLE_KEY, "contig"])
    stored = sinks.read_depth_tsv(spark, sinks.write_depth(pieces, out_dir or work_dir(spark, "depth_store")))
    # One row per sample and contig goes to every task, so the stored positions stay where they are read.
    return stored.join(F.broadcast(ords), [*SAMPLE_KEY, "contig"]).select("run_id", "barcode", "contig", "contig_ord", "pos", "depth")


def resume_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restart stopped runs from their ledgers and end with the QC of an uninterrupted run.

    The state is first rebuilt from the files each ledger records (batch 0);
    the run's remaining alignment files are then consumed as batch 1, which
    appends them to the ledger, and the QC tables are rewritten.
    """
    ctx = Context.of(spark, data_dir)
    path = (out_dir or work_dir(spark, "resume")).rstrip("/")
    ledger = ctx.t.processed_files
    stopped = ledger.select("run_id").distinct().join(ctx.alignment_runs, "run_id", "left_semi")
    rows = ctx.t.alignments.join(stopped, "run_id", "left_semi")
    consumed = ledger.select("run_id", F.col("path").alias("source_file")).distinct()
    state = so.QcState(spark, f"{path}/state", ctx.bin_size)
    state.add(rows.join(consumed, ["run_id", "source_file"], "left_semi"), 0)
    state.add(rows.join(consumed, ["run_id", "source_file"], "left_anti"), 1)
    qc = state.qc_summary(ctx.contigs, ctx.t.seq_runs, ctx.sheets.clean, ctx.settings, stopped)
    qc.write.mode("overwrite").parquet(f"{path}/all_samples")
    return spark.read.schema(qc.schema).parquet(f"{path}/all_samples")


def coverage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth and breadth of each sample after each arriving alignment file."""
    ctx = Context.of(spark, data_dir)
    return pg.coverage_progress(ctx.t.alignments, ctx.t.run_files, ctx.depth.contigs, ctx.t.seq_runs)


def time_to_qc_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sample first reached 90 percent breadth, and after how many files."""
    ctx = Context.of(spark, data_dir)
    prog = pg.coverage_progress(ctx.t.alignments, ctx.t.run_files, ctx.depth.contigs, ctx.t.seq_runs)
    return pg.time_to_qc_pass(prog, ctx.t.seq_runs)
