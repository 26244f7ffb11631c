"""Genome, region and plot-track plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthgauge.operators import amplicons as amp
from depthgauge.operators import tracks as tr
from depthgauge.config import DEFAULTS
from depthgauge.operators.depth import SAMPLE_KEY, stride_positions
from depthgauge.plans.context import Context
from depthgauge.sources import fasta


def scan_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contig table of every genome file: name, description, file order, length."""
    return fasta.scan_fasta(Context.of(spark, data_dir).t.genome_lines)


def genome_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts per contig, with masked (lower-case) and unknown positions and GC percent."""
    return fasta.genome_composition(Context.of(spark, data_dir).t.genome_lines)


def contig_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contigs numbered by name with their plot color group."""
    return tr.contig_rank(Context.of(spark, data_dir).contigs)


def genome_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contig offsets on each genome's end-to-end axis."""
    return tr.genome_index(Context.of(spark, data_dir).contigs)


def contig_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contig and color group pairs of every genome."""
    return tr.contig_groups(Context.of(spark, data_dir).contigs)


def cap_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-base depth capped at the run's maximum plotted depth."""
    ctx = Context.of(spark, data_dir)
    return tr.cap_depth(ctx.depth.dense(), ctx.t.seq_runs)


def downsample_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-base depth at every tenth position of each contig."""
    ctx = Context.of(spark, data_dir)
    return stride_positions(ctx.depth.pieces, DEFAULTS.stride)


def coverage_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage plot data: capped depth at every tenth base on the genome axis."""
    ctx = Context.of(spark, data_dir)
    return tr.coverage_track(ctx.depth.pieces, ctx.samples_layout, ctx.t.seq_runs)


def large_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample, contigs with at least 1000 positions."""
    return tr.large_contigs(Context.of(spark, data_dir).depth.contigs)


def keep_large_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage track restricted to contigs of at least 1000 positions."""
    ctx = Context.of(spark, data_dir)
    track = tr.coverage_track(ctx.depth.pieces, ctx.samples_layout, ctx.t.seq_runs)
    return track.join(tr.large_contigs(ctx.depth.contigs), [*SAMPLE_KEY, "contig"], "left_semi")


def track_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest axis position of each sample's thinned track."""
    return tr.track_extent(Context.of(spark, data_dir).samples_layout)


def scan_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region lines of every BED file: contig, start, stop in file order."""
    return Context.of(spark, data_dir).regions


def region_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run region with its contig's color group."""
    ctx = Context.of(spark, data_dir)
    return tr.region_groups(ctx.run_regions, tr.contig_groups(ctx.contigs))


def locate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run regions placed on the genome axis."""
    ctx = Context.of(spark, data_dir)
    return tr.locate_regions(ctx.run_regions, tr.genome_index(ctx.contigs))


def region_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions numbered within their contig and alternated between two lanes."""
    return tr.region_lanes(Context.of(spark, data_dir).run_regions)


def region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions numbered across the run with their axis midpoints."""
    ctx = Context.of(spark, data_dir)
    return tr.region_labels(tr.locate_regions(ctx.run_regions, tr.genome_index(ctx.contigs)))


def region_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region plot data of each run."""
    ctx = Context.of(spark, data_dir)
    return tr.region_track(ctx.run_regions, tr.genome_index(ctx.contigs), tr.contig_groups(ctx.contigs))


def amplicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth and breadth of every region for every sample of runs with a region file."""
    ctx = Context.of(spark, data_dir)
    return amp.amplicon_coverage(ctx.depth.pieces, ctx.depth.contigs, ctx.run_regions, ctx.t.seq_runs)


def amplicon_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions whose mean depth stays below the run's threshold."""
    ctx = Context.of(spark, data_dir)
    cov = amp.amplicon_coverage(ctx.depth.pieces, ctx.depth.contigs, ctx.run_regions, ctx.t.seq_runs)
    return amp.amplicon_dropouts(cov, ctx.t.seq_runs)


def region_dropout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and amplicon region, how many samples dropped out, to spot failing primer pairs."""
    ctx = Context.of(spark, data_dir)
    cov = amp.amplicon_coverage(ctx.depth.pieces, ctx.depth.contigs, ctx.run_regions, ctx.t.seq_runs)
    return amp.region_dropout_counts(cov, ctx.t.seq_runs)


def region_dropout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each amplicon region dropped out, run after run."""
    ctx = Context.of(spark, data_dir)
    return amp.region_dropout_history(region_dropout_counts(spark, data_dir), ctx.regions, ctx.t.seq_runs)
