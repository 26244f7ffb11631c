"""Plot data: contig numbering, the genome-wide axis, coverage tracks and region tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS
from depthgauge.functions.rounding import int_div
from depthgauge.functions.text import color_group
from depthgauge.operators.depth import SAMPLE_KEY, stride_positions
from depthgauge.operators.stats import with_settings


def contig_rank(contigs: DataFrame) -> DataFrame:
    """fasta_path, contig, contig_ord, contig_nr (rank by binary name order), color_grp."""
    w = Window.partitionBy("fasta_path").orderBy("contig")
    ranked = contigs.select("fasta_path", "contig", "contig_ord", F.dense_rank().over(w).cast("int").alias("contig_nr"))
    return ranked.withColumn("color_grp", color_group(F.col("contig_nr")))


def genome_index(contigs: DataFrame) -> DataFrame:
    """fasta_path, contig, contig_ord, length, offset (contigs laid end to end in file order), genome_length."""
    before = Window.partitionBy("fasta_path").orderBy("contig_ord").rowsBetween(Window.unboundedPreceding, -1)
    return contigs.select(
        "fasta_path", "contig", "contig_ord", "length",
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"),
        F.sum("length").over(Window.partitionBy("fasta_path")).cast("long").alias("genome_length"),
    )


def contig_layout(contigs: DataFrame) -> DataFrame:
    """Everything the plots need per contig: index columns plus contig_nr and color_grp."""
    return genome_index(contigs).join(
        contig_rank(contigs).select("fasta_path", "contig", "contig_nr", "color_grp"), ["fasta_path", "contig"])


def contig_groups(contigs: DataFrame) -> DataFrame:
    """Distinct (fasta_path, contig, color_grp) pairs used to color regions like their contigs."""
    return contig_rank(contigs).select("fasta_path", "contig", "color_grp").distinct()


def sample_layout(sample_ctgs: DataFrame, layout: DataFrame) -> DataFrame:
    """Per sample and contig: offset, length, contig_nr, color_grp of the sample's genome."""
    return sample_ctgs.join(
        layout.select(F.col("fasta_path").alias("ref_id"), "contig", "offset", "contig_nr", "color_grp"),
        ["ref_id", "contig"],
    ).select(*SAMPLE_KEY, "ref_id", "contig", "contig_ord", "length", "offset", "contig_nr", "color_grp")


def cap_depth(dense: DataFrame, runs: DataFrame) -> DataFrame:
    """Per-base depth capped at the run's max_depth (400 when unset)."""
    return with_settings(dense, runs).select(
        *SAMPLE_KEY, "contig", "pos", F.least(F.col("depth"), F.col("max_depth").cast("long")).alias("depth"))


def coverage_track(pieces: DataFrame, samples_layout: DataFrame, runs: DataFrame,
                   stride: int = DEFAULTS.stride) -> DataFrame:
    """Capped depth at every stride-th base of each contig, on the genome-wide axis.

    Columns: run_id, barcode, contig, pos, idx, depth, contig_nr, color_grp.
    Positions are generated directly from the constant-depth pieces, so the
    per-base table is never built.
    """
    thinned = stride_positions(pieces, stride)
    capped = with_settings(thinned, runs)
    joined = capped.join(samples_layout.select(*SAMPLE_KEY, "contig", "offset", "contig_nr", "color_grp"),
                         [*SAMPLE_KEY, "contig"])
    return joined.select(
        *SAMPLE_KEY, "contig", "pos", (F.col("offset") + F.col("pos")).alias("idx"),
        F.least(F.col("depth"), F.col("max_depth").cast("long")).alias("depth"), "contig_nr", "color_grp")


def large_contigs(sample_ctgs: DataFrame, min_contig: int = DEFAULTS.min_contig) -> DataFrame:
    """Per sample, contigs with at least ``min_contig`` positions: run_id, barcode, contig, positions."""
    return sample_ctgs.filter(F.col("length") >= min_contig).select(
        *SAMPLE_KEY, "contig", F.col("length").alias("positions"))


def track_extent(samples_layout: DataFrame, stride: int = DEFAULTS.stride) -> DataFrame:
    """Least and greatest axis position of each sample's thinned track, computed from contig sizes."""
    plotted = samples_layout.filter(F.col("length") >= stride)
    last = int_div(F.col("length"), F.lit(stride)) * stride
    return plotted.groupBy(*SAMPLE_KEY).agg(
        F.min(F.col("offset") + stride).cast("long").alias("min_idx"),
        F.max(F.col("offset") + last).cast("long").alias("max_idx"),
    )


def run_regions(runs: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions of each run's region file: run_id, genome, region_ord, contig, start, stop."""
    return runs.filter(F.col("region_file").isNotNull()).select(
        "run_id", "genome", F.col("region_file").alias("bed_file")
    ).join(regions, "bed_file").select("run_id", "genome", "region_ord", "contig", "start", "stop")


def region_groups(run_regs: DataFrame, groups: DataFrame) -> DataFrame:
    """Each run region with its contig's color group in the run's genome (null if absent)."""
    g = groups.select(F.col("fasta_path").alias("genome"), "contig", "color_grp")
    return run_regs.join(g, ["genome", "contig"], "left").select(
        "run_id", "region_ord", "contig", "start", "stop", "color_grp")


def locate_regions(run_regs: DataFrame, index: DataFrame) -> DataFrame:
    """Regions placed on the genome axis, start and stop unshifted; out-of-range ends are null."""
    ix = index.select(F.col("fasta_path").alias("genome"), "contig", "offset", "length")
    j = run_regs.join(ix, ["genome", "contig"], "left")
    start_ok = (F.col("start") >= 0) & (F.col("start") <= F.col("length"))
    stop_ok = (F.col("stop") >= 1) & (F.col("stop") <= F.col("length"))
    return j.select(
        "run_id", "region_ord", "contig", "start", "stop",
        F.when(start_ok, F.col("offset") + F.col("start")).alias("idx_start"),
        F.when(stop_ok, F.col("offset") + F.col("stop")).alias("idx_stop"),
    )


def region_lanes(run_regs: DataFrame) -> DataFrame:
    """dodge: order of a region among its run's regions on the same contig; lane: dodge mod 2."""
    w = Window.partitionBy("run_id", "contig").orderBy("region_ord")
    dodge = F.row_number().over(w).cast("int")
    return run_regs.select("run_id", "region_ord", "contig", dodge.alias("dodge"), (dodge % 2).cast("int").alias("lane"))


def region_labels(located: DataFrame) -> DataFrame:
    """region_label: order of a region among all its run's regions; mid: axis midpoint."""
    w = Window.partitionBy("run_id").orderBy("region_ord")
    return located.select(
        "run_id", "region_ord", F.row_number().over(w).cast("int").alias("region_label"),
        ((F.col("idx_start") + F.col("idx_stop")) / 2.0).alias("mid"))


def region_track(run_regs: DataFrame, index: DataFrame, groups: DataFrame) -> DataFrame:
    """Regions with axis positions, lane, label, midpoint and color group, one row per run and region."""
    located = locate_regions(run_regs, index)
    key = ["run_id", "region_ord"]
    return (
        located.join(region_lanes(run_regs).drop("contig"), key)
        .join(region_labels(located), key)
        .join(region_groups(run_regs, groups).select(*key, "color_grp"), key)
        .select("run_id", "region_ord", "contig", "start", "stop", "idx_start", "idx_stop", "dodge", "lane",
                "region_label", "mid", "color_grp")
    )
