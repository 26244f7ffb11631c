"""Per-base depth from alignments, computed as constant-depth intervals.

Depth is never materialized per base unless the output itself is per base.
Each counted alignment becomes covered blocks; each block becomes a +1 event
at its first position and a -1 event after its last; events are summed per
position and a running sum gives the depth of every interval between
consecutive events.

Positions are cut into bins of ``bin_size`` bases.  Blocks are split at bin
edges, and the running sum is taken per (sample, contig, bin), so a
deeply sequenced sample or a long chromosome spreads over many tasks instead of
one.  Intervals that meet at a bin edge are merged afterwards on a table with
at most two rows per bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS, DEPTH_EXCLUDE_FLAGS
from depthgauge.functions.cigar import cigar_blocks
from depthgauge.functions.rounding import int_div
from depthgauge.operators.changes import added_events, depth_pieces, packed_events, packed_records

SAMPLE_KEY = ("run_id", "barcode")
ALIGNMENT_COLUMNS = ("run_id", "barcode", "ref_id", "source_file", "read_id", "flag", "contig", "pos",
                     "mapq", "cigar")


def counts_toward_depth() -> Column:
    """Whether an alignment record counts toward depth, by its flag and contig."""
    return (F.col("flag").bitwiseAND(F.lit(DEPTH_EXCLUDE_FLAGS)) == 0) & (F.col("contig") != "*")


def filter_alignments(alignments: DataFrame) -> DataFrame:
    """Alignment records that count toward depth.

    Mapped, primary or supplementary, not QC-failed and not duplicates: no bit of
    1796 set, and a placed contig.  There is no mapping-quality cut, and repeated
    records are all kept (each counts).
    """
    return alignments.filter(counts_toward_depth())


def aligned_blocks(alignments: DataFrame) -> DataFrame:
    """Covered intervals of every counted alignment, one row per block.

    Columns: run_id, barcode, source_file, read_id, flag, contig, pos, cigar,
    block_ord (1-based within the record), lo, hi (1-based, half-open).
    """
    counted = filter_alignments(alignments)
    return counted.select(
        "run_id", "barcode", "source_file", "read_id", "flag", "contig", "pos", "cigar",
        F.posexplode(cigar_blocks("pos", "cigar")).alias("_i", "_b"),
    ).select(
        "run_id", "barcode", "source_file", "read_id", "flag", "contig", "pos", "cigar",
        (F.col("_i") + 1).cast("int").alias("block_ord"),
        F.col("_b.lo").alias("lo"), F.col("_b.hi").alias("hi"),
    ).filter(F.col("hi") > F.col("lo"))


def depth_changes(alignments: DataFrame, bin_size: int = DEFAULTS.bin_size, keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Depth changes of the counted alignments in packed rows (:mod:`depthgauge.operators.changes`): keys..., contig, bin, at, delta."""
    return packed_records(filter_alignments(alignments), [*keys, "contig"], bin_size)


def depth_events(alignments: DataFrame, bin_size: int = DEFAULTS.bin_size,
                 keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Net depth change per position: keys..., contig, bin, pos, delta (never 0).

    Each block is cut at bin edges; a piece adds +1 at its first position and
    -1 after its last unless that is the bin's end.  Changes travel packed, so
    neither a shuffle nor a task holds a row per position.
    """
    return added_events(depth_changes(alignments, bin_size, keys), [*keys, "contig"], bin_size)


def _packed(events: DataFrame, keys: Sequence[str], bin_size: int) -> DataFrame:
    return events if "at" in events.columns else packed_events(events, [*keys, "contig"], bin_size)


def merge_across_bins(runs: DataFrame, group: Sequence[str], label: Sequence[str], bin_size: int,
                      merged: dict[str, Column]) -> DataFrame:
    """Merge runs that meet at bin edges into maximal runs.

    ``runs`` has group columns, ``bin``, ``start`` and ``stop`` (inclusive),
    the ``label`` columns that must be equal for two touching runs to merge,
    and the columns named in ``merged``, whose values are combined by the given
    aggregate expressions.  Within a bin runs are assumed maximal already.  Only
    runs touching a bin edge (at most two per bin) take part in the window, so
    its partitions stay small even for a long chromosome.
    """
    bin_start = F.col("bin") * bin_size + 1
    bin_end = (F.col("bin") + 1) * bin_size
    at_edge = (F.col("start") == bin_start) | (F.col("stop") == bin_end)
    runs = runs.withColumn("_edge", at_edge)
    inner = runs.filter(~F.col("_edge")).drop("_edge", "bin")
    edge = runs.filter(F.col("_edge")).drop("_edge")
    w = Window.partitionBy(*group).orderBy("start")
    touching = F.lag("stop").over(w) + 1 == F.col("start")
    same = F.lit(True)
    for c in label:
        same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    edge = edge.withColumn("_new", F.when(touching & same, 0).otherwise(1))
    edge = edge.withColumn("_chain", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = edge.groupBy(*group, "_chain").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"),
        *[F.first(c).alias(c) for c in label],
        *[expr.alias(name) for name, expr in merged.items()],
    ).drop("_chain")
    cols = [*group, "start", "stop", *label, *merged.keys()]
    return inner.select(*cols).unionByName(joined.select(*cols))


def base_depth(alignments: DataFrame, bin_size: int = DEFAULTS.bin_size,
               keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Maximal constant-depth intervals with depth > 0 per sample and contig.

    Columns: run_id, barcode, contig, start, stop (1-based, inclusive), depth.
    The result does not depend on input order or partitioning.
    """
    return segments_from_events(depth_changes(alignments, bin_size, keys), bin_size, keys)


def segments_from_events(events: DataFrame, bin_size: int = DEFAULTS.bin_size,
                         keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Maximal depth > 0 intervals from the rows of :func:`depth_events` or :func:`depth_changes`."""
    whole = _packed(events, keys, bin_size).withColumn("length", (F.col("bin") + 1) * bin_size)
    segs = depth_pieces(whole, [*keys, "contig"], bin_size).filter(F.col("depth") > 0)
    out = merge_across_bins(segs, [*keys, "contig"], ["depth"], bin_size, {})
    return out.select(*keys, "contig", F.col("start").cast("long"), F.col("stop").cast("long"),
                      F.col("depth").cast("long"))


def sample_genomes(alignments: DataFrame) -> DataFrame:
    """Each sample with alignment rows and the genome it is read against: run_id, barcode, ref_id.

    Every row counts, even unmapped ones; if rows name different genomes the
    least ref_id wins.
    """
    return alignments.groupBy(*SAMPLE_KEY).agg(F.min("ref_id").alias("ref_id"))


def sample_contigs(samples: DataFrame, contigs: DataFrame) -> DataFrame:
    """Contigs of each sample's genome: run_id, barcode, ref_id, contig, contig_ord, length."""
    return samples.join(
        contigs.select(F.col("fasta_path").alias("ref_id"), "contig", "contig_ord", "length"), "ref_id"
    ).select(*SAMPLE_KEY, "ref_id", "contig", "contig_ord", "length")


def genome_pieces(events: DataFrame, sample_ctgs: DataFrame, bin_size: int = DEFAULTS.bin_size,
                  keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Constant-depth pieces covering every position of each sample's genome, zeros included.

    Columns: the keys, contig, bin, start, stop, depth.  Every position
    1..length of every contig lies in exactly one piece; pieces never cross a
    bin edge, and neighbors inside a bin differ in depth.  Events on contigs
    outside the sample's genome or past a contig's end are dropped.  ``events``
    are the rows of :func:`depth_events` or, cheaper, of :func:`depth_changes`.
    """
    lengths = sample_ctgs.select(*keys, "contig", F.col("length").cast("long").alias("length"))
    inside = _packed(events, keys, bin_size).join(lengths, [*keys, "contig"])
    none = F.array().cast("array<int>")
    bins = lengths.filter(F.col("length") > 0).select(
        *keys, "contig", "length",
        F.explode(F.sequence(F.lit(0).cast("long"), int_div(F.col("length") - 1, F.lit(bin_size)))).alias("bin"),
        none.alias("at"), none.alias("delta"))
    return depth_pieces(inside.unionByName(bins), [*keys, "contig"], bin_size)


def dense_depth(pieces: DataFrame) -> DataFrame:
    """Per-base depth: run_id, barcode, contig, pos, depth for every genome position."""
    return pieces.select(*SAMPLE_KEY, "contig", F.explode(F.sequence("start", "stop")).alias("pos"), "depth")


def stride_positions(pieces: DataFrame, stride: int) -> DataFrame:
    """Per-base depth at positions that are multiples of ``stride`` only, generated directly."""
    first = int_div(F.col("start") + (stride - 1), F.lit(stride)) * stride
    return pieces.filter(first <= F.col("stop")).select(
        *SAMPLE_KEY, "contig", F.explode(F.sequence(first, F.col("stop"), F.lit(stride).cast("long"))).alias("pos"),
        "depth")


class DepthModel:
    """Depth of all samples of an alignments table, built once and shared by many reports.

    ``events`` holds the packed depth changes, ``pieces`` the genome-wide
    constant-depth pieces (zeros included), ``segments`` the maximal depth > 0
    intervals.  ``samples`` lists each sample with its genome and
    ``contigs`` every sample's contigs.
    """

    def __init__(self, alignments: DataFrame, contigs: DataFrame, bin_size: int = DEFAULTS.bin_size):
        self.alignments = alignments
        self.bin_size = bin_size
        self.samples = sample_genomes(alignments)
        self.contigs = sample_contigs(self.samples, contigs)
        self.events = depth_changes(alignments, bin_size)
        self.pieces = genome_pieces(self.events, self.contigs, bin_size)

    @property
    def segments(self) -> DataFrame:
        return segments_from_events(self.events, self.bin_size)

    def dense(self) -> DataFrame:
        return dense_depth(self.pieces)
