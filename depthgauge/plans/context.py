"""Shared building blocks of the query plans over one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS
from depthgauge.operators.depth import DepthModel
from depthgauge.operators.sheets import SheetChecks
from depthgauge.operators.stats import contig_histogram, run_settings, sample_stats
from depthgauge.operators.summary import sample_summary, with_verdict
from depthgauge.operators import reads as reads_ops
from depthgauge.operators.mapping import genome_seeds
from depthgauge.operators import runs as runs_ops
from depthgauge.operators import tracks
from depthgauge.sources.run_files import scan_run_files
from depthgauge.sources.fasta import scan_fasta
from depthgauge.sources.regions import scan_regions
from depthgauge.sources.tables import Tables


_GENOME_CACHE: dict[tuple[str, str], DataFrame] = {}


def genome_contigs(spark: SparkSession, genome_lines: DataFrame, key: str) -> DataFrame:
    """The contig table of a genome library, computed once per session and library and cached.

    The table has one row per contig, so it is small however large the genomes
    are; caching it spares every query the shuffles of the FASTA scan.  A lost
    cached block is recomputed from its lineage.  The cache is keyed by the
    session and the data folder: a genome library replaced in place during a
    session needs a new folder name (or a new session) to be read again.
    """
    cache_key = (spark.sparkContext.applicationId, key)
    if cache_key not in _GENOME_CACHE:
        _GENOME_CACHE[cache_key] = scan_fasta(genome_lines).cache()
    return _GENOME_CACHE[cache_key]


_CONTEXTS: dict[tuple[str, str], "Context"] = {}


class Context:
    """Lazily built tables shared by the plans of one data folder.

    :meth:`of` returns one shared instance per session and folder, so plans
    built for different queries reuse the same lazy DataFrames instead of
    rebuilding them (building a plan costs a round trip to the JVM per
    expression).  A job that swaps a table for a materialized copy makes its
    own instance with ``Context(...)``.
    """

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Context":
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
        if key not in _CONTEXTS:
            _CONTEXTS[key] = cls(spark, data_dir)
        return _CONTEXTS[key]

    def __init__(self, spark: SparkSession, data: str | Tables, bin_size: int = DEFAULTS.bin_size):
        self.spark = spark
        self.t = Tables.of(spark, data) if isinstance(data, str) else data
        self.bin_size = bin_size

    @cached_property
    def contigs(self) -> DataFrame:
        return genome_contigs(self.spark, self.t.genome_lines, self.t.root)

    @cached_property
    def fasta_paths(self) -> DataFrame:
        return self.t.genome_lines.select("fasta_path").distinct()

    @cached_property
    def sheets(self) -> SheetChecks:
        return SheetChecks(self.t.seq_runs, self.t.sample_sheets, self.fasta_paths)

    @cached_property
    def settings(self) -> DataFrame:
        return run_settings(self.t.seq_runs)

    @cached_property
    def depth(self) -> DepthModel:
        return DepthModel(self.t.alignments, self.contigs, self.bin_size)

    @cached_property
    def histogram(self) -> DataFrame:
        return contig_histogram(self.depth.pieces)

    @cached_property
    def stats(self) -> DataFrame:
        return sample_stats(self.histogram, self.t.seq_runs)

    @cached_property
    def alignment_runs(self) -> DataFrame:
        """Runs with at least one alignment row."""
        return self.t.alignments.select("run_id").distinct()

    @cached_property
    def summary(self) -> DataFrame:
        return sample_summary(self.stats, self.sheets.clean, self.alignment_runs)

    @cached_property
    def qc_summary(self) -> DataFrame:
        """The all-samples QC table of runs that are both monitored and kept as alignments."""
        scope = self.alignment_runs.join(self.t.seq_runs.select("run_id"), "run_id", "left_semi")
        summary = sample_summary(self.stats, self.sheets.clean, scope)
        return with_verdict(summary, self.settings)

    @cached_property
    def samples_with_data(self) -> DataFrame:
        return self.t.alignments.select("run_id", "barcode").distinct()

    @cached_property
    def layout(self) -> DataFrame:
        return tracks.contig_layout(self.contigs)

    @cached_property
    def samples_layout(self) -> DataFrame:
        return tracks.sample_layout(self.depth.contigs, self.layout)

    @cached_property
    def regions(self) -> DataFrame:
        return scan_regions(self.t.amplicon_beds)

    @cached_property
    def run_regions(self) -> DataFrame:
        return tracks.run_regions(self.t.seq_runs, self.regions)

    @cached_property
    def catalog(self) -> DataFrame:
        return scan_run_files(self.t.seq_runs, self.t.run_files)

    @cached_property
    def derived(self) -> DataFrame:
        return runs_ops.derive_barcodes(self.catalog, self.sheets.kits())

    @cached_property
    def workflow(self) -> DataFrame:
        return runs_ops.workflow_table(self.derived, self.sheets.clean)

    @cached_property
    def typed_reads(self) -> DataFrame:
        return reads_ops.scan_fastq(self.t.reads)

    @cached_property
    def matched_reads(self) -> DataFrame:
        return reads_ops.matched_records(self.typed_reads, self.derived, self.workflow)

    @cached_property
    def sample_refs(self) -> DataFrame:
        """Genome of each matched sample: the least resolved ref_id among its sheet lines."""
        refs = self.sheets.references().select("run_id", "sheet_ord", "ref_id")
        return self.workflow.join(refs, ["run_id", "sheet_ord"]).groupBy("run_id", "barcode").agg(
            F.min("ref_id").alias("ref_id"))

    @cached_property
    def seeds(self) -> DataFrame:
        """The minimizers of the genome library with their positions, cached for read mapping."""
        return genome_seeds(self.t.genome_lines).cache()

    def runs_with(self, column: str) -> DataFrame:
        return self.t.seq_runs.filter(F.col(column).isNotNull())
