"""Plans over raw reads: typed records, yield, length quantiles, copied files, mapping and read-based QC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.operators import consensus, fates, origin, variants
from depthgauge.operators import mapping as mp
from depthgauge.operators import reads as rd
from depthgauge.operators.depth import DepthModel, sample_contigs, sample_genomes
from depthgauge.operators.stats import contig_histogram, sample_stats
from depthgauge.operators.summary import sample_summary, with_verdict
from depthgauge.plans.context import Context
from depthgauge.sources.files import sam_records
from depthgauge.sources.run_files import scan_run_files


def scan_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """FASTQ records as typed reads with a validity flag and start time."""
    return Context.of(spark, data_dir).typed_reads


def sample_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads, bases, longest read and N50 per matched sample."""
    return rd.sample_yield(Context.of(spark, data_dir).matched_reads)


def read_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-length quartiles per matched sample."""
    return rd.read_length_quantiles(Context.of(spark, data_dir).matched_reads, {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def duplicate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """FASTQ files that repeat another file's records under another name."""
    return rd.duplicate_input_files(Context.of(spark, data_dir).t.reads)


def mapped_reads(ctx: Context) -> DataFrame:
    """Alignment rows for every matched read of runs kept as reads."""
    reads = ctx.matched_reads.join(ctx.sample_refs, ["run_id", "barcode"], "left").select(
        "run_id", "barcode", "ref_id", "path", "record_no", "read_id", "seq")
    return mp.map_reads(reads, ctx.seeds, ctx.contigs.select("fasta_path", "contig", "length"))


def map_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place each matched FASTQ read on its sample's genome (either strand) as alignment rows."""
    return mapped_reads(Context.of(spark, data_dir))


def qc_report_from_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage QC per sample of runs kept as reads: map, count depth, join the sheet, give a verdict."""
    ctx = Context.of(spark, data_dir)
    aln = mapped_reads(ctx)
    model = DepthModel(aln, ctx.contigs, ctx.bin_size)
    stats = sample_stats(contig_histogram(model.pieces), ctx.t.seq_runs)
    scope = ctx.matched_reads.select("run_id").distinct()
    return with_verdict(sample_summary(stats, ctx.sheets.clean, scope), ctx.settings)


def read_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reads of each run reach the coverage figures, and at which step the others are lost."""
    ctx = Context.of(spark, data_dir)
    listing = ctx.t.reads.select("path").distinct().select(
        "path", F.lit(None).cast("timestamp").alias("modified"), F.lit(None).cast("long").alias("length"))
    files = fates.file_fates(
        scan_run_files(ctx.t.seq_runs, listing).select("run_id", "path"), ctx.derived, ctx.workflow,
        ctx.t.sam_lines.select(F.col("source_file").alias("path")), rd.duplicate_input_files(ctx.t.reads))
    return fates.read_fates(ctx.typed_reads, files, sam_records(ctx.t.sam_lines.select("source_file", "line")))


def mapping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read placement checked against an aligner's SAM files of the same reads."""
    ctx = Context.of(spark, data_dir)
    records = sam_records(ctx.t.sam_lines.select("ref_id", "source_file", "line"))
    return mp.mapping_accuracy(records, ctx.typed_reads, ctx.seeds, ctx.contigs.select("fasta_path", "contig", "length"))


def _aligned(ctx: Context) -> tuple[DataFrame, DataFrame]:
    """SAM records of the samples' read files, and each sample's contigs."""
    files = ctx.derived.filter(F.col("barcode").isNotNull()).select("run_id", "barcode", F.col("path").alias("source_file"))
    lines = ctx.t.sam_lines.select("source_file", "ref_id", "line").join(files, "source_file")
    return sam_records(lines), sample_contigs(sample_genomes(lines), ctx.contigs)


def consensus_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's consensus genome from the SAM files of its reads."""
    ctx = Context.of(spark, data_dir)
    records, contigs = _aligned(ctx)
    return consensus.consensus_genomes(consensus.letter_counts(records), contigs, mp.genome_kmers(ctx.t.genome_lines, 1), ctx.t.seq_runs)


def sample_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitutions, insertions and deletions that each sample's reads show against its genome, with their support."""
    ctx = Context.of(spark, data_dir)
    records, contigs = _aligned(ctx)
    return variants.sample_variants(records, contigs, mp.genome_kmers(ctx.t.genome_lines, 1, any_letter=True), ctx.t.seq_runs)


def sample_genome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which known genome each barcode's reads come from, beside the one that its sheet line names."""
    ctx = Context.of(spark, data_dir)
    files = ctx.derived.filter(F.col("barcode").isNotNull()).select("path", "run_id", "barcode")
    return origin.sample_genome_check(ctx.typed_reads, files, origin.library_kmers(ctx.t.genome_lines), ctx.sheets.references())
