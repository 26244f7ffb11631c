"""From files on disk to the coverage report: sample sheets, run folders, SAM files and region files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.operators.depth import SAMPLE_KEY
from depthgauge.operators.ranking import stored
from depthgauge.operators.runs import check_run_layout, run_completion_status
from depthgauge.operators.store import sort_alignments, write_alignment_store
from depthgauge.plans.context import Context
from depthgauge.plans.report import QcReport
from depthgauge.session import work_dir
from depthgauge.sources.files import read_bed_lines, read_sam_lines, read_sheet_lines, sam_contigs, sam_records
from depthgauge.sources.run_files import list_files
from depthgauge.sources.tables import Tables

SAM = ".sam"
FASTA = r"\.(fa|fna|fasta)(\.gz)?$"


class FolderTables(Tables):
    """The monitor's input tables, made from files.

    ``runs`` has one row per run, like the seq_runs table: run_id, run_root, sample_sheet, genome, region_file, threshold
    and max_depth.  Each FASTQ file in a barcode folder may have an alignment beside it, named like it with ``.sam`` added.
    Folders are listed and small files read once; every later step starts from the rows kept of them.
    """

    def __init__(self, spark: SparkSession, runs: DataFrame):
        self.spark, self.seq_runs = spark, runs
        self.root = f"files-{id(self)}"

    def _present(self, column: str) -> list[str]:
        """The distinct paths in a column of the runs that exist."""
        hadoop, conf = self.spark._jvm.org.apache.hadoop.fs, self.spark._jsc.hadoopConfiguration()
        named = [hadoop.Path(r[0]) for r in self.seq_runs.select(column).where(f"{column} IS NOT NULL").distinct().collect()]
        return [p.toString() for p in named if p.getFileSystem(conf).exists(p)]

    def _read(self, column: str, read, schema: str) -> DataFrame:
        paths = self._present(column)
        return read(self.spark, [_escaped(p) for p in paths]) if paths else self.spark.createDataFrame([], schema)

    def _kept(self, column: str, read, schema: str) -> DataFrame:
        return stored(self._read(column, read, schema).repartition(8), column)

    @cached_property
    def sample_sheets(self) -> DataFrame:
        return self._kept("sample_sheet", read_sheet_lines, "sheet_path string, line_no int, cells array<string>")

    @cached_property
    def run_files(self) -> DataFrame:
        return self._kept("run_root", list_files, "path string, modified timestamp, length long")

    @cached_property
    def amplicon_beds(self) -> DataFrame:
        return self._kept("region_file", read_bed_lines, "bed_file string, line_no long, line string")

    @cached_property
    def sam_lines(self) -> DataFrame:
        lines = self._read("run_root", read_sam_lines, "source_file string, line_id long, line string")
        return lines.withColumn("source_file", F.expr(f"left(source_file, length(source_file) - {len(SAM)})"))


def _escaped(path: str) -> str:
    """A path in which nothing is read as a pattern."""
    return "".join(f"\\{c}" if c in "{}[]*?\\" else c for c in path)


class FolderContext(Context):
    """Building blocks over runs whose genomes are known only from the headers of their SAM files."""

    def __init__(self, spark: SparkSession, runs: DataFrame, out: str):
        super().__init__(spark, FolderTables(spark, runs))
        files = self.derived.where("barcode IS NOT NULL").select("run_id", "barcode", F.col("path").alias("source_file"))
        own = F.concat_ws("/", F.lit("sample"), "run_id", "barcode").alias("ref_id")  # each sample has a genome of its own
        self.lines = stored(self.t.sam_lines.join(files, "source_file").select("*", own), "sam_lines")
        rows = sort_alignments(sam_records(self.lines).select(*SAMPLE_KEY, "ref_id", "source_file", "read_id", "flag", "contig", "pos", "mapq", "cigar"), self.contigs)
        self.t.alignments = spark.read.schema(rows.schema).parquet(write_alignment_store(rows, f"{out}/alignments"))

    @cached_property
    def fasta_paths(self) -> DataFrame:
        """Genomes that are named as one file; the files themselves aren't needed."""
        return self.t.seq_runs.where(F.col("genome").rlike(FASTA)).select(F.col("genome").alias("fasta_path")).distinct()

    @cached_property
    def contigs(self) -> DataFrame:
        """Contigs of every sample, and of every run's shared genome for its region track."""
        shared = self.t.seq_runs.join(self.fasta_paths, F.col("genome") == F.col("fasta_path")).select("run_id", "fasta_path")
        samples = sam_contigs(self.lines, ["ref_id"]).withColumnRenamed("ref_id", "fasta_path")
        found = samples.unionByName(sam_contigs(self.lines.join(shared, "run_id"), ["fasta_path"]))
        return found.select("fasta_path", "contig", F.lit(None).cast("string").alias("description"), "contig_ord", "length").persist()

    @cached_property
    def alignment_runs(self) -> DataFrame:
        """Runs with a SAM file, though it may hold no read."""
        return self.lines.select("run_id").distinct()


def report_from_folders(spark: SparkSession, runs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Coverage QC of every sample of runs with SAM files, from nothing but the files that ``runs`` names.

    Writes under ``out_dir`` what :class:`~depthgauge.plans.report.QcReport` publishes, the ``alignments`` of each sample in
    genome order, and ``layout``, the runs without exactly one fastq_pass folder.  Returns the all-samples table with
    ``finished``: whether the run has an end marker, which may be empty.  Runs and files that don't exist yet add nothing.
    """
    out = (out_dir or work_dir(spark, "folder_report")).rstrip("/")
    ctx = FolderContext(spark, runs, out)
    check_run_layout(ctx.t.seq_runs, ctx.catalog).write.mode("overwrite").parquet(f"{out}/layout")
    published = QcReport(spark, ctx, out).publish()
    status = run_completion_status(ctx.t.seq_runs, ctx.catalog).select("run_id", "finished")
    return published.join(status, "run_id").select("run_id", "barcode", "sheet_ord", "sample_id", "reference", "threshold",
                                                   "mean_coverage", "percent_over_threshold", "passes", "finished")
