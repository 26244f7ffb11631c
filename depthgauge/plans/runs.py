"""Sample-sheet validation and run-folder plans: what the monitor checks before and while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthgauge.operators import runs as ro
from depthgauge.plans.context import Context
from depthgauge.session import work_dir
from depthgauge.sources import sinks
from depthgauge.sources import run_files as rf
from depthgauge.sources import sheets as sh


def scan_sample_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's sheet lines as rows, columns found by each file's own header names."""
    return Context.of(spark, data_dir).sheets.scanned


def sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed header names of every run's sheet."""
    ctx = Context.of(spark, data_dir)
    return sh.sheet_columns(ctx.t.seq_runs, ctx.t.sample_sheets)


def missing_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose sheet lacks a required column."""
    return Context.of(spark, data_dir).sheets.missing()


def clean_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet barcodes with outer white space trimmed and inner spaces removed."""
    return Context.of(spark, data_dir).sheets.clean_barcodes()


def clean_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sheet: conformed columns, cleaned barcodes, unnamed lines dropped."""
    return Context.of(spark, data_dir).sheets.clean


def invalid_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named samples whose barcode is outside NB01-NB96 and RB01-RB96."""
    return Context.of(spark, data_dir).sheets.invalid()


def duplicate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes used on more than one named line of a run."""
    return Context.of(spark, data_dir).sheets.duplicates()


def detect_kit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's barcode kit from its first remaining sheet line."""
    return Context.of(spark, data_dir).sheets.kits()


def resolve_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genome file each named sample is monitored against."""
    return Context.of(spark, data_dir).sheets.references()


def sheet_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each run's sheet would be refused."""
    return Context.of(spark, data_dir).sheets.violations()


def snapshot_sample_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each cleaned sheet as TSV with NA for missing values, and read the snapshots back."""
    ctx = Context.of(spark, data_dir)
    path = out_dir or work_dir(spark, "sheet_snapshot")
    sinks.write_sheet_snapshot(ctx.sheets.clean, path)
    return sinks.read_sheet_snapshot(spark, path)


def scan_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog of run files: run, base folder, read folder, size and time."""
    ctx = Context.of(spark, data_dir)
    return rf.scan_run_files(ctx.t.seq_runs, ctx.t.run_files)


def path_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed path split into parent, name, extension and label."""
    return ro.path_fields(Context.of(spark, data_dir).t.run_files)


def check_run_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that do not hold exactly one fastq_pass folder."""
    ctx = Context.of(spark, data_dir)
    return ro.check_run_layout(ctx.t.seq_runs, ctx.catalog)


def derive_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files of barcode folders with their sample barcodes."""
    return Context.of(spark, data_dir).derived


def workflow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcode folders matched to named sheet samples."""
    return Context.of(spark, data_dir).workflow


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files of matched samples that a stopped run's ledger does not record."""
    ctx = Context.of(spark, data_dir)
    return ro.unprocessed_files(ctx.derived, ctx.workflow, ctx.t.processed_files)


def processed_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files consumed per stopped run according to its ledger."""
    return ro.processed_file_count(Context.of(spark, data_dir).t.processed_files)


def processed_files_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries naming files absent from the run listing."""
    ctx = Context.of(spark, data_dir)
    return ro.processed_files_missing(ctx.t.processed_files, ctx.t.run_files)


def run_completion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run has ended, when, and how many read files came after the end."""
    ctx = Context.of(spark, data_dir)
    return ro.run_completion_status(ctx.t.seq_runs, ctx.catalog)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files written after their run's end marker."""
    ctx = Context.of(spark, data_dir)
    return ro.late_files(ro.run_completion_status(ctx.t.seq_runs, ctx.catalog), ctx.derived)


def run_setup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start monitoring: validate sheets and layouts, snapshot sheets, and match folders of accepted runs.

    Writes ``violations`` (every reason a sheet was refused), ``layout`` (runs
    without exactly one fastq_pass folder) and ``sheets`` (TSV snapshots) under
    ``out_dir``, and returns the workflow rows of the accepted runs.
    """
    ctx = Context.of(spark, data_dir)
    path = (out_dir or work_dir(spark, "run_setup")).rstrip("/")
    violations = ctx.sheets.violations()
    layout = ro.check_run_layout(ctx.t.seq_runs, ctx.catalog)
    violations.write.mode("overwrite").parquet(f"{path}/violations")
    layout.write.mode("overwrite").parquet(f"{path}/layout")
    sinks.write_sheet_snapshot(ctx.sheets.clean, f"{path}/sheets")
    accepted = ro.accepted_runs(ctx.t.seq_runs, spark.read.parquet(f"{path}/violations"),
                                spark.read.parquet(f"{path}/layout"))
    return ctx.workflow.join(accepted, "run_id", "left_semi")
