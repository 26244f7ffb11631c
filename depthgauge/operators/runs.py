"""Run folders: layout audit, barcode folders, the workflow table, ledgers and completion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.config import BARCODE_FOLDER, END_MARKER, READ_FILE_PATTERN
from depthgauge.functions.rounding import int_div
from depthgauge.functions.text import ancestors, drop_trailing_slash, name_of, parent_of


def path_fields(files: DataFrame) -> DataFrame:
    """path, parent, name, extension, label (name up to its first '.'), parent_name."""
    p = drop_trailing_slash(F.col("path"))
    name = name_of(p)
    parent = parent_of(p)
    return files.select(
        "path", parent.alias("parent"), name.alias("name"),
        F.when(name.contains("."), F.substring_index(name, ".", -1)).alias("extension"),
        F.substring_index(name, ".", 1).alias("label"),
        name_of(parent).alias("parent_name"),
    )


def check_run_layout(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs that do not hold exactly one fastq_pass folder: run_id, folders, status."""
    folders = catalog.select("run_id", F.explode(ancestors(F.col("path"))).alias("folder")).filter(
        F.col("folder").endswith("/fastq_pass"))
    counts = folders.groupBy("run_id").agg(F.count_distinct("folder").alias("folders"))
    out = runs.select("run_id").join(counts, "run_id", "left").select(
        "run_id", F.coalesce("folders", F.lit(0)).cast("long").alias("folders"))
    return out.filter(F.col("folders") != 1).withColumn(
        "status", F.when(F.col("folders") == 0, F.lit("waiting")).otherwise(F.lit("ambiguous")))


def read_files(catalog: DataFrame) -> DataFrame:
    """Read files in barcode folders: run_id, path, barcode_path, barcode_basename, modified."""
    p = F.col("path")
    return catalog.filter(p.rlike(BARCODE_FOLDER) & name_of(p).rlike(READ_FILE_PATTERN)).select(
        "run_id", "path",
        F.regexp_extract(p, BARCODE_FOLDER, 1).alias("barcode_path"),
        F.regexp_extract(p, BARCODE_FOLDER, 2).alias("barcode_basename"),
        "modified",
    )


def derive_barcodes(catalog: DataFrame, kits: DataFrame) -> DataFrame:
    """Each read file with its sample barcode: the run's kit plus the folder's last two characters."""
    files = read_files(catalog).join(kits.select("run_id", "kit"), "run_id", "left")
    return files.select(
        "run_id", "path", "barcode_path", "barcode_basename",
        F.concat(F.col("kit"), F.substring("barcode_basename", -2, 2)).alias("barcode"),
        "modified",
    )


def workflow_table(derived: DataFrame, clean: DataFrame) -> DataFrame:
    """Barcode folders matched to named sheet lines of the same run and barcode (case sensitive)."""
    folders = derived.select("run_id", "barcode_path", "barcode_basename", "barcode").distinct()
    return folders.join(clean.select("run_id", "barcode", "sheet_ord", "sample_id", "reference"),
                        ["run_id", "barcode"]).select(
        "run_id", "barcode_path", "barcode_basename", "barcode", "sheet_ord", "sample_id", "reference")


def unprocessed_files(derived: DataFrame, workflow: DataFrame, ledger: DataFrame) -> DataFrame:
    """Read files of matched samples, in runs with a ledger, that the ledger does not record."""
    ledger_runs = ledger.select("run_id").distinct()
    matched = workflow.select("run_id", "barcode_path").distinct()
    consumed = ledger.select("run_id", "path").distinct()
    return (derived.join(ledger_runs, "run_id", "left_semi")
            .join(matched, ["run_id", "barcode_path"], "left_semi")
            .join(consumed, ["run_id", "path"], "left_anti")
            .select("run_id", "barcode", "path", "modified"))


def processed_file_count(ledger: DataFrame) -> DataFrame:
    """Per run: ledger lines, distinct files, and repeated lines."""
    return ledger.groupBy("run_id").agg(
        F.count("*").alias("lines"), F.count_distinct("path").alias("files")
    ).withColumn("repeated", F.col("lines") - F.col("files"))


def processed_files_missing(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger entries naming files absent from the listing, with the first line naming them."""
    entries = ledger.groupBy("run_id", "path").agg(F.min("line_no").cast("int").alias("first_line"))
    return entries.join(files.select("path"), "path", "left_anti").select("run_id", "path", "first_line")


def run_completion_status(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run: finished (an end marker lies in a base folder), ended_at, read_files, late_files."""
    bases = catalog.filter(F.col("base_dir").isNotNull()).select(
        "run_id", F.col("base_dir").alias("_parent")).distinct()
    named = catalog.withColumn("_parent", parent_of(F.col("path"))).withColumn("_name", name_of(F.col("path")))
    markers = named.filter(F.col("_name").rlike(END_MARKER)).join(bases, ["run_id", "_parent"], "left_semi")
    ended = markers.groupBy("run_id").agg(F.min("modified").alias("ended_at"))
    reads = named.filter(F.col("base_dir").isNotNull() & F.col("_name").rlike(READ_FILE_PATTERN)).join(
        ended, "run_id", "left")
    counts = reads.groupBy("run_id").agg(
        F.count("*").alias("read_files"),
        F.sum(F.when(F.col("modified") > F.col("ended_at"), 1).otherwise(0)).cast("long").alias("late_files"))
    return runs.select("run_id").join(ended, "run_id", "left").join(counts, "run_id", "left").select(
        "run_id", F.col("ended_at").isNotNull().alias("finished"), "ended_at",
        F.coalesce("read_files", F.lit(0)).cast("long").alias("read_files"),
        F.coalesce("late_files", F.lit(0)).cast("long").alias("late_files"))


def late_files(status: DataFrame, derived: DataFrame) -> DataFrame:
    """Read files written after their run's end marker, with the delay in whole seconds."""
    ended = status.filter(F.col("finished")).select("run_id", "ended_at")
    late = derived.join(ended, "run_id").filter(F.col("modified") > F.col("ended_at"))
    delay = int_div(F.unix_micros("modified") - F.unix_micros("ended_at"), F.lit(1_000_000))
    return late.select("run_id", "path", "modified", delay.alias("delay_seconds"))


def accepted_runs(runs: DataFrame, violations: DataFrame, layout_problems: DataFrame) -> DataFrame:
    """Runs whose sheet breaks no rule and that hold exactly one fastq_pass folder."""
    return (runs.select("run_id")
            .join(violations.select("run_id"), "run_id", "left_anti")
            .join(layout_problems.select("run_id"), "run_id", "left_anti"))
