"""Sample-sheet cleaning and validation: every reason a sheet would be refused, for all runs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.functions.text import clean_barcode, is_allowed_barcode, kit_of
from depthgauge.sources.sheets import scan_sample_sheets, sheet_columns


def clean_barcodes(scanned: DataFrame) -> DataFrame:
    """run_id, sheet_ord, raw_barcode, barcode: outer white space trimmed, inner spaces removed."""
    return scanned.select("run_id", "sheet_ord", F.col("barcode").alias("raw_barcode"),
                          clean_barcode(F.col("barcode")).alias("barcode"))


def clean_sample_sheet(scanned: DataFrame) -> DataFrame:
    """The sheet the monitor works from: barcodes cleaned, lines without a sample id dropped.

    A line is dropped for a null sample_id even if its barcode is bad, and kept
    with any barcode otherwise, so validation reports only named samples.
    """
    return scanned.filter(F.col("sample_id").isNotNull()).select(
        "run_id", "sheet_ord", clean_barcode(F.col("barcode")).alias("barcode"),
        "sample_id", "reference", "extras")


def invalid_barcodes(clean: DataFrame) -> DataFrame:
    """Named samples whose barcode is not NB01-NB96 or RB01-RB96 (null included)."""
    return clean.filter(~is_allowed_barcode(F.col("barcode"))).select(
        "run_id", "sheet_ord", "barcode", "sample_id")


def duplicate_barcodes(clean: DataFrame) -> DataFrame:
    """Barcodes on more than one named line of a run, with the number of lines."""
    return (clean.filter(F.col("barcode").isNotNull())
            .groupBy("run_id", "barcode").agg(F.count("*").alias("lines"))
            .filter(F.col("lines") > 1))


def detect_kit(clean: DataFrame) -> DataFrame:
    """Barcode kit of each run from its first remaining sheet line: run_id, first_barcode, kit."""
    first = clean.groupBy("run_id").agg(
        F.min_by(F.struct("barcode"), "sheet_ord")["barcode"].alias("first_barcode"))
    return first.select("run_id", "first_barcode", kit_of(F.col("first_barcode")).alias("kit"))


def genome_modes(runs: DataFrame, fasta_paths: DataFrame) -> DataFrame:
    """run_id, genome, shared: whether the run's genome names one FASTA file.

    Otherwise the genome is a folder and each sample names its own file in it.
    """
    known = fasta_paths.select(F.col("fasta_path").alias("genome")).distinct().withColumn("shared", F.lit(True))
    return runs.select("run_id", "genome").join(known, "genome", "left").select(
        "run_id", "genome", F.coalesce("shared", F.lit(False)).alias("shared"))


def resolve_reference(clean: DataFrame, modes: DataFrame, fasta_paths: DataFrame) -> DataFrame:
    """The genome file each named sample is monitored against: run_id, sheet_ord, barcode, ref_id, genome_found."""
    resolved = clean.join(modes, "run_id").select(
        "run_id", "sheet_ord", "barcode",
        F.when(F.col("shared"), F.col("genome"))
        .otherwise(F.concat(F.col("genome"), F.lit("/"), F.col("reference"))).alias("ref_id"))
    known = fasta_paths.select(F.col("fasta_path").alias("ref_id")).distinct().withColumn("genome_found", F.lit(True))
    return resolved.join(known, "ref_id", "left").select(
        "run_id", "sheet_ord", "barcode", "ref_id", F.coalesce("genome_found", F.lit(False)).alias("genome_found"))


def missing_sheet_columns(columns: DataFrame, modes: DataFrame) -> DataFrame:
    """Runs whose sheet lacks barcode or sample_id, or reference in per-sample mode.

    Columns: run_id, missing, present_columns (conformed names in header order).
    A run whose sheet has no lines at all lacks every required name.
    """
    present = columns.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("col_ord", "name")))["name"].alias("present_columns"))
    required = modes.select(
        "run_id",
        F.when(F.col("shared"), F.array(F.lit("barcode"), F.lit("sample_id")))
        .otherwise(F.array(F.lit("barcode"), F.lit("sample_id"), F.lit("reference"))).alias("required"))
    joined = required.join(present, "run_id", "left").withColumn(
        "present_columns", F.coalesce("present_columns", F.array().cast("array<string>")))
    return joined.select("run_id", F.explode("required").alias("missing"), "present_columns").filter(
        ~F.coalesce(F.array_contains("present_columns", F.col("missing")), F.lit(False)))  # null: a blank header cell


def sheet_violations(missing: DataFrame, invalid: DataFrame, duplicates: DataFrame) -> DataFrame:
    """All reasons a run's sheet would be refused: run_id, kind, detail, sheet_ord."""
    return (
        missing.select("run_id", F.lit("missing_column").alias("kind"), F.col("missing").alias("detail"),
                       F.lit(None).cast("int").alias("sheet_ord"))
        .unionByName(invalid.select("run_id", F.lit("invalid_barcode").alias("kind"),
                                    F.col("barcode").alias("detail"), "sheet_ord"))
        .unionByName(duplicates.select("run_id", F.lit("duplicate_barcode").alias("kind"),
                                       F.col("barcode").alias("detail"),
                                       F.lit(None).cast("int").alias("sheet_ord")))
    )


class SheetChecks:
    """All sheet operators over one set of runs, sheets and genome files, built once."""

    def __init__(self, runs: DataFrame, sheet_lines: DataFrame, fasta_paths: DataFrame):
        self.runs = runs
        self.fasta_paths = fasta_paths
        self.scanned = scan_sample_sheets(runs, sheet_lines)
        self.columns = sheet_columns(runs, sheet_lines)
        self.clean = clean_sample_sheet(self.scanned)
        self.modes = genome_modes(runs, fasta_paths)

    def clean_barcodes(self) -> DataFrame:
        return clean_barcodes(self.scanned)

    def invalid(self) -> DataFrame:
        return invalid_barcodes(self.clean)

    def duplicates(self) -> DataFrame:
        return duplicate_barcodes(self.clean)

    def kits(self) -> DataFrame:
        return detect_kit(self.clean)

    def references(self) -> DataFrame:
        return resolve_reference(self.clean, self.modes, self.fasta_paths)

    def missing(self) -> DataFrame:
        return missing_sheet_columns(self.columns, self.modes)

    def violations(self) -> DataFrame:
        return sheet_violations(self.missing(), self.invalid(), self.duplicates())
