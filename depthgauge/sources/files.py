"""Readers for the monitor's files on disk, producing the same tables the plans take as input.

Text formats are read with Spark's text source, whole file per row where the
format needs line numbers (FASTA, BED, sheets, FASTQ), so line order is kept
without a global sort.  Gzip files are decompressed by extension.  Whole-file
reads suit the many small files a sequencer writes (FASTQ chunks, microbial
genomes); split larger genomes into one file per contig first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthgauge.config import BARCODE_FOLDER, READ_FILE_PATTERN
from depthgauge.sources.run_files import plain_path


def _whole_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    df = spark.read.text(paths, wholetext=True)
    return df.select(plain_path("_metadata.file_path").alias("file"), "value")


def _lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of every file: file, line_no (1-based), line; a final line break adds no line."""
    files = _whole_files(spark, paths)
    body = F.regexp_replace("value", r"\r?\n$", "")
    return files.select("file", F.posexplode(F.split(body, r"\r?\n")).alias("i", "line")).select(
        "file", (F.col("i") + 1).cast("long").alias("line_no"), "line")


def read_genome_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """FASTA files as genome_lines rows: fasta_path, line_no, line."""
    return _lines(spark, paths).withColumnRenamed("file", "fasta_path")


def read_bed_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """BED files as amplicon_beds rows: bed_file, line_no, line."""
    return _lines(spark, paths).withColumnRenamed("file", "bed_file")


#: What follows a place outside quotes: an even number of them.  The patterns never step back, so long cells are safe.
OUTSIDE_QUOTES = r'(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def read_sheet_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """CSV or TSV sample sheets as sample_sheets rows: sheet_path, line_no (0 = header), cells.

    Files ending in .tsv or .txt split on tabs, others on commas; empty cells become null.  A quoted cell may hold the
    separator, line breaks and doubled quotes, and a line ends where no quote is open.  Blank lines are counted and left out.
    """
    body = F.regexp_replace("value", r"\r?\n$", "")
    lines = _whole_files(spark, paths).select("file", F.posexplode(F.split(body, r"\r?\n" + OUTSIDE_QUOTES)).alias("line_no", "line")).filter(F.trim("line") != "")
    cells = F.when(F.lower("file").rlike(r"\.(tsv|txt)$"), F.split("line", "\t" + OUTSIDE_QUOTES)).otherwise(F.split("line", "," + OUTSIDE_QUOTES))
    cells = F.transform(cells, lambda c: F.when(c.rlike('(?s)^".*"$'), F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))
    return lines.select(F.col("file").alias("sheet_path"), F.col("line_no").cast("int").alias("line_no"),
                        F.transform(cells, lambda c: F.when(c != "", c)).alias("cells"))


def fastq_records(files: DataFrame) -> DataFrame:
    """The records of whole FASTQ files (file, value): path, record_no, header, seq, qual.

    Records are taken as groups of four lines within each file, so a quality
    line that starts with '@' or '+' is read intact; a truncated last record
    keeps whatever lines it has.
    """
    lines = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")
    n = F.size(lines)
    records = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(n / 4).cast("int") - 1, F.lit(0))),
        lambda i: F.struct((i + 1).alias("record_no"),
                           F.try_element_at(lines, (i * 4 + 1).cast("int")).alias("header"),
                           F.coalesce(F.try_element_at(lines, (i * 4 + 2).cast("int")), F.lit("")).alias("seq"),
                           F.coalesce(F.try_element_at(lines, (i * 4 + 4).cast("int")), F.lit("")).alias("qual")))
    return (files.filter(F.length("value") > 0).select(F.col("file").alias("path"), F.inline(records))
            .filter(F.col("header").isNotNull()))


def read_fastq(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """FASTQ files, plain or gzip, as reads rows."""
    return fastq_records(_whole_files(spark, paths))


def stream_fastq(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Records of FASTQ files, plain or gzip, as they appear in barcode folders anywhere below ``root``.

    The folders are listed anew for each batch, so barcode folders that a run makes later are found too.  A file must appear
    complete, under its final name; it is read once.
    """
    found = (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.f*q*")
             .option("maxFilesPerTrigger", files_per_trigger).text(root, wholetext=True)
             .select(plain_path("_metadata.file_path").alias("file"), "value"))
    return fastq_records(found.filter(F.col("file").rlike(BARCODE_FOLDER) & F.col("file").rlike(READ_FILE_PATTERN)))


def sam_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """SAM record lines as columns read_id, flag, contig, pos, mapq, cigar and seq, beside the other columns of ``lines``.

    Header lines ('@') and empty lines are skipped.
    """
    f = F.split(F.col(column), "\t")
    return lines.filter(~F.col(column).startswith("@") & (F.length(column) > 0)).select(
        *[c for c in lines.columns if c != column], f[0].alias("read_id"), f[1].try_cast("int").alias("flag"),
        f[2].alias("contig"), f[3].try_cast("long").alias("pos"), f[4].try_cast("int").alias("mapq"), f[5].alias("cigar"),
        F.get(f, F.lit(9)).alias("seq"))


def read_sam(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """SAM files as alignment columns: source_file, read_id, flag, contig, pos, mapq, cigar.

    run_id, barcode and ref_id are for the caller to attach (for instance from the file's folder).
    """
    return sam_records(spark.read.text(paths).select(plain_path("_metadata.file_path").alias("source_file"), "value"), "value").drop("seq")


def sam_contigs(lines: DataFrame, key: list[str], column: str = "line") -> DataFrame:
    """Contigs that the '@SQ' header lines name, for each ``key``: contig, contig_ord and length.

    ``lines`` also has source_file and line_id, which ascends within a file.  A name that several files or lines give counts
    once, with its greatest length, in the order of the first file.
    """
    head = lines.filter(F.col(column).startswith("@SQ\t")).select(
        *key, "source_file", "line_id", F.regexp_extract(column, r"\tSN:([^\t]+)", 1).alias("contig"),
        F.regexp_extract(column, r"\tLN:([0-9]+)", 1).try_cast("long").alias("length"))
    found = head.groupBy(*key, "contig").agg(F.max("length").alias("length"), F.min(F.struct("source_file", "line_id")).alias("_first"))
    order = Window.partitionBy(*key).orderBy("_first")
    return found.select(*key, "contig", F.row_number().over(order).cast("int").alias("contig_ord"), "length")


def read_sam_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of SAM files, also in folders at any depth: source_file, line_id, line."""
    found = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.sam").text(paths)
    return found.select(plain_path("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def read_depth_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Headerless per-base depth TSV files as depth_files rows: path, contig, pos, depth."""
    df = (spark.read.schema("contig string, pos long, depth long").option("sep", "\t").csv(paths))
    return df.select(plain_path("_metadata.file_path").alias("path"),
                     "contig", "pos", "depth")
