"""Genome (FASTA) files given as text lines: contig table, sequence lines and composition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.functions.text import rstrip_ws

# Lines are grouped in buckets of this many lines when each sequence line is
# assigned to its header, so that one window never holds a whole chromosome.
LINE_BUCKET = 200_000


def _with_header_line(lines: DataFrame, bucket_lines: int = LINE_BUCKET) -> DataFrame:
    """Add ``header_line``: the line_no of the nearest header at or before each line.

    A fill-forward per file, done in two levels so that it scales with file
    size: a window inside each bucket of lines, plus a carry from earlier
    buckets computed on a table with one row per bucket.
    """
    is_header = F.col("line").startswith(">")
    lines = lines.withColumn("_bucket", F.call_function("div", F.col("line_no").cast("long"), F.lit(bucket_lines)))
    in_bucket = Window.partitionBy("fasta_path", "_bucket").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("_hdr_in_bucket", F.max(F.when(is_header, F.col("line_no"))).over(in_bucket))
    per_bucket = lines.groupBy("fasta_path", "_bucket").agg(
        F.max(F.when(is_header, F.col("line_no"))).alias("_last_hdr"))
    before = Window.partitionBy("fasta_path").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("fasta_path", "_bucket", F.max("_last_hdr").over(before).alias("_carry"))
    return (
        lines.join(carry, ["fasta_path", "_bucket"], "left")
        .withColumn("header_line", F.coalesce("_hdr_in_bucket", "_carry"))
        .drop("_bucket", "_hdr_in_bucket", "_carry")
    )


def contig_headers(genome_lines: DataFrame) -> DataFrame:
    """One row per header line: fasta_path, header_line, contig, description, contig_ord."""
    headers = genome_lines.filter(F.col("line").startswith(">")).select(
        "fasta_path",
        F.col("line_no").alias("header_line"),
        F.regexp_extract("line", r"^>(\S*)", 1).alias("contig"),
        F.regexp_extract("line", r"^>\S*\s+(.*)$", 1).alias("_desc"),
    )
    w = Window.partitionBy("fasta_path").orderBy("header_line")
    return headers.select(
        "fasta_path", "header_line", "contig",
        F.when(F.trim(F.col("_desc")) != "", F.regexp_replace("_desc", r"^\s+|\s+$", "")).alias("description"),
        F.row_number().over(w).cast("int").alias("contig_ord"),
    )


def sequence_lines(genome_lines: DataFrame) -> DataFrame:
    """Sequence lines with their contig: fasta_path, contig, contig_ord, line_no, bases.

    ``bases`` is the line without trailing white space; lines before the first
    header belong to no contig and are dropped.
    """
    lines = _with_header_line(genome_lines)
    seq = lines.filter(~F.col("line").startswith(">") & F.col("header_line").isNotNull())
    headers = contig_headers(genome_lines).select("fasta_path", "header_line", "contig", "contig_ord")
    return seq.join(headers, ["fasta_path", "header_line"]).select(
        "fasta_path", "contig", "contig_ord", "line_no", rstrip_ws(F.col("line")).alias("bases"))


def scan_fasta(genome_lines: DataFrame) -> DataFrame:
    """Contig table: fasta_path, contig, description, contig_ord, length.

    A line starting with '>' opens a contig named by the text up to the first
    white space; its length counts the characters of the following sequence
    lines, trailing white space and empty lines excluded, any case.
    """
    lengths = sequence_lines(genome_lines).groupBy("fasta_path", "contig_ord").agg(
        F.sum(F.length("bases")).cast("long").alias("length"))
    return (
        contig_headers(genome_lines)
        .join(lengths, ["fasta_path", "contig_ord"], "left")
        .select("fasta_path", "contig", "description", "contig_ord",
                F.coalesce("length", F.lit(0)).cast("long").alias("length"))
    )


def _count(bases: F.Column, pattern: str) -> F.Column:
    return F.length(bases) - F.length(F.regexp_replace(bases, pattern, ""))


def genome_composition(genome_lines: DataFrame) -> DataFrame:
    """Base counts per contig: a, c, g, t (any case), n, other, masked (lower case), gc_percent."""
    b = F.col("bases")
    per_line = sequence_lines(genome_lines).select(
        "fasta_path", "contig_ord",
        F.length(b).alias("length"),
        _count(b, "[aA]").alias("a"), _count(b, "[cC]").alias("c"),
        _count(b, "[gG]").alias("g"), _count(b, "[tT]").alias("t"),
        _count(b, "[nN]").alias("n"), _count(b, "[a-z]").alias("masked"),
    )
    sums = per_line.groupBy("fasta_path", "contig_ord").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("length", "a", "c", "g", "t", "n", "masked")])
    out = contig_headers(genome_lines).select("fasta_path", "contig", "contig_ord").join(
        sums, ["fasta_path", "contig_ord"], "left").fillna(0, ["length", "a", "c", "g", "t", "n", "masked"])
    acgt = F.col("a") + F.col("c") + F.col("g") + F.col("t")
    return out.select(
        "fasta_path", "contig", "length", "a", "c", "g", "t", "n",
        (F.col("length") - acgt - F.col("n")).alias("other"), "masked",
        F.when(acgt > 0, (F.col("c") + F.col("g")) * 100.0 / acgt).alias("gc_percent"),
    )
