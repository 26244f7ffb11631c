"""Which known genome reads come from, by the k-mers they share with each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.operators.depth import SAMPLE_KEY
from depthgauge.operators.mapping import CHUNK_LINES, K, canonical_kmers, genome_chunks

READ_KMERS = "file binary, record_no int, kmers int, code long"


def distinct_kmers(text: str) -> np.ndarray:
    """Numbers of the distinct k-mers of A, C, G and T in any case; one and its reverse complement count as one."""
    code, _, known = canonical_kmers(np.frombuffer(text.encode("ascii", "replace"), np.uint8))
    return np.unique(code[known])


def library_kmers(genome_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The distinct k-mers of each genome: ref_id, code."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            codes = distinct_kmers(row["bases"] + row["after"])
            yield pa.RecordBatch.from_arrays([pa.array([row["fasta_path"]] * len(codes), pa.string()), pa.array(codes)], ["ref_id", "code"])

    return genome_chunks(genome_lines, chunk_lines, 0, K - 1).mapInArrow(cut, "ref_id string, code long").distinct()


def _read_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            codes = distinct_kmers(batch["seq"][i].as_py() or "")
            n = len(codes)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["file"][i].as_py()] * n, pa.binary()), pa.array(np.full(n, batch["record_no"][i].as_py(), np.int32)),
                     pa.array(np.full(n, n, np.int32)), pa.array(codes)], ["file", "record_no", "kmers", "code"])


def read_origins(reads: DataFrame, library: DataFrame, least_share: int = 10) -> DataFrame:
    """The genome each read belongs to: file, record_no, ref_id; reads that belong to none have no row.

    A read belongs to the genome that has the most of its distinct k-mers, if that is at least one in ``least_share`` of them
    and no other genome ties.  ``reads`` has file (a short key), record_no and seq.
    """
    shared = reads.select("file", "record_no", "seq").mapInArrow(_read_kmers, READ_KMERS).join(library, "code")
    hits = shared.groupBy("file", "record_no", "ref_id").agg(F.count("*").alias("hits"), F.first("kmers").alias("kmers"))
    best = hits.groupBy("file", "record_no").agg(F.max(F.struct("hits", "ref_id")).alias("last"), F.min_by("ref_id", F.struct(-F.col("hits"), "ref_id")).alias("first"),
                                                 F.first("kmers").alias("kmers"))
    # Of several genomes with the most hits, one comes first by name and another last.
    return best.filter((F.col("last.ref_id") == F.col("first")) & (F.col("last.hits") * least_share >= F.col("kmers"))).select(
        "file", "record_no", F.col("first").alias("ref_id"))


def sample_genome_check(reads: DataFrame, files: DataFrame, library: DataFrame, expected: DataFrame) -> DataFrame:
    """Per sample the genome that most reads belong to beside the one expected of it.

    ``files`` (path, run_id, barcode) tells whose reads a file holds, ``expected`` (run_id, barcode, ref_id) the genome that
    the sheet names.  Columns: run_id, barcode, reads, placed, found_ref, found_reads, expected_ref, expected_reads, matches.
    """
    key = list(SAMPLE_KEY)
    named = files.withColumn("file", F.unhex(F.md5("path")))  # paths are long, and every k-mer carries its file
    own = reads.select(F.unhex(F.md5("path")).alias("file"), "record_no", "seq").join(named.select("file").distinct(), "file", "left_semi")
    sizes = own.groupBy("file").agg(F.count("*").alias("n")).join(named, "file").groupBy(*key).agg(F.sum("n").alias("reads"))
    counts = read_origins(own, library).groupBy("file", "ref_id").agg(F.count("*").alias("n")).join(named, "file").groupBy(*key, "ref_id").agg(
        F.sum("n").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("order"), "ref_id"))
    wanted = expected.filter(F.col("ref_id").isNotNull()).groupBy(*key).agg(F.min("ref_id").alias("expected_ref"))
    met = counts.join(wanted, key, "left").groupBy(*key).agg(
        F.sum("n").alias("placed"), most.alias("found"), F.sum(F.when(F.col("ref_id") == F.col("expected_ref"), F.col("n"))).alias("expected_reads"))
    none = F.lit(0).cast("long")
    return sizes.join(met, key, "left").join(wanted, key, "left").select(
        *key, "reads", F.coalesce("placed", none).alias("placed"), F.col("found.ref_id").alias("found_ref"),
        F.coalesce(-F.col("found.order"), none).alias("found_reads"), "expected_ref", F.coalesce("expected_reads", none).alias("expected_reads"),
        (F.col("found.ref_id") == F.col("expected_ref")).alias("matches"))
