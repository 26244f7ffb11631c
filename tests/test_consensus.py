"""Consensus genomes against a letter-by-letter count, and read placement against an aligner's records."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from depthgauge.operators.consensus import consensus_genomes, letter_counts
from depthgauge.plans import reads, runs
from depthgauge.plans.genome import scan_fasta


def lay(pos: int, cigar: str, seq: str):
    """Contig position and letter of each aligned letter, one operation after another."""
    at = 0
    for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
        if op in "M=X":
            yield from zip(range(pos, pos + int(n)), seq[at:at + int(n)])
        pos += int(n) if op in "M=XDN" else 0
        at += int(n) if op in "M=XIS" else 0


def call(letters: Counter, threshold: int) -> str:
    top = [b for b in "ACGT" if letters[b] and letters[b] == max(letters[x] for x in "ACGT")]
    if len(top) != 1:
        return "n"
    return top[0] if sum(letters[x] for x in "ACGT") >= threshold else top[0].lower()


def test_small_case(spark):
    # Records made up for the test: a clip, an insertion, a deletion, lower case, a tie, a short read and skipped flags.
    rows = [("R", "NB01", 0, "c", 2, "2S3M1I2M", "TTACGTAC"), ("R", "NB01", 16, "c", 2, "2M1D2M", "acTA"),
            ("R", "NB01", 0, "c", 3, "1M", "T"), ("R", "NB01", 0, "c", 9, "4M", "GG"), ("R", "NB01", 1024, "c", 1, "1M", "A"),
            ("R", "NB01", 0, "c", 1, "1M", "N"), ("R", "NB01", 256, "c", 1, "1M", "*"), ("R", "NB01", 4, "*", 0, "*", "ACGT")]
    records = spark.createDataFrame(rows, "run_id string, barcode string, flag int, contig string, pos long, cigar string, seq string")
    ctgs = spark.createDataFrame([("R", "NB01", "g", "c", 1, 12), ("R", "NB01", "g", "d", 2, 3), ("R", "NB01", "g", "e", 3, 0)],
                                 "run_id string, barcode string, ref_id string, contig string, contig_ord int, length long")
    bases = spark.createDataFrame([("g", "c", i + 1, b) for i, b in enumerate("ATCGTTTTTTTT")],
                                  "fasta_path string, contig string, gpos long, kmer string")
    settings = spark.createDataFrame([("R", 2, None)], "run_id string, threshold int, max_depth int")
    got = {r.contig: r for r in consensus_genomes(letter_counts(records), ctgs, bases, settings).collect()}
    laid = defaultdict(Counter)
    for _, _, flag, contig, pos, cigar, seq in rows:
        if not flag & 1796 and "*" not in (contig, seq):
            for p, b in lay(pos, cigar, seq.upper()):
                laid[p][b] += 1
    expected = "".join(call(laid[p], 2) for p in range(1, 13))
    assert got["c"].sequence == expected
    assert got["c"].called == sum(b.isupper() for b in expected)
    assert got["c"].changes == sum(b.isupper() and b != o for b, o in zip(expected, "ATCGTTTTTTTT"))
    assert (got["d"].sequence, got["d"].called, got["e"].sequence, got["e"].changes) == ("nnn", 0, "", 0)


def test_every_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    thresholds = {r.run_id: 30 if r.threshold is None else r.threshold for r in spark.read.parquet(f"{folder}/seq_runs.parquet").collect()}
    owner = defaultdict(list)
    for r in runs.derive_barcodes(spark, folder).collect():
        if r.barcode:
            owner[r.path].append((r.run_id, r.barcode))
    laid, genome = defaultdict(Counter), {}
    for r in spark.read.parquet(f"{folder}/sam_lines.parquet").collect():
        for sample in owner[r.source_file]:
            genome[sample] = min(genome.get(sample, r.ref_id), r.ref_id)
            f = r.line.split("\t")
            if not r.line.startswith("@") and not int(f[1]) & 1796 and f[2] != "*" and f[9] != "*":
                for p, b in lay(int(f[3]), f[5], f[9].upper()):
                    laid[(*sample, f[2], p)][b] += 1
    contigs = scan_fasta(spark, folder).collect()
    expected = {(*s, c.contig): "".join(call(laid[(*s, c.contig, p)], thresholds[s[0]]) for p in range(1, c.length + 1))
                for s, ref in genome.items() for c in contigs if c.fasta_path == ref}
    got = {(r.run_id, r.barcode, r.contig): r.sequence for r in reads.consensus_genomes(spark, folder).collect()}
    assert got == expected and got


def test_placement_agrees_with_the_aligner(spark, data_root):
    rows = reads.mapping_accuracy(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sum(r.same_place for r in rows) >= 0.95 * sum(r.aligned for r in rows) > 0
    assert all(r.median_start_error is None or r.median_start_error <= 50 for r in rows)
