"""Variants and the genomes that reads come from, each against a plain count over every record."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from depthgauge.operators.origin import library_kmers, read_origins
from depthgauge.operators.variants import sample_variants
from depthgauge.plans import reads, runs
from depthgauge.plans.genome import scan_fasta
from tests.tables import fasta_lines


def sequences(spark, folder: str) -> dict[tuple[str, str], str]:
    """The upper-case letters of every contig."""
    found: dict[tuple[str, str], str] = {}
    for r in spark.read.parquet(f"{folder}/genome_lines.parquet").orderBy("fasta_path", "line_no").collect():
        if r.line.startswith(">"):
            key = (r.fasta_path, r.line[1:].split()[0])
            found[key] = ""
        else:
            found[key] += r.line.rstrip().upper()
    return found


def differences(records, genome: dict[str, str], threshold: int) -> dict[tuple, tuple[int, int, bool]]:
    """(contig, pos, kind, ref, alt) to support, depth and call, one operation after another."""
    shown, depth = Counter(), Counter()
    for contig, pos, cigar, seq in records:
        at, own = 0, genome.get(contig, "")
        for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
            n = int(n)
            if op in "M=X":
                for p, b in zip(range(pos, pos + n), seq[at:at + n].upper()):
                    depth[contig, p] += 1
                    if 1 <= p <= len(own) and b in "ACGT" and own[p - 1] in "ACGT" and b != own[p - 1]:
                        shown[contig, p, "substitution", own[p - 1], b] += 1
            elif op == "D":
                depth.update((contig, p) for p in range(pos, pos + n))
                if pos <= len(own):
                    shown[contig, pos, "deletion", own[pos - 1:pos - 1 + n], ""] += 1
            elif op == "I" and 1 <= pos - 1 <= len(own):
                shown[contig, pos - 1, "insertion", "", seq[at:at + n].upper()] += 1
            pos += n if op in "M=XDN" else 0
            at += n if op in "M=XIS" else 0
    return {k: (n, depth[k[:2]], depth[k[:2]] >= threshold and 2 * n > depth[k[:2]]) for k, n in shown.items()}


def test_small_variants(spark):
    # Records made up for the test: clips, lower case, an unknown letter, an insertion at the start, a deletion past the end.
    rows = [("c", 2, "2S3M1I2M", "TTACGtAC"), ("c", 2, "2M2D2M", "acTA"), ("c", 1, "1I3M", "GNTC"), ("c", 9, "2M5D", "GG"), ("c", 3, "1M1I1M", "TTC"),
            ("c", 2, "3M1I2M", "TCGTTT"), ("c", 11, "4M", "ACGT"), *[("c", 6, "1M", "A")] * 5]
    records = spark.createDataFrame([("R", "NB01", 0, *r) for r in rows] + [("R", "NB01", 256, "c", 1, "2M", "GG")],
                                    "run_id string, barcode string, flag int, contig string, pos long, cigar string, seq string")
    text = "ATCGNTTTRTTT"
    ctgs = spark.createDataFrame([("R", "NB01", "g", "c", 12)], "run_id string, barcode string, ref_id string, contig string, length long")
    letters = spark.createDataFrame([("g", "c", i + 1, b) for i, b in enumerate(text)], "fasta_path string, contig string, gpos long, kmer string")
    settings = spark.createDataFrame([("R", 2, None)], "run_id string, threshold int, max_depth int")
    got = {(r.contig, r.pos, r.kind, r.ref, r.alt): (r.support, r.depth, r.called)
           for r in sample_variants(records, ctgs, letters, settings).collect()}
    assert got == differences(rows, {"c": text}, 2)
    assert {k[2] for k in got} == {"substitution", "insertion", "deletion"} and any(v[2] for v in got.values())


def test_records_are_walked_once_in_many_tasks(spark):
    # Records made up for the test: each task counts its letters, so the tasks' sums tell how often a record was walked.
    records = spark.createDataFrame([("R", "NB01", 0, "c", i % 90 + 1, "4M1I5M", "ACGTACGTAC") for i in range(400)],
                                    "run_id string, barcode string, flag int, contig string, pos long, cigar string, seq string")
    walked = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            walked.add(batch.num_rows)
            yield batch

    ctgs = spark.createDataFrame([("R", "NB01", "g", "c", 100)], "run_id string, barcode string, ref_id string, contig string, length long")
    letters = spark.createDataFrame([("g", "c", i + 1, "A") for i in range(100)], "fasta_path string, contig string, gpos long, kmer string")
    settings = spark.createDataFrame([("R", 2, None)], "run_id string, threshold int, max_depth int")
    counted = records.coalesce(1).mapInArrow(count, records.schema)
    few, many = (sorted(sample_variants(counted, ctgs, letters, settings, part_letters=n).collect()) for n in (10**9, 100))
    assert few == many and few
    assert walked.value == 2 * 400


def test_variants_of_every_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    thresholds = {r.run_id: 30 if r.threshold is None else r.threshold for r in spark.read.parquet(f"{folder}/seq_runs.parquet").collect()}
    owner, own, genome = defaultdict(list), defaultdict(list), {}
    for r in runs.derive_barcodes(spark, folder).collect():
        if r.barcode:
            owner[r.path].append((r.run_id, r.barcode))
    for r in spark.read.parquet(f"{folder}/sam_lines.parquet").collect():
        for sample in owner[r.source_file]:
            genome[sample] = min(genome.get(sample, r.ref_id), r.ref_id)
            f = r.line.split("\t")
            if not r.line.startswith("@") and not int(f[1]) & 1796 and f[2] != "*" and f[9] != "*":
                own[sample].append((f[2], int(f[3]), f[5], f[9]))
    text = sequences(spark, folder)
    expected = {(*s, *k): v for s, records in own.items()
                for k, v in differences(records, {c: t for (path, c), t in text.items() if path == genome[s]}, thresholds[s[0]]).items()}
    got = {(r.run_id, r.barcode, r.contig, r.pos, r.kind, r.ref, r.alt): (r.support, r.depth, r.called)
           for r in reads.sample_variants(spark, folder).collect()}
    assert got == expected and got


def kmers(text: str) -> set[str]:
    found = {text[i:i + 15].upper() for i in range(len(text) - 14)}
    return {min(x, x[::-1].translate(str.maketrans("ACGT", "TGCA"))) for x in found if not set(x) - set("ACGT")}


def belongs(seq: str, library: dict[str, set[str]]) -> str | None:
    own = kmers(seq)
    hits = {path: len(own & known) for path, known in library.items()}
    best = [p for p, n in hits.items() if n and n == max(hits.values()) and n * 10 >= len(own)]
    return best[0] if len(best) == 1 else None


def test_small_origins(spark):
    # Genomes and reads made up for the test; both genomes share their first 20 bases.
    shared, a, b = "ACGTTGCAAGGCTTACCGAT", "GGATCCTTAGACCATGATTGCACC", "TTTCAGGACCCATAGGGCATCAAG"
    lines = fasta_lines("a", [("x", shared + a)], 7) + fasta_lines("b", [("x", shared), ("y", b.lower())], 11) + fasta_lines("n", [("x", "N" * 40)])
    genome = spark.createDataFrame(lines, "fasta_path string, line_no long, line string")
    library = {"a": kmers(shared + a), "b": kmers(shared) | kmers(b), "n": set()}
    seqs = [shared, a, b, b[::-1].translate(str.maketrans("ACGT", "TGCA")), "", "ACGT", a + "N" + b, "GC" * 80 + a[:16], None, a + a]
    rows = spark.createDataFrame([(b"f", i, s) for i, s in enumerate(seqs)], "file binary, record_no int, seq string")
    for chunk in (1, 3, 1000):
        got = {r.record_no: r.ref_id for r in read_origins(rows, library_kmers(genome, chunk)).collect()}
        assert got == {i: belongs(s, library) for i, s in enumerate(seqs) if s and belongs(s, library)}


@pytest.mark.parametrize("size", ["sf0.001"])
def test_genomes_of_every_sample(spark, data_root, size):
    folder = os.path.join(data_root, size)
    library: dict[str, set[str]] = {c.fasta_path: set() for c in scan_fasta(spark, folder).collect()}
    for (path, _), text in sequences(spark, folder).items():
        library[path] |= kmers(text)
    owner, expected = defaultdict(list), defaultdict(Counter)
    for r in runs.derive_barcodes(spark, folder).collect():
        if r.barcode:
            owner[r.path].append((r.run_id, r.barcode))
    for r in spark.read.parquet(f"{folder}/reads.parquet").collect():
        for sample in owner[r.path]:
            expected[sample][belongs(r.seq or "", library)] += 1
    wanted: dict[tuple, str] = {}
    for r in runs.resolve_reference(spark, folder).collect():
        if r.ref_id is not None:
            wanted[r.run_id, r.barcode] = min(r.ref_id, wanted.get((r.run_id, r.barcode), r.ref_id))
    got = {(r.run_id, r.barcode): tuple(r)[2:] for r in reads.sample_genome_check(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for sample, counts in expected.items():
        total, placed = sum(counts.values()), {k: n for k, n in counts.items() if k}
        found = min(placed, key=lambda k: (-placed[k], k), default=None)
        ref = wanted.get(sample)
        assert got[sample] == (total, sum(placed.values()), found, placed.get(found, 0), ref, placed.get(ref, 0),
                               None if None in (found, ref) else found == ref)
