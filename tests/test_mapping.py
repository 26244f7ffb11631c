"""Read placement on a random genome: planted reads on both strands, and unrelated reads."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from depthgauge.operators import mapping as mp
from depthgauge.sources.fasta import scan_fasta
from tests.tables import fasta_lines

COMP = str.maketrans("ACGT", "TGCA")


def mutate(rnd, s, rate=0.05):
    return "".join(rnd.choice("ACGT".replace(c, "")) if rnd.random() < rate else c for c in s)


def test_planted_reads_are_placed(spark):
    rnd = random.Random(11)
    genome = "".join(rnd.choice("ACGT") for _ in range(30_000))
    lines = spark.createDataFrame(fasta_lines("/g.fa", [("chr", genome)], 70),
                                  "fasta_path string, line_no long, line string")
    reads, truth = [], {}
    for i in range(120):
        start = rnd.randint(1, len(genome) - 1200)
        piece = mutate(rnd, genome[start - 1:start - 1 + 1000])
        strand = i % 2
        seq = piece[::-1].translate(COMP) if strand else piece
        reads.append(("R", "NB01", "/g.fa", "/f.fastq", i, f"p{i}", seq))
        truth[f"p{i}"] = (start, strand)
    for j in range(30):  # unrelated sequence, made up for the test
        reads.append(("R", "NB01", "/g.fa", "/f.fastq", 1000 + j, f"u{j}",
                      "".join(rnd.choice("ACGT") for _ in range(800))))
    df = spark.createDataFrame(reads, "run_id string, barcode string, ref_id string, path string, record_no int, "
                                      "read_id string, seq string")
    out = mp.map_reads(df, mp.genome_seeds(lines), scan_fasta(lines).select("fasta_path", "contig", "length"))
    rows = {r.read_id: r for r in out.collect()}
    assert len(rows) == 150
    placed = [r for k, r in rows.items() if k.startswith("p") and r.flag != 4]
    assert len(placed) >= 114
    for r in placed:
        start, strand = truth[r.read_id]
        assert abs(r.pos - start) <= 100
        assert r.flag == (16 if strand else 0)
    assert sum(1 for k, r in rows.items() if k.startswith("u") and r.flag != 4) == 0
    spans = out.filter(F.col("flag") != 4).select(F.expr("cast(substring(cigar, 1, length(cigar) - 1) as int)"))
    assert all(900 <= s[0] <= 1100 for s in spans.collect())


def random_bases(rnd, n):
    return "".join(rnd.choice("ACGT") for _ in range(n))


def place(spark, contigs, reads):
    """Placements by read id of reads given as {id: sequence}."""
    lines = spark.createDataFrame(fasta_lines("/g.fa", contigs, 70), "fasta_path string, line_no long, line string")
    rows = [("R", "NB01", "/g.fa", "/f.fastq", i, name, seq) for i, (name, seq) in enumerate(reads.items())]
    df = spark.createDataFrame(rows, "run_id string, barcode string, ref_id string, path string, record_no int, read_id string, seq string")
    out = mp.map_reads(df, mp.genome_seeds(lines), scan_fasta(lines).select("fasta_path", "contig", "length")).collect()
    assert len(out) == len(reads)
    return {r.read_id: r for r in out}


def test_repeats_gaps_and_short_reads(spark):
    rnd = random.Random(5)
    repeat, flanks = random_bases(rnd, 1500), [random_bases(rnd, 3000) for _ in range(5)]
    genome = repeat.join(flanks) + "A" * 400 + flanks[0][:50]
    other = random_bases(rnd, 2000)
    at = 3000 + 4500  # the second copy of the repeat
    reads = {
        "repeat_and_flank": mutate(rnd, genome[at - 700:at + 1500]),
        "inside_repeat": genome[at + 100:at + 900],
        "deletion": genome[1000:1600] + genome[1900:2500],
        "insertion": genome[1000:1600] + random_bases(rnd, 100) + genome[1600:2200],
        "short": genome[2000:2030],
        "shortest": genome[2100:2119],
        "short_reverse": other[500:560][::-1].translate(COMP),
        "too_short": genome[2000:2014],
        "empty": "", "unknown": "N" * 500, "lower": genome[200:900].lower(), "with_n": genome[200:500] + "N" * 30 + genome[530:900],
    }
    got = place(spark, [("b", genome), ("a", other)], reads)
    assert abs(got["repeat_and_flank"].pos - (at - 699)) <= 60 and got["repeat_and_flank"].contig == "b"
    assert got["inside_repeat"].pos == 3101 and got["inside_repeat"].cigar == "800M"  # of equal places the first
    assert got["deletion"].pos == 1001 and got["deletion"].cigar.count("D") == 1 and "300D" in got["deletion"].cigar
    assert got["insertion"].pos == 1001 and "100I" in got["insertion"].cigar
    spans = [int(n) for n in got["insertion"].cigar.replace("100I", "").split("M") if n]
    assert sum(spans) == 1200
    assert (got["short"].pos, got["short"].cigar) == (2001, "30M") and got["shortest"].pos == 2101
    assert (got["short_reverse"].contig, got["short_reverse"].pos, got["short_reverse"].flag) == ("a", 501, 16)
    assert all(got[r].flag == 4 and got[r].pos == 0 for r in ("too_short", "empty", "unknown"))
    assert got["lower"].pos == got["with_n"].pos == 201 and got["with_n"].cigar == "700M"


def test_seeds_do_not_depend_on_chunks_and_grow_with_length(spark):
    rnd = random.Random(6)
    genome = random_bases(rnd, 5000) + "N" * 20 + "ACG" * 40 + random_bases(rnd, 300)
    lines = spark.createDataFrame(fasta_lines("/g.fa", [("c", genome)], 7), "fasta_path string, line_no long, line string")
    at, seed, _ = mp.minimizers(np.frombuffer(genome.encode(), np.uint8))
    for chunk in (1, 2, 50, 1000):
        got = sorted((r.gpos, r.seed) for r in mp.genome_seeds(lines, chunk).collect())
        assert got == list(zip((at + 1).tolist(), seed.tolist(), strict=True))
    for n in (1000, 2000, 4000):
        seeds = len(mp.minimizers(np.frombuffer(genome[:n].encode(), np.uint8))[0])
        assert 0.25 * n < seeds < 0.45 * n


def test_rows_of_seeds_do_not_carry_file_names(spark):
    lines = spark.createDataFrame(fasta_lines("/g.fa", [("c", "ACGTTGCAAC" * 12)]), "fasta_path string, line_no long, line string")
    reads = spark.createDataFrame([("R", "NB01", "/g.fa", "/a/long/path", 1, "r1", "ACGTTGCAAC" * 4)],
                                  "run_id string, barcode string, ref_id string, path string, record_no int, read_id string, seq string")
    out = mp.map_reads(reads, mp.genome_seeds(lines), scan_fasta(lines).select("fasta_path", "contig", "length"))
    made = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "MapInArrow _read_seeds" in line]
    assert made and not any("path#" in line for line in made)
