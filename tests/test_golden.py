"""A hand-worked case: two contigs in an order unlike name order, flags, CIGAR gaps, the 90 % boundary."""

from __future__ import annotations

import pytest

from depthgauge.plans import coverage, genome
from tests.tables import T0, fasta_lines, sheet_lines, write_tables

GENOME = "/g/golden.fa"
ZETA = "ACGTACGTACGTACGTACGT"
ALPHA = "ACGTACGTAC"


def aln(barcode, contig, flag, pos, cigar, copies=1):
    return [("R1", barcode, GENOME, f"/runs/g/fastq_pass/barcode{barcode[-2:]}/f.fastq", f"r{barcode}{pos}{flag}",
             flag, contig, pos, 60, cigar)] * copies


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    # A made-up run: two tiny contigs, three samples and a three-line region file.
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = (aln("NB01", "zeta", 0, 1, "10M") + aln("NB01", "zeta", 16, 6, "2S3M2D3M1I2M")
            + aln("NB01", "zeta", 2048, 14, "5H2=1X2N2M") + aln("NB01", "zeta", 256, 1, "20M")
            + aln("NB01", "*", 4, 0, "*") + aln("NB02", "zeta", 0, 1, "20M", 3) + aln("NB02", "alpha", 0, 1, "7M", 2))
    return write_tables(
        spark, folder,
        seq_runs=[("R1", "/runs/g", "/runs/g/sheet.csv", GENOME, "/g/golden.bed", 2, 2, T0)],
        sample_sheets=sheet_lines("/runs/g/sheet.csv", ["Barcode", "Sample ID"],
                                  [["NB01", "S1"], ["NB02", "S2"], ["NB03", "S3"]]),
        alignments=rows,
        genome_lines=fasta_lines(GENOME, [("zeta", ZETA), ("alpha", ALPHA)]),
        amplicon_beds=[("/g/golden.bed", 1, "zeta\t2\t12"), ("/g/golden.bed", 2, "zeta 9 20"),
                       ("/g/golden.bed", 3, "alpha\t1\t8\tname\t1\t+")],
    )


def test_nb01_depth_per_base(spark, golden):
    dense = coverage.dense_depth(spark, golden).filter("barcode = 'NB01'")
    zeta = [r.depth for r in dense.filter("contig = 'zeta'").orderBy("pos").collect()]
    alpha = [r.depth for r in dense.filter("contig = 'alpha'").orderBy("pos").collect()]
    assert zeta == [1, 1, 1, 1, 1, 2, 2, 2, 1, 1, 1, 1, 1, 2, 2, 1, 0, 0, 1, 1]
    assert alpha == [0] * 10


def test_blocks_follow_cigar_rules(spark, golden):
    blocks = coverage.aligned_blocks(spark, golden).filter("barcode = 'NB01'")
    got = sorted((r.pos, r.block_ord, r.lo, r.hi) for r in blocks.collect())
    assert got == [(1, 1, 1, 11), (6, 1, 6, 9), (6, 2, 11, 16), (14, 1, 14, 17), (14, 2, 19, 21)]


def test_summary_statistics_and_verdicts(spark, golden):
    rows = {r.barcode: r for r in coverage.qc_summary(spark, golden).collect()}
    assert (rows["NB01"].mean_coverage, rows["NB01"].percent_over_threshold, rows["NB01"].passes) == (0.77, 16.67, False)
    assert (rows["NB02"].mean_coverage, rows["NB02"].percent_over_threshold, rows["NB02"].passes) == (2.47, 90.0, True)
    assert (rows["NB03"].mean_coverage, rows["NB03"].percent_over_threshold, rows["NB03"].passes) == (0.0, 0.0, False)
    failing = {r.barcode for r in coverage.failing_samples(spark, golden).collect()}
    assert failing == {"NB01", "NB03"}


def test_stats_use_genome_length(spark, golden):
    m = {r.barcode: (r.genome_length, r.depth_sum) for r in coverage.mean_coverage(spark, golden).collect()}
    assert m == {"NB01": (30, 23), "NB02": (30, 74)}
    b = {r.barcode: r.at_threshold for r in coverage.coverage_breadth(spark, golden).collect()}
    assert b == {"NB01": 5, "NB02": 27}


def test_coverage_track(spark, golden):
    track = genome.coverage_track(spark, golden)
    got = sorted((r.barcode, r.contig, r.pos, r.idx, r.contig_nr, r.depth) for r in track.collect())
    assert got == [("NB01", "alpha", 10, 30, 1, 0), ("NB01", "zeta", 10, 10, 2, 1), ("NB01", "zeta", 20, 20, 2, 1),
                   ("NB02", "alpha", 10, 30, 1, 0), ("NB02", "zeta", 10, 10, 2, 2), ("NB02", "zeta", 20, 20, 2, 2)]


def test_region_track(spark, golden):
    got = sorted(tuple(r) for r in genome.region_track(spark, golden).drop("run_id").collect())
    assert got == [(1, "zeta", 2, 12, 2, 12, 1, 1, 1, 7.0, "2"), (2, "zeta", 9, 20, 9, 20, 2, 0, 2, 14.5, "2"),
                   (3, "alpha", 1, 8, 21, 28, 1, 1, 3, 24.5, "1")]


def test_max_depth_never_changes_statistics(spark, golden):
    stats = {r.barcode: (r.mean_coverage, r.percent_over_threshold) for r in coverage.qc_summary(spark, golden).collect()}
    assert stats["NB02"] == (2.47, 90.0)  # depth 3 positions are capped at 2 only in the track
