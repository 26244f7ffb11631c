"""Readers of on-disk files, checked by writing small files and reading them back."""

from __future__ import annotations

import csv
import gzip
import os

import pytest

from depthgauge.sources import files
from depthgauge.sources.fasta import scan_fasta
from depthgauge.sources.regions import scan_regions
from depthgauge.sources.versions import VersionedTables


def test_fastq_records_with_awkward_quality_lines(spark, scratch):
    # Reads made up for the test: quality lines start with '@' and '+'.
    text = "@r1 start_time=2026-01-01T00:00:00Z\nACGT\n+\n@@@@\n@r2\nAC\n+\n+#\n@r3\nA\n"
    plain = os.path.join(scratch, "a.fastq")
    with open(plain, "w") as fh:
        fh.write(text)
    with gzip.open(os.path.join(scratch, "b.fastq.gz"), "wt") as fh:
        fh.write(text)
    rows = {(os.path.basename(r.path), r.record_no): r for r in files.read_fastq(spark, [plain, scratch + "/b.fastq.gz"]).collect()}
    for name in ("a.fastq", "b.fastq.gz"):
        assert rows[(name, 1)].qual == "@@@@"
        assert rows[(name, 2)].qual == "+#"
        assert rows[(name, 3)].seq == "A" and rows[(name, 3)].qual == ""
    assert len(rows) == 6


def test_fasta_and_bed_lines(spark, scratch):
    fa = os.path.join(scratch, "g.fa")
    with open(fa, "w") as fh:
        fh.write(">b second\nACGTA\nCG\n>a\nacgtn\n\n")
    bed = os.path.join(scratch, "r.bed")
    with open(bed, "w") as fh:
        fh.write("# comment\nb\t0\t5\tx\n\na 1   3\n")
    contigs = {r.contig: (r.contig_ord, r.length, r.description) for r in
               scan_fasta(files.read_genome_lines(spark, fa)).collect()}
    assert contigs == {"b": (1, 7, "second"), "a": (2, 5, None)}
    regions = [(r.region_ord, r.contig, r.start, r.stop) for r in
               scan_regions(files.read_bed_lines(spark, bed)).orderBy("region_ord").collect()]
    assert regions == [(1, "b", 0, 5), (2, "a", 1, 3)]


def test_sheet_sam_and_depth_files(spark, scratch):
    sheet = os.path.join(scratch, "s.tsv")
    with open(sheet, "w") as fh:
        fh.write("Barcode\tSample ID\n NB01\t007\nNB02\t\n")
    got = {r.line_no: r.cells for r in files.read_sheet_lines(spark, sheet).collect()}
    assert got == {0: ["Barcode", "Sample ID"], 1: [" NB01", "007"], 2: ["NB02", None]}
    sam = os.path.join(scratch, "x.sam")
    with open(sam, "w") as fh:
        fh.write("@SQ\tSN:c\tLN:9\nq1\t16\tc\t3\t60\t2M1D2M\t*\t0\t0\tACGT\t####\n")
    row = files.read_sam(spark, sam).first()
    assert (row.read_id, row.flag, row.contig, row.pos, row.mapq, row.cigar) == ("q1", 16, "c", 3, 60, "2M1D2M")
    depth = os.path.join(scratch, "NB01.depth")
    with open(depth, "w") as fh:
        fh.write("c\t1\t0\nc\t2\t5\n")
    assert [(r.pos, r.depth) for r in files.read_depth_files(spark, depth).orderBy("pos").collect()] == [(1, 0), (2, 5)]


def test_listing_a_run_folder(spark, scratch):
    from pyspark.sql import Row

    from depthgauge.sources.run_files import list_files, scan_run_files

    base = os.path.join(scratch, "run1", "exp", "flow")
    os.makedirs(os.path.join(base, "fastq_pass", "barcode01"))
    record = "@r\nACGT\n+\n!!!!\n"
    with open(os.path.join(base, "fastq_pass", "barcode01", "a.fastq"), "w") as fh:
        fh.write(record)
    with open(os.path.join(base, "sequencing_summary_x.txt"), "w") as fh:
        fh.write("done\n")
    open(os.path.join(base, "final_summary_x.txt"), "w").close()  # empty file
    listed = list_files(spark, [os.path.join(scratch, "run1")])
    runs = spark.createDataFrame([Row(run_id="R", run_root=os.path.join(scratch, "run1"))])
    cat = {os.path.basename(r.path): r for r in scan_run_files(runs, listed).collect()}
    assert cat["a.fastq"].folder == "barcode01" and cat["a.fastq"].length == len(record)
    assert cat["a.fastq"].base_dir == base
    assert cat["sequencing_summary_x.txt"].base_dir is None
    assert cat["final_summary_x.txt"].length == 0 and cat["final_summary_x.txt"].modified is not None


def test_end_markers_and_awkward_names(spark, scratch):
    from depthgauge.sources.run_files import list_files, run_ended

    base = os.path.join(scratch, "run 100%+ä", "exp")
    os.makedirs(os.path.join(base, "fastq_pass", "barcode01"))
    open(os.path.join(scratch, "run 100%+ä", "sequencing_summary_early.txt"), "w").close()  # not beside fastq_pass
    assert not run_ended(spark, scratch) and not run_ended(spark, scratch + "/absent")
    marker = os.path.join(base, "sequencing_summary_%20 x.txt")
    open(marker, "w").close()
    assert run_ended(spark, scratch)
    assert marker in {r.path for r in list_files(spark, [scratch]).collect()}


def test_sheet_cells_with_line_breaks_and_quotes(spark, scratch):
    cells = [["Barcode", "Sample ID", "note"], ["NB01", " 007 ", 'two\nlines, "quoted"\r\nand more'], [None, "x", None], ["NB03", 'a"b', "\t"]]
    for name, sep in (("s.csv", ","), ("s.tsv", "\t")):
        path = os.path.join(scratch, name)
        with open(path, "w", newline="") as fh:
            csv.writer(fh, delimiter=sep, lineterminator="\n").writerows([[c or "" for c in row] for row in cells])
        assert [r.cells for r in files.read_sheet_lines(spark, path).orderBy("line_no").collect()] == cells


def test_contigs_of_sam_headers(spark):
    lines = [("b", 1, "@SQ\tSN:y\tLN:5"), ("a", 7, "@SQ\tLN:9\tSN:z"), ("a", 8, "@SQ\tSN:y\tLN:7\tM5:1"), ("b", 2, "@SQ\tSN:w\tLN:1"), ("b", 3, "r\t0\ty\t1")]
    df = spark.createDataFrame([("S", *r) for r in lines], "ref_id string, source_file string, line_id long, line string")
    got = [(r.contig, r.contig_ord, r.length) for r in files.sam_contigs(df, ["ref_id"]).orderBy("contig_ord").collect()]
    assert got == [("z", 1, 9), ("y", 2, 7), ("w", 3, 1)]


def test_versions_replace_tables_without_a_gap(spark, scratch):
    tables = VersionedTables(spark, scratch + "/report", keep=2)
    with pytest.raises(FileNotFoundError):
        tables.read("t")
    tables.publish({"t": spark.range(1)})
    old = tables.read("t")
    tables.publish({"t": spark.range(2)})
    assert old.count() == 1 and tables.read("t").count() == 2
    other = VersionedTables(spark, scratch + "/report", keep=1)  # a restarted job deletes nothing that it didn't write
    other.publish({"t": spark.range(3)})
    other.publish({"t": spark.range(4)})
    assert tables.read("t").count() == 4 and len(os.listdir(scratch + "/report/versions")) == 3
