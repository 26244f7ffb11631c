"""Written tables and files come back as they were; inputs are made up for the tests."""

from __future__ import annotations

import os

from depthgauge.functions.cigar import cigar_blocks
from depthgauge.operators.sheets import missing_sheet_columns
from depthgauge.plans.stores import depth_store_build
from depthgauge.sources.files import read_fastq, read_sheet_lines
from depthgauge.sources.sinks import read_sheet_snapshot, write_partitioned, write_sheet_snapshot
from tests.tables import fasta_lines, write_tables


def test_partitioned_tables_keep_types_and_may_be_empty(spark, scratch):
    rows = spark.createDataFrame([("007", 1), ("10", 2)], "run_id string, n int")
    stored = write_partitioned(rows, f"{scratch}/t", "run_id")
    assert sorted(map(tuple, stored.collect())) == [("007", 1), ("10", 2)]
    assert write_partitioned(rows.limit(0), f"{scratch}/none", "run_id").count() == 0


def test_sheet_snapshot_keeps_spaces_line_breaks_and_empty_texts(spark, scratch):
    cells = [("R", 1, " a ", 'x"y\tz', None), ("R", 2, "", "two\nlines", "back\\slash")]
    clean = spark.createDataFrame(cells, "run_id string, sheet_ord int, barcode string, sample_id string, reference string")
    back = read_sheet_snapshot(spark, write_sheet_snapshot(clean, f"{scratch}/sheets"))
    assert sorted(map(tuple, back.collect())) == cells


def test_a_blank_header_cell_does_not_hide_a_missing_column(spark):
    columns = spark.createDataFrame([("R", 0, "barcode"), ("R", 1, None)], "run_id string, col_ord int, name string")
    modes = spark.createDataFrame([("R", True)], "run_id string, shared boolean")
    assert [r.missing for r in missing_sheet_columns(columns, modes).collect()] == ["sample_id"]


def test_paths_with_special_characters_and_quoted_cells(spark, scratch):
    os.makedirs(f"{scratch}/in put")
    with open(f"{scratch}/in put/a b+c%.fastq", "w") as out:
        out.write("@r1\nACGT\n+\nIIII\n")
    with open(f"{scratch}/in put/s.csv", "w") as out:
        out.write('barcode,comment\nNB01,"one, ""two"""\n')
    assert read_fastq(spark, f"{scratch}/in put/*.fastq").first().path == f"{scratch}/in put/a b+c%.fastq"
    assert [r.cells for r in read_sheet_lines(spark, f"{scratch}/in put/s.csv").orderBy("line_no").collect()] == [
        ["barcode", "comment"], ["NB01", 'one, "two"']]


def test_cigar_blocks_join_across_chunks(spark):
    rows = spark.createDataFrame([(1, "2M1I" * 100 + "3D" + "1M1D" * 70)], "pos long, cigar string")
    blocks = [tuple(b) for b in rows.select(cigar_blocks().alias("b")).first().b]
    assert blocks == [(1, 201), *[(204 + 2 * i, 205 + 2 * i) for i in range(70)]]


def test_stored_depth_is_read_back_without_a_shuffle(spark, scratch):
    rows = [("R", "NB01", "g.fa", "f", "r", 0, "c", 2, 60, "3M")]
    data = write_tables(spark, f"{scratch}/data", alignments=rows, genome_lines=fasta_lines("g.fa", [("c", "ACGTAC")]))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = depth_store_build(spark, data, f"{scratch}/depth")
        plan = stored._jdf.queryExecution().sparkPlan().toString()
        assert [(r.pos, r.depth) for r in stored.orderBy("pos").collect()] == [(1, 0), (2, 1), (3, 1), (4, 1), (5, 0), (6, 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan.split("FileScan csv")[0]
