"""Steps that must not gather a large table, checked by the plans that Spark makes of them."""

from __future__ import annotations

import gzip
from pathlib import Path

from depthgauge.operators.depth import base_depth, depth_events
from depthgauge.operators.depth_files import depth_file_stats, scan_depth
from depthgauge.operators.progress import coverage_progress, time_to_qc_pass
from depthgauge.operators.store import QcState
from depthgauge.sources import sinks
from tests.tables import SCHEMAS


def test_per_base_rows_stay_where_they_are(spark, scratch):
    # Two made-up depth files whose rows pack so well that their Parquet file is tiny.
    spark.range(200_000).selectExpr("concat('/r/NB0', id % 2, '.depth') path", "'c' contig", "id div 2 + 1 pos", "3L depth").write.parquet(scratch + "/depth")
    spark.createDataFrame([("R", "/r", 3, None)], "run_id string, run_root string, threshold int, max_depth int").write.parquet(scratch + "/runs")
    rows, runs = spark.read.parquet(scratch + "/depth"), spark.read.parquet(scratch + "/runs")
    stats = depth_file_stats(scan_depth(runs, rows), runs)
    assert {(r.barcode, r.positions, r.mean_coverage) for r in stats.collect()} == {("NB00", 100_000, 3.0), ("NB01", 100_000, 3.0)}
    joins = [line for line in scan_depth(runs, rows)._jdf.queryExecution().executedPlan().toString().splitlines() if "[path#" in line and "HashJoin" in line]
    assert joins and all("BuildRight" in line for line in joins)  # the list of files is copied, not the rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_depth_lines_are_made_where_they_are_written(spark, scratch):
    pieces = [("R", "NB01", "b", 2, 0, 1, 25_000, 0), ("R", "NB01", "a", 1, 0, 3, 3, 7), ("R", "NB01", "a", 1, 0, 1, 2, 5)]
    schema = "run_id string, barcode string, contig string, contig_ord int, bin long, start long, stop long, depth long"
    sinks.write_depth(spark.createDataFrame(pieces, schema), scratch + "/depth")
    texts = sorted(gzip.open(f, "rt").read() for f in Path(scratch, "depth").rglob("*.gz"))
    lines = "".join(texts).splitlines()
    assert lines == ["a\t1\t5", "a\t2\t5", "a\t3\t7", *(f"b\t{i}\t0" for i in range(1, 25_001))]
    assert sinks.read_depth_tsv(spark, scratch + "/depth").distinct().count() == 25_003


def alignments(spark, files: int = 3):
    """Made-up records of one sample, a few from each file."""
    rows = [("R", "NB01", "/g.fa", f"f{i % files}", f"r{i}", 0, "c", 1 + 3 * i, 60, f"{5 + i % 7}M2D3M4S") for i in range(60)]
    return spark.createDataFrame(rows, SCHEMAS["alignments"])


def test_depth_changes_are_dealt_by_bins_not_by_positions(spark):
    rows = alignments(spark)
    dealt = [line for line in plan_of(depth_events(rows, 50)).splitlines() if "hashpartitioning" in line]
    assert dealt and not any("pos#" in line for line in dealt)
    depth = {}
    for r in rows.collect():
        first = int(r.cigar.split("M")[0])
        for pos in [*range(r.pos, r.pos + first), *range(r.pos + first + 2, r.pos + first + 5)]:
            depth[pos] = depth.get(pos, 0) + 1
    assert {p: r.depth for r in base_depth(rows, 50).collect() for p in range(r.start, r.stop + 1)} == depth


def test_a_batch_of_new_files_is_folded_in_as_it_is(spark, scratch):
    plans, state = [], QcState(spark, scratch + "/state", 50)
    state.add(alignments(spark), 0, lambda fresh: plans.append(fresh._jdf.queryExecution().analyzed().toString()))
    assert plans and "LeftSemi" not in plans[0]
    assert sorted(state.segments().collect()) == sorted(base_depth(alignments(spark), 50).collect())


def test_progress_gathers_no_list_of_positions(spark):
    files = spark.createDataFrame([], SCHEMAS["run_files"])
    runs = spark.createDataFrame([("R", 2, None)], "run_id string, threshold int, max_depth int")
    contigs = spark.createDataFrame([("R", "NB01", "/g.fa", "c", 1, 150)], "run_id string, barcode string, ref_id string, contig string, contig_ord int, length long")
    grown = coverage_progress(alignments(spark), files, contigs, runs, 40)
    assert "collect_list" not in plan_of(grown)
    whole = [0] * 151
    for r in base_depth(alignments(spark), 40).collect():
        for p in range(r.start, min(r.stop, 150) + 1):
            whole[p] = r.depth
    last = grown.orderBy("files_so_far").collect()[-1]
    assert abs(last.mean_coverage - sum(whole) / 150) <= 0.0051
    assert abs(last.percent_over_threshold - sum(d >= 2 for d in whole) / 1.5) <= 0.0051


def test_progress_is_gone_through_once_for_the_time_of_passing(spark, scratch):
    rows = [("R", "a", 1, 50.0), ("R", "a", 2, 90.0), ("R", "a", 3, 95.0), ("R", "b", 1, 10.0), ("R", None, 1, None)]
    spark.createDataFrame(rows, "run_id string, barcode string, files_so_far long, percent_over_threshold double").selectExpr(
        "*", "timestamp_seconds(3600 * files_so_far) AS arrived_at").write.parquet(scratch + "/progress")
    spark.sql("SELECT 'R' AS run_id, timestamp_seconds(0) AS submitted_at").write.parquet(scratch + "/runs")
    found = time_to_qc_pass(spark.read.parquet(scratch + "/progress"), spark.read.parquet(scratch + "/runs"))
    assert plan_of(found).count("FileScan parquet") == 2
    assert {(r.barcode, r.files_needed, r.hours_from_start) for r in found.collect()} == {("a", 2, 2.0), ("b", None, None), (None, None, None)}
