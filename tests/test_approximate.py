"""Approximate answers checked against exact brute-force values on the data folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from depthgauge.plans import coverage


def test_distinct_reads_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {(r.run_id, r.barcode): (r.records, r.distinct_reads)
           for r in coverage.approx_distinct_reads(spark, folder).collect()}
    aln = spark.read.parquet(f"{folder}/alignments.parquet")
    exact = {(r.run_id, r.barcode): (r.records, r.n) for r in aln.groupBy("run_id", "barcode").agg(
        F.count("*").alias("records"), F.count_distinct("read_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, (records, n) in exact.items():
        assert est[k][0] == records
        assert abs(est[k][1] - n) <= max(2, 0.02 * n)


def test_depth_quantiles_within_rank_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    q = {(r.run_id, r.barcode): r for r in coverage.approx_depth_quantiles(spark, folder).collect()}
    dense = coverage.dense_depth(spark, folder)
    for (run_id, barcode), depths in (dense.groupBy("run_id", "barcode").agg(F.sort_array(F.collect_list("depth")))
                                      .rdd.map(lambda r: ((r[0], r[1]), r[2])).collect()):
        n = len(depths)
        row = q[(run_id, barcode)]
        assert row.positions == n
        for value, frac in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            lo, hi = max(1, int(frac * n - 0.01 * n)), min(n, int(frac * n + 0.01 * n) + 1)
            assert value in depths[lo - 1:hi]
