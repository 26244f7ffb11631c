"""Depth against a per-base brute force on random alignments, with bins small enough to cut every read."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depthgauge.operators import depth as dep
from depthgauge.operators.stats import contig_histogram, low_coverage_intervals, sample_stats
from tests.tables import SCHEMAS

OPS = "MIDNSHP=X"


def random_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        ops = [f"{rnd.randint(0, 12)}{rnd.choice(OPS)}" for _ in range(rnd.randint(1, 7))]
        flag = rnd.choice([0, 0, 0, 16, 2048, 4, 256, 512, 1024, 16 | 1024])
        contig = rnd.choice(["c1", "c2", "*"])
        rows.append(("R", rnd.choice(["NB01", "NB02"]), "/g.fa", "f", f"r{rnd.randint(0, 50)}", flag, contig,
                     rnd.randint(1, 60), 60, "".join(ops)))
    rows += rows[:20]  # repeated records count again
    return rows


def brute_depth(rows):
    depth = Counter()
    for (_, bc, _, _, _, flag, contig, pos, _, cigar) in rows:
        if flag & 1796 or contig == "*":
            continue
        ref = pos
        import re
        for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
            n = int(n)
            if op in "M=X":
                for p in range(ref, ref + n):
                    depth[(bc, contig, p)] += 1
                ref += n
            elif op in "DN":
                ref += n
    return depth


def segments_of(depth):
    out = set()
    keys = sorted(depth)
    i = 0
    while i < len(keys):
        bc, c, p = keys[i]
        d = depth[keys[i]]
        j = i
        while j + 1 < len(keys) and keys[j + 1] == (bc, c, keys[j][2] + 1) and depth[keys[j + 1]] == d:
            j += 1
        out.add((bc, c, p, keys[j][2], d))
        i = j + 1
    return out


@pytest.mark.parametrize("seed,bin_size", [(1, 7), (2, 13), (3, 1_000_000)])
def test_base_depth_matches_brute_force(spark, seed, bin_size):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMAS["alignments"])
    got = {(r.barcode, r.contig, r.start, r.stop, r.depth) for r in dep.base_depth(df, bin_size).collect()}
    assert got == segments_of(brute_depth(rows))


def test_result_independent_of_partitioning_and_bins(spark):
    rows = random_rows(4)
    df = spark.createDataFrame(rows, SCHEMAS["alignments"])
    a = sorted(tuple(r) for r in dep.base_depth(df.repartition(7), 5).collect())
    b = sorted(tuple(r) for r in dep.base_depth(df.coalesce(1), 1_000_000).collect())
    assert a == b


def test_total_depth_equals_total_block_length(spark):
    rows = random_rows(5)
    df = spark.createDataFrame(rows, SCHEMAS["alignments"])
    blocks = dep.aligned_blocks(df).select(F.sum(F.col("hi") - F.col("lo"))).first()[0]
    segs = dep.base_depth(df, 9).select(F.sum((F.col("stop") - F.col("start") + 1) * F.col("depth"))).first()[0]
    assert blocks == segs == sum(brute_depth(rows).values())


def test_depth_adds_up_over_any_split(spark):
    rows = random_rows(6)
    df = spark.createDataFrame(rows, SCHEMAS["alignments"])
    half1, half2 = df.randomSplit([0.5, 0.5], seed=3)
    ev = dep.depth_events(half1, 11).unionByName(dep.depth_events(half2, 11)).groupBy(
        "run_id", "barcode", "contig", "bin", "pos").agg(F.sum("delta").alias("delta")).filter("delta != 0")
    split = sorted(tuple(r) for r in dep.segments_from_events(ev, 11).collect())
    whole = sorted(tuple(r) for r in dep.base_depth(df, 11).collect())
    assert split == whole


def _genome(spark):
    return spark.createDataFrame([("/g.fa", "c1", None, 1, 70), ("/g.fa", "c2", None, 2, 9)],
                                 "fasta_path string, contig string, description string, contig_ord int, length long")


def test_pieces_cover_every_position_once(spark):
    rows = random_rows(7)
    df = spark.createDataFrame(rows, SCHEMAS["alignments"])
    model = dep.DepthModel(df, _genome(spark), bin_size=8)
    dense = {(r.barcode, r.contig, r.pos): r.depth for r in model.dense().collect()}
    brute = brute_depth(rows)
    expected = {(bc, c, p): brute.get((bc, c, p), 0) for bc in ("NB01", "NB02") for c, n in (("c1", 70), ("c2", 9))
                for p in range(1, n + 1)}
    assert dense == expected


def test_breadth_never_rises_with_threshold(spark):
    rows = random_rows(8)
    df = spark.createDataFrame(rows, SCHEMAS["alignments"])
    hist = contig_histogram(dep.DepthModel(df, _genome(spark), bin_size=8).pieces)
    last = None
    for t in [-1, 0, 1, 2, 3, 5, 8, 100]:
        runs = spark.createDataFrame([("R", t, 400)], "run_id string, threshold int, max_depth int")
        pct = {r.barcode: r.percent_over_threshold for r in sample_stats(hist, runs).collect()}
        if t <= 0:
            assert set(pct.values()) == {100.0}
        if last is not None:
            assert all(pct[b] <= last[b] for b in pct)
        last = pct


def test_low_coverage_intervals_match_brute_force(spark):
    rows = random_rows(9)
    df = spark.createDataFrame(rows, SCHEMAS["alignments"])
    model = dep.DepthModel(df, _genome(spark), bin_size=6)
    runs = spark.createDataFrame([("R", 2, 400)], "run_id string, threshold int, max_depth int")
    got = {(r.barcode, r.contig, r.start, r.stop, r.max_depth_in)
           for r in low_coverage_intervals(model.pieces, runs, 6).collect()}
    brute = brute_depth(rows)
    want = set()
    for bc in ("NB01", "NB02"):
        for c, n in (("c1", 70), ("c2", 9)):
            p = 1
            while p <= n:
                if brute.get((bc, c, p), 0) < 2:
                    q = p
                    while q + 1 <= n and brute.get((bc, c, q + 1), 0) < 2:
                        q += 1
                    want.add((bc, c, p, q, max(brute.get((bc, c, x), 0) for x in range(p, q + 1))))
                    p = q + 1
                else:
                    p += 1
    assert got == want
