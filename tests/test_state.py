"""The batch-keyed QC state: replays, re-delivered files and compaction leave the totals exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from depthgauge.operators.depth import base_depth
from depthgauge.operators.store import QcState
from tests.tables import SCHEMAS


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_replays_and_compaction(spark, scratch):
    data = [("R", "NB01", "/g.fa", f"f{i % 4}", f"r{i}", 0, "c", 1 + 3 * i, 60, f"{5 + i % 7}M2D3M") for i in range(40)]
    aln = spark.createDataFrame(data, SCHEMAS["alignments"])
    parts = [aln.filter(f"source_file = 'f{i}'") for i in range(4)]
    state = QcState(spark, scratch + "/state", bin_size=16)
    state.add(parts[0], 0)
    state.add(parts[1], 1)
    state.add(parts[1], 1)  # replay of the same batch
    state.add(parts[0], 2)  # a file delivered again is skipped
    state.compact(2)
    state.add(parts[2], 3)
    state.add(parts[3], 4)
    state.compact(4)
    state.add(parts[3], 5)  # again after compaction: still skipped
    assert state.compacted_upto() == 4
    assert rows_of(state.segments()) == rows_of(base_depth(aln, 16))
    ledger = state.ledger()
    assert ledger.count() == 4 == ledger.select("path").distinct().count()


def test_a_file_counts_once_within_a_batch_and_a_partial_one_fails(spark, scratch):
    data = [("R", "NB01", "/g.fa", "f0", f"r{i}", 0, "c", 1 + i, 60, "4M") for i in range(6)]
    one = spark.createDataFrame(data, SCHEMAS["alignments"])
    both = one.withColumn("drop_file", F.lit("a")).union(one.withColumn("drop_file", F.lit("b")))
    state = QcState(spark, scratch + "/state", bin_size=16)
    state.add(both, 0)
    assert rows_of(state.segments()) == rows_of(base_depth(one, 16))
    with pytest.raises(ValueError, match="f0"):
        state.add(one.limit(2), 1)


def test_replaying_a_compacted_batch_keeps_the_ledger(spark, scratch):
    data = [("R", "NB01", "/g.fa", f"f{i}", f"r{i}", 0, "c", 1 + i, 60, "4M") for i in range(4)]
    aln = spark.createDataFrame(data, SCHEMAS["alignments"])
    state = QcState(spark, scratch + "/state", bin_size=16)
    for _ in range(2):  # the second time, the stream replays the batch after a stop
        state.add(aln, 3)
        state.compact(3)
    state.add(aln, 4)
    assert state.ledger().count() == 4
    assert rows_of(state.segments()) == rows_of(base_depth(aln, 16))
