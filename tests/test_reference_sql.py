"""Each plan against its reference SQL (DuckDB) on the smallest data folder and on the odd-rows copy."""

from __future__ import annotations

import importlib
import os

import pytest

from depthgauge.plans.reference_sql import ORACLES
from tests.compare import diff, duck

PLAN_MODULES = ["coverage", "genome", "runs", "reads", "depth_files", "stores", "report"]
# Streams are checked separately; they stage files first.
SKIP = {"stream_depth", "stream_reads", "live_alignment_monitor"}
ODD_SUBSET = ["base_depth", "dense_depth", "qc_summary_from_alignments", "sample_summary", "scan_sample_sheets",
              "sheet_violations", "workflow_table", "scan_fasta", "coverage_track", "region_track",
              "amplicon_coverage", "low_coverage_intervals", "duplicate_input_files", "coverage_progress",
              "alignment_store_build", "resume_after_stop", "qc_report_from_depth_files", "sample_yield",
              "depth_uniformity", "sequencing_forecast", "repair_alignment_store", "read_fates"]


def plan(name: str):
    for m in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"depthgauge.plans.{m}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module")
def folders(data_root):
    candidates = [os.path.join(data_root, "odd"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")]
    odd = next((c for c in candidates if os.path.isdir(c)), None)
    return {"small": os.path.join(data_root, "sf0.001"), "odd": odd}


@pytest.mark.parametrize("name", [n for n in ORACLES if n not in SKIP])
def test_small(spark, folders, name):
    assert diff(plan(name)(spark, folders["small"]), duck(folders["small"]), ORACLES[name]) is None


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd_rows(spark, folders, name):
    if folders["odd"] is None:
        pytest.skip("no odd-rows folder in or beside the data folder")
    assert diff(plan(name)(spark, folders["odd"]), duck(folders["odd"]), ORACLES[name]) is None
