"""Reports rebuilt from per-base depth files kept from earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.functions.rounding import percent_half_up, round_ratio_half_up
from depthgauge.functions.text import name_of
from depthgauge.operators.stats import with_settings
from depthgauge.sources.run_files import assign_runs

DEPTH_SUFFIX = ".depth"


def scan_depth(runs: DataFrame, depth_rows: DataFrame) -> DataFrame:
    """Depth rows of files ending exactly in '.depth', with run_id and barcode from the path.

    Columns: run_id, barcode, contig, pos, depth, path.  Stale copies such as
    'NB05.depth.old' are excluded.  Runs are found once for each path, not for
    each of a file's per-base rows.  The list of files is what every task gets:
    per-base rows pack so well that Spark would take them for the smaller side
    and gather them all.
    """
    kept = depth_rows.filter(F.col("path").endswith(DEPTH_SUFFIX))
    barcode = F.regexp_replace(name_of(F.col("path")), r"\.depth$", "").alias("barcode")
    files = assign_runs(kept.select("path").distinct(), runs).select("run_id", barcode, "path")
    return kept.join(F.broadcast(files), "path").select("run_id", "barcode", "contig", "pos", "depth", "path")


def depth_file_stats(scanned: DataFrame, runs: DataFrame, per_file: bool = False) -> DataFrame:
    """Per sample (or per file): positions, depth_sum, at_threshold, rounded mean and breadth."""
    keys = ["run_id", "barcode"] + (["path"] if per_file else [])
    s = with_settings(scanned, runs)
    agg = s.groupBy(*keys).agg(
        F.count("*").alias("positions"),
        F.sum("depth").cast("long").alias("depth_sum"),
        F.sum(F.when(F.col("depth") >= F.col("threshold"), 1).otherwise(0)).cast("long").alias("at_threshold"),
    )
    return agg.select(
        *keys, "positions", "depth_sum", "at_threshold",
        round_ratio_half_up(F.col("depth_sum"), F.col("positions")).alias("mean_coverage"),
        percent_half_up(F.col("at_threshold"), F.col("positions")).alias("percent_over_threshold"),
    )
