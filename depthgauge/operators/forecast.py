"""How much more sequencing failing samples need, from the histogram of their depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS
from depthgauge.functions.rounding import percent_half_up
from depthgauge.operators.depth import SAMPLE_KEY
from depthgauge.operators.stats import with_settings


def depth_factor(histogram: DataFrame, runs: DataFrame, qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """The least factor on every position's depth with which a sample reaches ``qc_percent`` breadth: run_id, barcode, factor.

    Breadth is rounded as in the report.  The deepest ``qc_percent`` of the positions must reach the run's threshold, so the
    factor is the threshold over the least depth among them.  Samples where that depth is 0 have no row.
    """
    depths = histogram.filter(F.col("depth") > 0).groupBy(*SAMPLE_KEY, "depth").agg(F.sum("positions").alias("n"))
    sizes = histogram.groupBy(*SAMPLE_KEY).agg(F.sum("positions").alias("total"))
    deepest = Window.partitionBy(*SAMPLE_KEY).orderBy(F.col("depth").desc())
    reached = depths.withColumn("reached", F.sum("n").over(deepest)).join(sizes, list(SAMPLE_KEY))
    enough = reached.filter(percent_half_up(F.col("reached"), F.col("total")) >= qc_percent)
    least = with_settings(enough.groupBy(*SAMPLE_KEY).agg(F.max("depth").alias("depth")), runs)
    return least.select(*SAMPLE_KEY, (F.col("threshold") / F.col("depth")).alias("factor"))


def hours_so_far(alignments: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Hours from a run's submission to the last write among each sample's source files: run_id, barcode, hours_so_far."""
    sources = alignments.select(*SAMPLE_KEY, F.col("source_file").alias("path")).distinct()
    latest = sources.join(files.select("path", "modified"), "path").groupBy(*SAMPLE_KEY).agg(F.max("modified").alias("latest"))
    micros = F.unix_micros("latest") - F.unix_micros("submitted_at")
    return latest.join(runs.select("run_id", "submitted_at"), "run_id").select(*SAMPLE_KEY, (micros / 3_600_000_000).alias("hours_so_far"))


def sequencing_forecast(failing: DataFrame, factors: DataFrame, hours: DataFrame) -> DataFrame:
    """Failing rows of the report with the factor and the hours that are missing, if more sequencing can help at all.

    Further sequencing is taken to multiply the depth of every position alike.
    """
    found = failing.join(factors, list(SAMPLE_KEY), "left").join(hours, list(SAMPLE_KEY), "left")
    return found.select(*SAMPLE_KEY, "sheet_ord", "sample_id", "percent_over_threshold", F.col("factor").isNotNull().alias("reachable"),
                        "factor", "hours_so_far", (F.col("hours_so_far") * (F.col("factor") - 1)).alias("hours_more"))
