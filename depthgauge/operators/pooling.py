"""Joint coverage of all libraries of a sample, across barcodes and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS
from depthgauge.functions.rounding import percent_half_up, round_ratio_half_up
from depthgauge.operators.depth import SAMPLE_KEY, DepthModel, genome_pieces
from depthgauge.operators.stats import with_settings

POOL_KEY = ("sample_id", "ref_id")


def pooled_sample_coverage(model: DepthModel, histogram: DataFrame, clean_sheet: DataFrame, runs: DataFrame,
                           qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """Coverage QC per sample id and genome over the summed depth of its libraries (run and barcode).

    Columns: sample_id, ref_id, libraries, threshold (the greatest of their runs), mean_coverage,
    percent_over_threshold, passes, best_single (the greatest breadth that one library reaches alone).  Depth changes
    are summed, not depths, so no per-base rows arise.
    """
    named = clean_sheet.select(*SAMPLE_KEY, "sample_id").distinct()
    members = with_settings(model.contigs.filter(F.col("length") > 0).select(*SAMPLE_KEY, "ref_id").distinct()
                            .join(named, [*SAMPLE_KEY]), runs)
    pools = members.groupBy(*POOL_KEY).agg(F.count("*").alias("libraries"), F.max("threshold").alias("threshold"))
    contigs = model.contigs.join(members.select(*SAMPLE_KEY, "sample_id"), [*SAMPLE_KEY]).select(
        *POOL_KEY, "contig", "length").distinct()
    events = model.events.join(members.select(*SAMPLE_KEY, *POOL_KEY), [*SAMPLE_KEY]).select(*POOL_KEY, "contig", "bin", "at", "delta")
    pieces = genome_pieces(events, contigs, model.bin_size, POOL_KEY).join(pools, [*POOL_KEY])
    size = F.col("stop") - F.col("start") + 1
    joint = pieces.groupBy(*POOL_KEY, "libraries", "threshold").agg(
        F.sum(size).alias("positions"), F.sum(F.col("depth") * size).alias("depth_sum"),
        F.sum(F.when(F.col("depth") >= F.col("threshold"), size).otherwise(0)).alias("at_threshold"))
    alone = (histogram.join(members.select(*SAMPLE_KEY, *POOL_KEY), [*SAMPLE_KEY]).join(pools, [*POOL_KEY])
             .groupBy(*SAMPLE_KEY, *POOL_KEY).agg(
                 F.sum(F.when(F.col("depth") >= F.col("threshold"), F.col("positions")).otherwise(0)).alias("single"))
             .groupBy(*POOL_KEY).agg(F.max("single").alias("single")))
    breadth = percent_half_up(F.col("at_threshold"), F.col("positions"))
    return joint.join(alone, [*POOL_KEY]).select(
        *POOL_KEY, "libraries", "threshold",
        round_ratio_half_up(F.col("depth_sum"), F.col("positions")).alias("mean_coverage"),
        breadth.alias("percent_over_threshold"), (breadth >= qc_percent).alias("passes"),
        percent_half_up(F.col("single"), F.col("positions")).alias("best_single"))
