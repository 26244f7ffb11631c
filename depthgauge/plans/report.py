"""The coverage QC report of runs kept as alignments, with every table it publishes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.operators import tracks as tr
from depthgauge.operators.depth import SAMPLE_KEY
from depthgauge.plans.context import Context
from depthgauge.session import work_dir
from depthgauge.sources import sinks

REPORT_TABLES = ("all_samples", "failing_samples", "coverage_track", "region_track")


class QcReport:
    """Batch coverage QC of every sample of every run kept as alignments.

    :meth:`publish` writes, under one output folder: ``violations`` (every
    reason a sheet would be refused), ``sheets`` (TSV snapshots), ``depth``
    (per-base TSV partitioned by run and barcode), and the four report tables
    ``all_samples``, ``failing_samples``, ``coverage_track`` and ``region_track``,
    each stamped with the run's threshold and the report date.
    """

    def __init__(self, spark: SparkSession, data: str | Context, out_dir: str | None = None,
                 report_date: dt.date | None = None):
        self.spark = spark
        self.ctx = data if isinstance(data, Context) else Context(spark, data)
        self.out = (out_dir or work_dir(spark, "qc_report")).rstrip("/")
        self.report_date = report_date

    def _materialize_depth(self) -> None:
        """Write the constant-depth pieces once and read every later output from them.

        The pieces are the compact form of all depth (one row per breakpoint,
        not per base); writing them to the shared output folder cuts the lineage,
        so the many report tables never recompute depth from raw alignments and
        a lost executor does not send the job back to the start.
        """
        path = f"{self.out}/depth_pieces"
        pieces = self.ctx.depth.pieces
        pieces.write.mode("overwrite").parquet(path)
        self.ctx.depth.pieces = self.spark.read.schema(pieces.schema).parquet(path)
        for cached in ("histogram", "stats", "summary", "qc_summary", "samples_layout"):
            self.ctx.__dict__.pop(cached, None)

    def tables(self) -> dict[str, DataFrame]:
        ctx = self.ctx
        summary = ctx.qc_summary
        ordered = summary.orderBy("run_id", F.col("barcode").asc_nulls_last(), F.col("sheet_ord").asc_nulls_last())
        thresholds = ctx.settings.select("run_id", "threshold")
        track = tr.coverage_track(ctx.depth.pieces, ctx.samples_layout, ctx.t.seq_runs)
        in_scope = summary.select("run_id").distinct()
        regions = tr.region_track(ctx.run_regions, tr.genome_index(ctx.contigs), tr.contig_groups(ctx.contigs))
        return {
            "all_samples": ordered,
            "failing_samples": ordered.filter(~F.col("passes")),
            "coverage_track": track.join(in_scope, "run_id", "left_semi").join(thresholds, "run_id", "left"),
            "region_track": regions.join(in_scope, "run_id", "left_semi").join(thresholds, "run_id", "left"),
        }

    def publish(self) -> DataFrame:
        ctx = self.ctx
        self._materialize_depth()
        ctx.sheets.violations().write.mode("overwrite").parquet(f"{self.out}/violations")
        sinks.write_sheet_snapshot(ctx.sheets.clean, f"{self.out}/sheets")
        sinks.write_depth(ctx.depth.pieces.join(ctx.depth.contigs.select(*SAMPLE_KEY, "contig", "contig_ord"),
                                                [*SAMPLE_KEY, "contig"]), f"{self.out}/depth")
        tables = self.tables()
        self.stored = sinks.publish_tables({"all_samples": tables.pop("all_samples")}, self.out, report_date=self.report_date)
        published = self.stored["all_samples"]
        # Failing samples come from the written table rather than a second computation.
        tables["failing_samples"] = published.drop("report_date").filter(~F.col("passes"))
        self.stored |= sinks.publish_tables(tables, self.out, report_date=self.report_date)
        return published

    def row_counts(self) -> DataFrame:
        """Rows per published table and run (0 for a run without a region file); call after :meth:`publish`."""
        runs = self.stored["all_samples"].select("run_id", "threshold").distinct()
        parts = []
        for name in REPORT_TABLES:
            counts = self.stored[name].groupBy("run_id").agg(F.count("*").alias("rows"))
            parts.append(runs.join(counts, "run_id", "left").select(
                "run_id", F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                "threshold"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def qc_summary_from_alignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the QC report of runs kept as alignments and return its all-samples table."""
    published = QcReport(spark, data_dir, out_dir).publish()
    return published.select("run_id", "barcode", "sheet_ord", "sample_id", "reference", "threshold",
                            "mean_coverage", "percent_over_threshold", "passes")


def publish_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the four report tables per run and return how many rows each holds."""
    report = QcReport(spark, data_dir, out_dir)
    report.publish()
    return report.row_counts()
