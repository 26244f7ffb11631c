"""QC tables: statistics joined to sample sheets, verdicts, ordering and run-level rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS
from depthgauge.operators.depth import SAMPLE_KEY

SUMMARY_COLUMNS = ("run_id", "barcode", "sheet_ord", "sample_id", "reference", "mean_coverage",
                   "percent_over_threshold")


def sample_summary(stats: DataFrame, clean_sheet: DataFrame, runs_in_scope: DataFrame) -> DataFrame:
    """Full outer join of sheet lines and per-sample statistics on (run_id, barcode).

    ``runs_in_scope`` (a run_id column) limits both sides.  One row per sheet
    line (a barcode on two lines gives two rows with the same statistics) plus
    one per statistics sample without a sheet line.  Samples with no data get 0
    for both statistics; sheet columns are never filled in.
    """
    scope = runs_in_scope.select("run_id").distinct()
    sheet = clean_sheet.join(scope, "run_id", "left_semi").select(
        "run_id", "barcode", "sheet_ord", "sample_id", "reference")
    st = stats.join(scope, "run_id", "left_semi").select(
        "run_id", "barcode", "mean_coverage", "percent_over_threshold")
    joined = sheet.join(st, ["run_id", "barcode"], "full")
    return joined.select(
        "run_id", "barcode", "sheet_ord", "sample_id", "reference",
        F.coalesce("mean_coverage", F.lit(0.0)).alias("mean_coverage"),
        F.coalesce("percent_over_threshold", F.lit(0.0)).alias("percent_over_threshold"),
    )


def failing_samples(summary: DataFrame, qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """Rows whose rounded breadth is strictly below the QC percentage (no data fails)."""
    return summary.filter(F.col("percent_over_threshold") < qc_percent)


def with_verdict(summary: DataFrame, settings: DataFrame, qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """Add the run's threshold and ``passes`` (rounded breadth at or above the QC percentage)."""
    out = summary.join(settings.select("run_id", "threshold"), "run_id", "left")
    return out.select(
        "run_id", "barcode", "sheet_ord", "sample_id", "reference",
        F.coalesce("threshold", F.lit(DEFAULTS.threshold)).cast("int").alias("threshold"),
        "mean_coverage", "percent_over_threshold",
        (F.col("percent_over_threshold") >= qc_percent).alias("passes"),
    )


def numbered(df: DataFrame, lead: str, order: list[F.Column], name: str = "row_ord") -> DataFrame:
    """Number rows 1..N in a global order whose first key is the column ``lead``.

    Rows are numbered inside each ``lead`` group by a window partitioned on that
    group, and each group's offset comes from a table of group sizes, so no
    step moves all rows into one task.  ``lead`` sorts ascending, nulls last.
    """
    sizes = df.groupBy(lead).agg(F.count("*").alias("_n"))
    before = Window.orderBy(F.col(lead).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(lead, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(lead).orderBy(*order)
    return (df.join(offsets, df[lead].eqNullSafe(offsets[lead]), "left").drop(offsets[lead])
            .withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast("long"))
            .drop("_offset"))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Summary rows numbered in report order: run_id, barcode (binary, nulls last), sheet_ord (nulls last)."""
    out = numbered(summary, "run_id", [F.col("barcode").asc_nulls_last(), F.col("sheet_ord").asc_nulls_last()])
    return out.select("row_ord", "run_id", "barcode", "sheet_ord", "sample_id", "mean_coverage",
                      "percent_over_threshold")


def run_overview(summary: DataFrame, samples_with_data: DataFrame, qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """One line per run: rows, sheet_rows, no_sheet, with_data, passing, failing."""
    flagged = summary.join(samples_with_data.select(*SAMPLE_KEY).distinct().withColumn("_data", F.lit(1)),
                           list(SAMPLE_KEY), "left")

    def count_if(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = flagged.groupBy("run_id").agg(
        F.count("*").alias("rows"),
        count_if(F.col("sheet_ord").isNotNull()).alias("sheet_rows"),
        count_if(F.col("sheet_ord").isNull()).alias("no_sheet"),
        count_if(F.col("_data").isNotNull()).alias("with_data"),
        count_if(F.col("percent_over_threshold") >= qc_percent).alias("passing"),
    )
    return agg.withColumn("failing", F.col("rows") - F.col("passing"))


def sample_history(summary: DataFrame, runs: DataFrame, qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """Each sample id across runs: runs, best_percent, passed_any, latest_run, latest_percent.

    The latest run is the one submitted last (ties: greatest run_id).
    """
    per_run = (summary.filter(F.col("sample_id").isNotNull())
               .groupBy("sample_id", "run_id").agg(F.max("percent_over_threshold").alias("pct"))
               .join(runs.select("run_id", "submitted_at"), "run_id", "left"))
    agg = per_run.groupBy("sample_id").agg(
        F.count("*").alias("runs"),
        F.max("pct").alias("best_percent"),
        F.max_by(F.struct("run_id", "pct"), F.struct("submitted_at", "run_id")).alias("_latest"),
    )
    return agg.select(
        "sample_id", F.col("runs").cast("long"), "best_percent",
        (F.col("best_percent") >= qc_percent).alias("passed_any"),
        F.col("_latest.run_id").alias("latest_run"), F.col("_latest.pct").alias("latest_percent"),
    )


def stack_sample_stats(parts: dict[str, DataFrame]) -> DataFrame:
    """Union of per-sample statistics from several sources, tagged with the source name."""
    out = None
    for source, df in parts.items():
        part = df.select(F.lit(source).alias("source"), "run_id", "barcode", "mean_coverage",
                         "percent_over_threshold")
        out = part if out is None else out.unionByName(part)
    return out
