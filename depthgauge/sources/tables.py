"""Load the input tables of a data folder as lazy DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "seq_runs", "sample_sheets", "run_files", "reads", "alignments", "depth_files",
    "processed_files", "genome_lines", "amplicon_beds", "sam_lines",
)


_OPEN: dict[tuple[str, str], "Tables"] = {}


class Tables:
    """The monitor's input tables, one Parquet dataset per name under ``root``.

    Tables are read lazily, once per instance; Catalyst prunes columns and
    pushes filters into each scan.  :meth:`of` reuses one instance per session
    and folder, which saves re-reading Parquet footers for every query.
    """

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Tables":
        key = (spark.sparkContext.applicationId, root.rstrip("/"))
        if key not in _OPEN:
            _OPEN[key] = cls(spark, root)
        return _OPEN[key]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def seq_runs(self) -> DataFrame:
        return self.table("seq_runs")

    @cached_property
    def sample_sheets(self) -> DataFrame:
        return self.table("sample_sheets")

    @cached_property
    def run_files(self) -> DataFrame:
        return self.table("run_files")

    @cached_property
    def reads(self) -> DataFrame:
        return self.table("reads")

    @cached_property
    def alignments(self) -> DataFrame:
        return self.table("alignments")

    @cached_property
    def depth_files(self) -> DataFrame:
        return self.table("depth_files")

    @cached_property
    def processed_files(self) -> DataFrame:
        return self.table("processed_files")

    @cached_property
    def genome_lines(self) -> DataFrame:
        return self.table("genome_lines")

    @cached_property
    def amplicon_beds(self) -> DataFrame:
        return self.table("amplicon_beds")

    @cached_property
    def sam_lines(self) -> DataFrame:
        return self.table("sam_lines")
