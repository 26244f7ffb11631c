"""Per-sample stores: alignments in genome order, per-base depth, and incremental QC state."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.config import DEFAULTS
from depthgauge.operators.changes import added_events, packed_events
from depthgauge.operators.depth import SAMPLE_KEY, depth_events, genome_pieces, sample_contigs, segments_from_events
from depthgauge.operators.ranking import numbered
from depthgauge.operators.stats import contig_histogram, sample_stats
from depthgauge.operators.summary import sample_summary, with_verdict

EVENT_KEY = (*SAMPLE_KEY, "contig")


def sort_alignments(alignments: DataFrame, contigs: DataFrame) -> DataFrame:
    """Alignment rows with contig_ord (FASTA order of the row's contig in its ref_id) and sort_ord.

    sort_ord ranks rows within each sample by contig_ord (unplaced last), pos,
    read_id, flag, cigar and source_file.  Rows are dealt by ranges of this whole
    order, so reads that pile up at one position are spread over many tasks.
    """
    ords = contigs.select(F.col("fasta_path").alias("ref_id"), "contig", "contig_ord")
    a = alignments.join(ords, ["ref_id", "contig"], "left")
    a = a.withColumn("contig_ord", F.when(F.col("contig") != "*", F.col("contig_ord")))
    order = [F.col("contig_ord").asc_nulls_last(), "pos", "read_id", "flag", "cigar", "source_file"]
    out = numbered(a, SAMPLE_KEY, order, "sort_ord")
    return out.select("run_id", "barcode", "ref_id", "source_file", "read_id", "flag", "contig", "pos", "mapq",
                      "cigar", "contig_ord", "sort_ord")


def write_alignment_store(sorted_rows: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write the store partitioned by run and barcode; files are contiguous ranges of sort_ord."""
    (sorted_rows.repartitionByRange("run_id", "barcode", "sort_ord")
     .sortWithinPartitions("run_id", "barcode", "sort_ord")
     .write.mode(mode).partitionBy("run_id", "barcode").parquet(path))
    return path


def without_repeats(alignments: DataFrame) -> DataFrame:
    """One row of each group that is equal in everything but source_file, with the least source_file.

    Repeats come from files that were copied or stored again after a crash.  Other records of the same read differ in their
    flag or place and stay.
    """
    content = [c for c in alignments.columns if c != "source_file"]
    return alignments.groupBy(*content).agg(F.min("source_file").alias("source_file")).select(*alignments.columns)


def repair_report(before: DataFrame, after: DataFrame, stats_before: DataFrame, stats_after: DataFrame,
                  qc_percent: float = DEFAULTS.qc_percent) -> DataFrame:
    """Per sample of a store before and after its repair: rows, rows removed, mean depth, breadth, and whether it no longer passes."""
    key = list(SAMPLE_KEY)

    def side(rows: DataFrame, stats: DataFrame, name: str) -> DataFrame:
        figures = stats.select(*key, F.col("mean_coverage").alias(f"mean_{name}"), F.col("percent_over_threshold").alias(f"percent_{name}"))
        return rows.groupBy(*key).agg(F.count("*").alias(f"rows_{name}")).join(figures, key, "left")

    passed, passes = F.col("percent_before") >= qc_percent, F.col("percent_after") >= qc_percent
    return side(before, stats_before, "before").join(side(after, stats_after, "after"), key).select(
        *key, F.col("rows_before").alias("records"), (F.col("rows_before") - F.col("rows_after")).alias("removed"),
        "mean_before", "mean_after", "percent_before", "percent_after", F.coalesce(passed & ~passes, F.lit(False)).alias("lost_pass"))


def merge_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per sample of a store read before and after an append: stored_rows, new_rows, total_rows."""
    stored = before.groupBy(*SAMPLE_KEY).agg(F.count("*").alias("stored_rows"))
    total = after.groupBy(*SAMPLE_KEY).agg(F.count("*").alias("total_rows"))
    found = total.join(stored, list(SAMPLE_KEY), "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0).cast("long")))
    return found.select(*SAMPLE_KEY, "stored_rows", (F.col("total_rows") - F.col("stored_rows")).alias("new_rows"), "total_rows")


class QcState:
    """Additive QC state kept in a shared folder, one partition per batch of consumed files.

    ``events/batch_id=N`` holds the summed depth changes of the batch's
    alignment rows, ``samples/batch_id=N`` each sample's genome, and
    ``ledger/batch_id=N`` the (run_id, barcode, path) of every consumed file with
    its number of rows and a digest of them.
    A batch always overwrites its own partitions, so replaying it changes
    nothing; totals are sums over batches, so batch boundaries do not matter.

    :meth:`compact` folds all batches up to N into one snapshot and records N
    in a small manifest, written after the snapshot; readers then take the
    latest snapshot plus the batches after it, so the cost of a refresh stays
    bounded as a run goes on.  Every snapshot has a folder of its own, so a stop
    at any point leaves the one in use whole.  Nothing is deleted.
    """

    EVENT_SCHEMA = "run_id string, barcode string, contig string, bin long, pos long, delta long"
    SAMPLE_SCHEMA = "run_id string, barcode string, ref_id string"
    LEDGER_SCHEMA = "run_id string, barcode string, path string, n_rows long, digest string"
    MANIFEST_SCHEMA = "upto long, folder string"

    def __init__(self, spark: SparkSession, path: str, bin_size: int = DEFAULTS.bin_size):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bin_size = bin_size

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.path}/{name}"))

    def read_or_empty(self, path: str, schema: str) -> DataFrame:
        """A table of the state, without rows before the first is written."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def _snapshot(self) -> tuple[int | None, str | None]:
        """Greatest batch id folded into a snapshot and the snapshot's folder, or (None, None)."""
        last = self.read_or_empty(f"{self.path}/manifest", self.MANIFEST_SCHEMA).orderBy(F.desc("upto"), "folder").first()
        return (last.upto, last.folder) if last else (None, None)

    def compacted_upto(self) -> int | None:
        """Greatest batch id folded into a snapshot, or None."""
        return self._snapshot()[0]

    def _current(self, name: str, schema: str) -> DataFrame:
        """Rows of the latest snapshot plus those of later batches (batch_id kept where it exists)."""
        upto, folder = self._snapshot()
        batches = self.read_or_empty(f"{self.path}/{name}", schema + ", batch_id long")
        if upto is None:
            return batches
        snap = self.read_or_empty(f"{folder}/{name}", schema + ", batch_id long")
        return snap.unionByName(batches.filter(F.col("batch_id") > upto))

    def ledger(self) -> DataFrame:
        """Consumed files: run_id, barcode, path, n_rows, digest, batch_id."""
        return self._current("ledger", self.LEDGER_SCHEMA)

    def add(self, rows: DataFrame, batch_id: int, then: Callable[[DataFrame], None] | None = None) -> None:
        """Fold a batch of alignment rows in, each source file once however often it is delivered.

        Column ``drop_file``, if there is one, names the delivery a row came with.  A delivery that
        equals an earlier one, of this batch or another, is skipped.  One that brings other rows for a
        known file is an error: part of the file's rows would be lost or counted twice.
        ``then`` is called with the rows that were folded in.
        """
        key = ["run_id", "barcode", "source_file"]
        if "drop_file" not in rows.columns:
            rows = rows.withColumn("drop_file", F.lit(""))
        rows = rows.persist()  # costly to make again where they come from read mapping
        content = sorted(c for c in rows.columns if c != "drop_file")
        deliveries = rows.groupBy(*key, "drop_file").agg(
            F.count("*").alias("n_rows"), F.sum(F.xxhash64(*content).cast("decimal(20,0)")).cast("string").alias("digest")).persist()
        earlier = self.ledger().filter(F.col("batch_id") != batch_id).withColumnRenamed("path", "source_file")
        both = deliveries.select(*key, "n_rows", "digest").unionByName(earlier.select(*key, "n_rows", "digest"))
        differ = both.groupBy(*key).agg(F.countDistinct("n_rows", "digest").alias("n")).filter(F.col("n") > 1).first()
        if differ:
            deliveries.unpersist()
            rows.unpersist()
            raise ValueError(f"{differ.source_file} was delivered with different rows than before")
        once = deliveries.join(earlier, key, "left_anti").groupBy(*key).agg(
            F.min("drop_file").alias("drop_file"), F.first("n_rows").alias("n_rows"), F.first("digest").alias("digest"))
        # Mostly every delivery is new; then the batch is taken as it is, neither joined nor kept a second time.
        repeated = deliveries.join(once.select(*key, "drop_file"), [*key, "drop_file"], "left_anti").first()
        fresh = rows.join(once.select(*key, "drop_file"), [*key, "drop_file"], "left_semi").persist() if repeated else rows
        try:
            self._write(depth_events(fresh, self.bin_size), "events", batch_id)
            self._write(fresh.groupBy(*SAMPLE_KEY).agg(F.min("ref_id").alias("ref_id")), "samples", batch_id)
            self._write(once.select("run_id", "barcode", F.col("source_file").alias("path"), "n_rows", "digest"), "ledger",
                        batch_id)
            if then:
                then(fresh)
        finally:
            for kept in (fresh, deliveries, rows):
                kept.unpersist()

    def changes(self, before: int | None = None) -> DataFrame:
        """Packed depth changes of all batches, or of those before one (:mod:`depthgauge.operators.changes`)."""
        ev = self._current("events", self.EVENT_SCHEMA)
        if before is not None:
            ev = ev.filter(F.col("batch_id") < before)
        return packed_events(ev, EVENT_KEY, self.bin_size)

    def events(self, before: int | None = None) -> DataFrame:
        """Summed depth changes of all batches, or of those before one."""
        return added_events(self.changes(before), EVENT_KEY, self.bin_size)

    def samples(self, before: int | None = None) -> DataFrame:
        """Samples with alignment rows and their genome, of all batches or of those before one."""
        s = self._current("samples", self.SAMPLE_SCHEMA)
        if before is not None:
            s = s.filter(F.col("batch_id") < before)
        return s.groupBy(*SAMPLE_KEY).agg(F.min("ref_id").alias("ref_id"))

    def compact(self, upto: int) -> None:
        """Fold every batch up to ``upto`` into one snapshot, then record it; a recorded one isn't made again."""
        done = self.compacted_upto()
        if done is not None and done >= upto:
            return
        target = f"{self.path}/snapshot/upto={upto}-{uuid.uuid4().hex[:12]}"
        keep = F.col("batch_id") <= upto
        ev = self._current("events", self.EVENT_SCHEMA).filter(keep)
        (added_events(packed_events(ev, EVENT_KEY, self.bin_size), EVENT_KEY, self.bin_size).withColumn("batch_id", F.lit(upto).cast("long"))
         .write.mode("overwrite").parquet(f"{target}/events"))
        sm = self._current("samples", self.SAMPLE_SCHEMA).filter(keep)
        (sm.groupBy(*SAMPLE_KEY).agg(F.min("ref_id").alias("ref_id")).withColumn("batch_id", F.lit(upto).cast("long"))
         .write.mode("overwrite").parquet(f"{target}/samples"))
        self.ledger().filter(keep).write.mode(
            "overwrite").parquet(f"{target}/ledger")
        self.spark.createDataFrame([(upto, target)], self.MANIFEST_SCHEMA).write.mode("append").parquet(f"{self.path}/manifest")

    def segments(self) -> DataFrame:
        return segments_from_events(self.changes(), self.bin_size)

    def stats(self, contigs: DataFrame, runs: DataFrame) -> DataFrame:
        pieces = genome_pieces(self.changes(), sample_contigs(self.samples(), contigs), self.bin_size)
        return sample_stats(contig_histogram(pieces), runs)

    def qc_summary(self, contigs: DataFrame, runs: DataFrame, clean_sheet: DataFrame, settings: DataFrame,
                   scope: DataFrame | None = None) -> DataFrame:
        """The all-samples QC table over everything consumed so far."""
        in_scope = self.samples().select("run_id").distinct().join(runs.select("run_id"), "run_id", "left_semi")
        if scope is not None:
            in_scope = in_scope.join(scope.select("run_id"), "run_id", "left_semi")
        return with_verdict(sample_summary(self.stats(contigs, runs), clean_sheet, in_scope), settings)
