"""Live coverage monitors built on Structured Streaming and an additive, batch-keyed state.

Arriving files are read with the file source, which records every consumed
file in its checkpoint, so a restart skips them.  Each micro-batch is handed
to ``foreachBatch``, which folds it into a :class:`~depthgauge.operators.store.QcState`
(each batch overwrites only its own ``batch_id`` partitions, so a replayed
batch changes nothing) and then rewrites the QC tables from the whole state,
as the monitor refreshes its report after every file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthgauge.config import DEFAULTS
from depthgauge.operators import mapping as mp
from depthgauge.operators.reads import scan_fastq
from depthgauge.operators.runs import derive_barcodes, run_completion_status
from depthgauge.operators import tracks as tr
from depthgauge.operators.depth import depth_changes, genome_pieces, sample_contigs
from depthgauge.operators.progress import PROGRESS_BIN, report_log
from depthgauge.operators.stats import contig_histogram, sample_stats
from depthgauge.operators.store import QcState
from depthgauge.operators.summary import sample_summary, with_verdict
from depthgauge.sources.files import stream_fastq
from depthgauge.sources.run_files import run_ended, scan_run_files
from depthgauge.sources.versions import VersionedTables

ALIGNMENT_SCHEMA = ("run_id string, barcode string, ref_id string, source_file string, read_id string, flag int, "
                    "contig string, pos bigint, mapq int, cigar string")
READ_RECORD_SCHEMA = "path string, record_no int, header string, seq string, qual string"


class Reference:
    """Static tables a monitor joins its stream with: contigs, runs, cleaned sheets and run settings."""

    def __init__(self, contigs: DataFrame, runs: DataFrame, clean_sheet: DataFrame, settings: DataFrame):
        self.contigs = contigs
        self.runs = runs
        self.clean_sheet = clean_sheet
        self.settings = settings


class _Monitor:
    def __init__(self, spark: SparkSession, incoming: str, work: str, ref: Reference,
                 files_per_trigger: int = 1, bin_size: int = DEFAULTS.bin_size, refresh: bool = True,
                 compact_every: int = 100):
        self.spark = spark
        self.incoming = incoming
        self.work = work.rstrip("/")
        self.ref = ref
        self.files_per_trigger = files_per_trigger
        self.refresh = refresh
        self.compact_every = compact_every
        self.state = QcState(spark, f"{self.work}/state", bin_size)
        self.tables = VersionedTables(spark, f"{self.work}/report")

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    def qc(self) -> DataFrame:
        """The QC table over everything consumed so far, computed from the state."""
        return self.state.qc_summary(self.ref.contigs, self.ref.runs, self.ref.clean_sheet, self.ref.settings)

    def publish(self) -> None:
        """Replace the published tables; readers see the old ones until the new ones are complete."""
        self.tables.publish({"all_samples": self.qc()})

    def published(self, table: str = "all_samples") -> DataFrame:
        return self.tables.read(table)

    def _alignments(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _stream(self) -> DataFrame:
        raise NotImplementedError

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        self.state.add(self._alignments(batch), batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.state.compact(batch_id)
        if self.refresh:
            self.publish()

    def start(self, processing_time: str | None = "60 seconds", available_now: bool = False) -> StreamingQuery:
        """Start the stream; ``available_now`` consumes what is there and stops (a final drain)."""
        writer = self._stream().writeStream.foreachBatch(self._fold).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def drain(self) -> DataFrame:
        """Consume every file present now (used once a run's end marker appears); the tables then hold all of them."""
        self.start(available_now=True).awaitTermination()
        if not self.refresh or self.tables.current() is None:  # otherwise the last batch published them
            self.publish()
        return self.published()


class AlignmentMonitor(_Monitor):
    """Keeps every sample's QC current while alignment files arrive in ``incoming``.

    Files hold rows shaped like the alignments table (Parquet); each file is
    consumed once, and a source file re-delivered under another drop name is
    skipped, also when both arrive in one batch.
    """

    def _stream(self) -> DataFrame:
        return (self.spark.readStream.schema(ALIGNMENT_SCHEMA)
                .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.incoming)
                .select("*", F.col("_metadata.file_path").alias("drop_file")))

    def _alignments(self, batch: DataFrame) -> DataFrame:
        return batch


class ReportMonitor(AlignmentMonitor):
    """Keeps the whole report current: all samples, failing samples, coverage track, region track and a log.

    The log has a row per run and consumed file that tells what the report held after it.  ``listing`` lists the run
    folders' files (path, modified, length) at the moment; files of one batch count in order of arrival.
    ``regions`` are the runs' regions, as :func:`depthgauge.operators.tracks.run_regions` gives them.
    """

    LOG = ("run_id string, source_file string, refresh_no long, arrived_at timestamp, samples long, failing long, "
           "track_rows long, after_end boolean")

    def __init__(self, spark: SparkSession, incoming: str, work: str, ref: Reference, listing: Callable[[], DataFrame],
                 regions: DataFrame, **kw):
        super().__init__(spark, incoming, work, ref, **{"bin_size": PROGRESS_BIN, **kw})
        self.listing, self.regions = listing, regions

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        self.state.add(batch, batch_id, lambda fresh: self._log(fresh, batch_id))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.state.compact(batch_id)
        if self.refresh:
            self.publish()

    def _log(self, fresh: DataFrame, batch_id: int) -> None:
        earlier = self.log().filter(F.col("batch_id") < batch_id).groupBy("run_id").agg(F.max("refresh_no").alias("_earlier"))
        listing = self.listing()
        arrived = listing.select(F.col("path").alias("source_file"), F.col("modified").alias("arrived_at"))
        ended = run_completion_status(self.ref.runs, scan_run_files(self.ref.runs, listing)).select("run_id", "ended_at")
        files = fresh.select("run_id", "source_file").distinct().join(self.ref.runs.select("run_id"), "run_id", "left_semi").join(
            arrived, "source_file", "left").join(ended, "run_id", "left")
        order = Window.partitionBy("run_id").orderBy(F.col("arrived_at").asc_nulls_last(), "source_file")
        files = files.withColumn("step", F.row_number().over(order).cast("long")).persist()
        steps, key = files.select("run_id", "source_file", "step"), ["run_id", "barcode"]
        new = depth_changes(fresh, self.state.bin_size, (*key, "source_file")).join(steps, ["run_id", "source_file"]).drop("source_file")
        before = F.lit(0).cast("long").alias("step")
        seen = fresh.join(steps, ["run_id", "source_file"]).select(*key, "ref_id", "step").unionByName(
            self.state.samples(batch_id).select(*key, "ref_id", before))
        runs = files.select("run_id").distinct()
        counts = report_log(
            new.unionByName(self.state.changes(batch_id).select(*new.columns[:-1], before)).join(runs, "run_id", "left_semi"),
            seen.join(runs, "run_id", "left_semi").groupBy(*key).agg(F.min("ref_id").alias("ref_id"), F.min("step").alias("step")),
            steps, self.ref.contigs, self.ref.runs, self.ref.clean_sheet, self.state.bin_size)
        log = files.join(counts, ["run_id", "step"]).join(earlier, "run_id", "left").select(
            "run_id", "source_file", (F.coalesce("_earlier", F.lit(0)) + F.col("step")).alias("refresh_no"), "arrived_at", "samples",
            "failing", "track_rows", F.coalesce(F.col("arrived_at") > F.col("ended_at"), F.lit(False)).alias("after_end"))
        log.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.work}/log")
        files.unpersist()

    def log(self) -> DataFrame:
        """What the report held after each consumed file, with the batch that brought it."""
        return self.state.read_or_empty(f"{self.work}/log", self.LOG + ", batch_id long")

    def publish(self) -> None:
        state, ref = self.state, self.ref
        contigs = sample_contigs(state.samples(), ref.contigs)
        pieces = genome_pieces(state.changes(), contigs, state.bin_size).persist()
        scope = state.samples().select("run_id").distinct().join(ref.runs.select("run_id"), "run_id", "left_semi")
        qc = with_verdict(sample_summary(sample_stats(contig_histogram(pieces), ref.runs), ref.clean_sheet, scope), ref.settings)
        layout = tr.sample_layout(contigs, tr.contig_layout(ref.contigs))
        regions = tr.region_track(self.regions, tr.genome_index(ref.contigs), tr.contig_groups(ref.contigs))
        self.tables.publish({
            "all_samples": qc, "failing_samples": qc.filter(~F.col("passes")),
            "coverage_track": tr.coverage_track(pieces, layout, ref.runs).join(scope, "run_id", "left_semi"),
            "region_track": regions.join(scope, "run_id", "left_semi")})
        pieces.unpersist()


class ReadMonitor(_Monitor):
    """Maps FASTQ records as their files arrive and keeps per-sample QC current.

    ``files`` maps each read file path to its run_id, barcode and the genome
    (ref_id) of its sample; records of files not listed are ignored.
    """

    def __init__(self, spark: SparkSession, incoming: str, work: str, ref: Reference, files: DataFrame,
                 seeds: DataFrame, **kw):
        super().__init__(spark, incoming, work, ref, **kw)
        self.files = files
        # The seed table depends only on the genome library; keep it across micro-batches.
        self.seeds = seeds.cache()

    def _stream(self) -> DataFrame:
        return (self.spark.readStream.schema(READ_RECORD_SCHEMA)
                .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.incoming))

    def _alignments(self, batch: DataFrame) -> DataFrame:
        reads = scan_fastq(batch).join(self.files, "path").select(
            "run_id", "barcode", "ref_id", "path", "record_no", "read_id", "seq")
        return mp.map_reads(reads, self.seeds, self.ref.contigs.select("fasta_path", "contig", "length"))


class FolderMonitor(ReadMonitor):
    """Maps FASTQ files, plain or gzip, as they appear in the run folders below ``incoming``.

    Barcode folders that a run makes later are found too.  A file's sample follows from its folder: ``kits`` (run_id, kit)
    and ``genomes`` (run_id, barcode, ref_id) come from the sample sheets; files of other folders are ignored.
    """

    def __init__(self, spark: SparkSession, incoming: str, work: str, ref: Reference, kits: DataFrame, genomes: DataFrame,
                 seeds: DataFrame, **kw):
        super().__init__(spark, incoming, work, ref, genomes, seeds, **kw)
        self.kits = kits

    def _stream(self) -> DataFrame:
        return stream_fastq(self.spark, self.incoming, self.files_per_trigger)

    def _alignments(self, batch: DataFrame) -> DataFrame:
        arrived = batch.select("path").distinct().select("path", F.lit(None).cast("timestamp").alias("modified"), F.lit(None).cast("long").alias("length"))
        files = derive_barcodes(scan_run_files(self.ref.runs, arrived), self.kits).join(self.files, ["run_id", "barcode"])
        reads = scan_fastq(batch).join(files.select("path", "run_id", "barcode", "ref_id"), "path")
        return mp.map_reads(reads, self.seeds, self.ref.contigs.select("fasta_path", "contig", "length"))


def stream_records(spark: SparkSession, incoming: str, files: DataFrame, sink: str, checkpoint: str,
                   files_per_trigger: int = 1) -> StreamingQuery:
    """Emit the records of arriving FASTQ record files of matched folders, once each, to a Parquet sink.

    ``files`` (path, run_id, barcode) is a static table joined to the stream.
    Started with ``availableNow`` so that it drains what is present; run it
    again on the same checkpoint to pick up later files.
    """
    stream = (spark.readStream.schema(READ_RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(incoming))
    typed = scan_fastq(stream).join(files, "path").select(
        "run_id", "barcode", "path", "record_no", "read_id", "seq", "qual")
    return (typed.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def run_waves(waves: list[Callable[[], None]], start: Callable[[], StreamingQuery]) -> None:
    """Deliver files in waves, restarting the stream after each: every wave is a stop and a restart."""
    for deliver in waves:
        deliver()
        start().awaitTermination()


def watch_run(monitor: _Monitor, finished: Callable[[], bool] | str, poll_seconds: float = 60.0,
              processing_time: str = "60 seconds") -> DataFrame:
    """Keep ``monitor`` running until the run's end marker appears, then drain what is left and publish.

    ``finished`` is the run's folder, which is then looked at every ``poll_seconds`` (an empty marker counts), or a function
    that tells whether the run has ended.  The marker only starts the last drain, on the same checkpoint; so files that
    arrive together with it are counted, and none is counted twice.
    """
    ended = (lambda: run_ended(monitor.spark, finished)) if isinstance(finished, str) else finished
    if not ended():
        query = monitor.start(processing_time=processing_time)
        try:
            while not ended():
                if query.awaitTermination(poll_seconds):  # raises what stopped the stream
                    break
        finally:
            query.stop()
    return monitor.drain()
