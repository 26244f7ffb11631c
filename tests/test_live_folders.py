"""FASTQ files that appear in run folders while a monitor is running, up to the end marker."""

from __future__ import annotations

import gzip
import os
import random

from depthgauge.operators.mapping import genome_seeds
from depthgauge.operators.sheets import SheetChecks
from depthgauge.operators.stats import run_settings
from depthgauge.sources.fasta import scan_fasta
from depthgauge.streaming.monitor import FolderMonitor, Reference, watch_run
from tests.tables import T0, fasta_lines, sheet_lines


def test_new_barcode_folder_and_files_beside_the_marker(spark, scratch):
    rnd = random.Random(3)
    genome = "".join(rnd.choice("ACGT") for _ in range(2000))
    lines = spark.createDataFrame(fasta_lines("/g.fa", [("c", genome)]), "fasta_path string, line_no long, line string")
    root = scratch + "/run"
    runs = spark.createDataFrame([("R", root, "/s.csv", "/g.fa", None, 1, None, T0)],
                                 "run_id string, run_root string, sample_sheet string, genome string, region_file string, threshold int, max_depth int, submitted_at timestamp")
    sheet = spark.createDataFrame(sheet_lines("/s.csv", ["barcode", "sample_id"], [["NB01", "a"], ["NB02", "b"], ["NB03", "c"]]),
                                  "sheet_path string, line_no int, cells array<string>")
    sheets = SheetChecks(runs, sheet, lines.select("fasta_path").distinct())
    monitor = FolderMonitor(spark, root, scratch + "/work", Reference(scan_fasta(lines), runs, sheets.clean, run_settings(runs)),
                            sheets.kits(), sheets.references().select("run_id", "barcode", "ref_id"), genome_seeds(lines), files_per_trigger=10)

    def deliver(folder: str, name: str, start: int, end: int):
        os.makedirs(f"{root}/exp/fastq_pass/{folder}", exist_ok=True)
        opened = gzip.open if name.endswith(".gz") else open
        with opened(f"{scratch}/{name}", "wt") as fh:
            fh.write(f"@{name}\n{genome[start:end]}\n+\n{'@' * (end - start)}\n")
        os.rename(f"{scratch}/{name}", f"{root}/exp/fastq_pass/{folder}/{name}")

    deliver("barcode01", "a.fastq", 0, 1000)
    deliver("unclassified", "u.fastq", 0, 2000)
    monitor.start(available_now=True).awaitTermination()
    assert {r.barcode: r.percent_over_threshold for r in monitor.published().collect()} == {"NB01": 50.0, "NB02": 0.0, "NB03": 0.0}
    looks = []

    def finished() -> bool:
        """The first looks find a new folder; then a last file and the marker arrive together."""
        looks.append(1)
        if len(looks) == 2:
            deliver("barcode02", "b.fastq.gz", 0, 2000)
        if len(looks) == 4:
            deliver("barcode01", "late.fq", 1000, 1500)
            open(f"{root}/exp/sequencing_summary_x.txt", "w").close()
        return len(looks) >= 4

    qc = watch_run(monitor, finished, poll_seconds=2, processing_time="1 second")
    want = {"NB01": 75.0, "NB02": 100.0, "NB03": 0.0}
    assert {r.barcode: r.percent_over_threshold for r in qc.collect()} == want
    assert {r.barcode: r.percent_over_threshold for r in watch_run(monitor, root).collect()} == want  # the marker alone ends it at once
    assert monitor.state.ledger().count() == 3
