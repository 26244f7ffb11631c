"""Builders that write small input tables, shaped like the monitor's inputs, into a scratch folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

SCHEMAS = {
    "seq_runs": "run_id string, run_root string, sample_sheet string, genome string, region_file string, "
                "threshold int, max_depth int, submitted_at timestamp",
    "sample_sheets": "sheet_path string, line_no int, cells array<string>",
    "run_files": "path string, modified timestamp, length long",
    "reads": "path string, record_no int, header string, seq string, qual string",
    "alignments": "run_id string, barcode string, ref_id string, source_file string, read_id string, flag int, "
                  "contig string, pos long, mapq int, cigar string",
    "depth_files": "path string, contig string, pos long, depth long",
    "processed_files": "run_id string, line_no int, path string",
    "genome_lines": "fasta_path string, line_no long, line string",
    "amplicon_beds": "bed_file string, line_no long, line string",
}

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def write_tables(spark: SparkSession, folder: str, **rows) -> str:
    """Write every table (empty unless given) as Parquet under ``folder``."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def fasta_lines(path: str, contigs: list[tuple[str, str]], width: int = 60) -> list[tuple]:
    out, n = [], 1
    for name, seq in contigs:
        out.append((path, n, f">{name}"))
        n += 1
        for i in range(0, len(seq), width):
            out.append((path, n, seq[i:i + width]))
            n += 1
    return out


def sheet_lines(path: str, header: list, rows: list[list]) -> list[tuple]:
    return [(path, 0, header)] + [(path, i + 1, r) for i, r in enumerate(rows)]
