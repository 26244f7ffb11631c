"""Sample sheets given as raw lines of cells, one line per row of each sheet file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.functions.text import conform_header

REQUIRED_NAMES = ("barcode", "sample_id", "reference")


def run_sheet_lines(runs: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Sheet lines of every run: run_id, line_no, cells (a sheet shared by runs appears per run)."""
    return runs.select("run_id", F.col("sample_sheet").alias("sheet_path")).join(
        sheet_lines, "sheet_path").select("run_id", "sheet_path", "line_no", "cells")


def sheet_columns(runs: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Header cells of each run's sheet: run_id, col_ord, raw_name, name (conformed)."""
    header = run_sheet_lines(runs, sheet_lines).filter(F.col("line_no") == 0)
    return header.select("run_id", F.posexplode("cells").alias("pos", "raw_name")).select(
        "run_id", (F.col("pos") + 1).cast("int").alias("col_ord"), "raw_name",
        conform_header(F.col("raw_name")).alias("name"))


def _cell(names: F.Column, cells: F.Column, name: str) -> F.Column:
    idx = F.array_position(names, F.lit(name))
    return F.when(idx > 0, F.try_element_at(cells, idx.cast("int")))


def scan_sample_sheets(runs: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """One row per data line of every run's sheet, columns found by conformed header name.

    Columns: run_id, sheet_ord, barcode, sample_id, reference (raw cells, null when
    the cell is null or no header conforms to the name) and ``extras``, a map
    from every other conformed header name to its cell.  Works for any column
    order and any set of extra columns, because names come from each file's own
    header line.
    """
    lines = run_sheet_lines(runs, sheet_lines)
    headers = lines.filter(F.col("line_no") == 0).select(
        "run_id", F.transform("cells", conform_header).alias("names"))
    data = lines.filter(F.col("line_no") >= 1).join(headers, "run_id", "left")
    names, cells = F.col("names"), F.col("cells")
    entries = F.transform(names, lambda n, i: F.struct(
        n.alias("key"), F.try_element_at(cells, (i + 1).cast("int")).alias("value"),
        (i + 1).alias("pos")))
    kept = F.filter(entries, lambda e: e["key"].isNotNull()
                    & ~e["key"].isin(*REQUIRED_NAMES)
                    & (F.array_position(names, e["key"]) == e["pos"]))
    extras = F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))))
    return data.select(
        "run_id",
        F.col("line_no").cast("int").alias("sheet_ord"),
        _cell(names, cells, "barcode").alias("barcode"),
        _cell(names, cells, "sample_id").alias("sample_id"),
        _cell(names, cells, "reference").alias("reference"),
        F.when(names.isNotNull(), extras).alias("extras"),
    )
