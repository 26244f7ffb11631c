"""BED region files given as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.functions.text import strip_ws


def scan_regions(bed_lines: DataFrame) -> DataFrame:
    """Region lines of BED files: bed_file, region_ord, contig, start, stop.

    Blank lines and lines starting with '#' are skipped.  Fields split on runs
    of spaces or tabs; the first three are kept (0-based, half-open), the rest
    ignored.  ``region_ord`` numbers region lines in file order.
    """
    lines = bed_lines.filter(
        (strip_ws(F.col("line")) != "") & ~F.col("line").startswith("#"))
    fields = F.split(strip_ws(F.col("line")), r"[ \t]+")
    w = Window.partitionBy("bed_file").orderBy("line_no")
    return lines.select(
        "bed_file",
        F.row_number().over(w).cast("int").alias("region_ord"),
        F.try_element_at(fields, F.lit(1)).alias("contig"),
        F.try_element_at(fields, F.lit(2)).try_cast("long").alias("start"),
        F.try_element_at(fields, F.lit(3)).try_cast("long").alias("stop"),
    )
