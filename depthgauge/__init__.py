"""depthgauge: sequencing-coverage analytics on Spark.

Takes sample sheets, run folder listings, reads or alignments, genomes and
amplicon region files as Spark tables, and computes per-base depth, mean
coverage, breadth of coverage, QC verdicts and the tables behind coverage and
region plots.  Every operator is a function from DataFrames to DataFrames, so
the same code serves one run in progress (Structured Streaming) or an archive
of many runs (batch).
"""

from depthgauge.config import Defaults

__all__ = ["Defaults"]
__version__ = "0.1.0"
