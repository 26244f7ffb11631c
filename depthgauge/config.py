"""Constants that define reported numbers, kept in one place so they are easy to audit."""

from __future__ import annotations

from dataclasses import dataclass

# SAM flag bits (SAM specification, section 1.4).
FLAG_UNMAPPED = 4
FLAG_REVERSE = 16
FLAG_SECONDARY = 256
FLAG_QC_FAIL = 512
FLAG_DUPLICATE = 1024
FLAG_SUPPLEMENTARY = 2048

# Records with any of these bits do not count toward depth: unmapped, secondary,
# QC-failed and duplicate (4 + 256 + 512 + 1024).  Supplementary records count.
DEPTH_EXCLUDE_FLAGS = FLAG_UNMAPPED | FLAG_SECONDARY | FLAG_QC_FAIL | FLAG_DUPLICATE

# A primary record is neither secondary nor supplementary (256 + 2048).
NON_PRIMARY_FLAGS = FLAG_SECONDARY | FLAG_SUPPLEMENTARY

# CIGAR operations that cover reference positions, and those that only skip them.
CIGAR_COVERING_OPS = "M=X"
CIGAR_SKIPPING_OPS = "DN"

# Allowed sample barcodes: kit NB or RB followed by 01 through 96.
BARCODE_PATTERN = r"^(NB|RB)(0[1-9]|[1-8][0-9]|9[0-6])$"

# File name endings of read files.
READ_FILE_PATTERN = r"\.(fastq|fq)(\.gz)?$"

# A file directly in a barcode folder: the folder, its name and the file's name.
BARCODE_FOLDER = r"^(.*/fastq_pass/(barcode[0-9]{2}))/([^/]+)$"

# Name of the file that a sequencer writes beside fastq_pass when a run has ended.
END_MARKER = r"^sequencing_summary.*\.txt$"


@dataclass(frozen=True)
class Defaults:
    """Report parameters used when a run does not set its own."""

    threshold: int = 30  # depth a position must reach to count toward breadth
    max_depth: int = 400  # cap applied to plotted depth only
    qc_percent: int = 90  # breadth a sample needs to pass QC
    stride: int = 10  # every stride-th position of a contig is plotted
    min_contig: int = 1000  # optional track filter: contigs with at least this many positions
    # Genome positions are split into bins of this many bases so that no window
    # ever holds a whole chromosome of a sample in one task.
    bin_size: int = 1_000_000


DEFAULTS = Defaults()
