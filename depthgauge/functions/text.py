"""Text rules for sheet headers, barcodes, paths and FASTA/BED lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthgauge.config import BARCODE_PATTERN

_OUTER_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Trim outer white space of every kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def rstrip_ws(c: Column) -> Column:
    """Trim trailing white space of every kind."""
    return F.regexp_replace(c, r"\s+$", "")


def conform_header(c: Column) -> Column:
    """Sheet header name: lower case, outer white space trimmed, inner spaces as '_'."""
    return F.regexp_replace(strip_ws(F.lower(c)), " ", "_")


def clean_barcode(c: Column) -> Column:
    """Barcode with outer white space trimmed and every inner space removed; case kept."""
    return F.regexp_replace(strip_ws(c), " ", "")


def is_allowed_barcode(c: Column) -> Column:
    """True only for NB01-NB96 and RB01-RB96 (case sensitive); false for null."""
    return F.coalesce(c.rlike(BARCODE_PATTERN), F.lit(False))


def kit_of(c: Column) -> Column:
    """Barcode kit of a barcode text: 'RB' if it contains RB, else 'NB' if it contains NB."""
    return F.when(c.contains("RB"), F.lit("RB")).when(c.contains("NB"), F.lit("NB"))


def drop_trailing_slash(c: Column) -> Column:
    return F.regexp_replace(c, "/+$", "")


def parent_of(path: Column) -> Column:
    """Text before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def ancestors(path: Column) -> Column:
    """Every proper ancestor folder of an absolute path, shortest first.

    '/a/b/c.txt' gives ['/a', '/a/b'].  Used to find the run root of a file with
    an equi-join instead of a prefix (non-equi) join.
    """
    parts = F.split(path, "/")
    last = F.size(parts) - 1
    return F.when(
        last >= 2,
        F.transform(F.sequence(F.lit(2), last), lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))


def color_group(contig_nr: Column) -> Column:
    """Plot color group of a contig number: nr mod 9 as text, with 5 shown as '10'."""
    g = F.pmod(contig_nr, F.lit(9))
    return F.when(g == 5, F.lit("10")).otherwise(g.cast("string"))
