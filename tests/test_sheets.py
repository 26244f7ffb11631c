"""Sample-sheet rules on hand-made sheets, including the odd inputs a lab sheet can contain."""

from __future__ import annotations

import pytest

from depthgauge.plans import runs
from tests.tables import T0, fasta_lines, sheet_lines, write_tables


@pytest.fixture(scope="module")
def sheets(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sheets"))
    genome = fasta_lines("/refs/a.fa", [("a", "ACGT" * 5)])
    # Sample sheets made up for the test, with the messy cells real sheets contain.
    return write_tables(
        spark, folder,
        seq_runs=[
            ("A", "/r/a", "/r/a/s.csv", "/refs/a.fa", None, None, None, T0),
            ("B", "/r/b", "/r/b/s.tsv", "/refs", None, 30, 400, T0),
            ("C", "/r/c", "/r/c/s.csv", "/refs/a.fa", None, None, None, T0),
        ],
        sample_sheets=(
            sheet_lines("/r/a/s.csv", [" Barcode ", "Sample ID", "ct value"], [
                [" NB 01 ", "007", "15.2"], ["\tNB02", "s2", None], ["nb03", "s3", "1"], ["NB1", "s4", "1"],
                ["NB97", "s5", "1"], [None, "s6", "1"], ["NB01", "s7", "1"], ["bad", None, "1"], ["NB00", "s2", "x"],
            ])
            + sheet_lines("/r/b/s.tsv", ["SAMPLE ID", "barcode"], [["x1", "RB01"], ["x2", "NB02"]])
            + sheet_lines("/r/c/s.csv", ["SampleID", "Barcode"], [["y", "NB01"]])
        ),
        genome_lines=genome,
    )


def test_header_names_are_conformed(spark, sheets):
    names = {(r.run_id, r.col_ord): r.name for r in runs.sheet_columns(spark, sheets).collect()}
    assert names[("A", 1)] == "barcode" and names[("A", 2)] == "sample_id" and names[("A", 3)] == "ct_value"
    assert names[("C", 1)] == "sampleid"


def test_barcodes_cleaned_and_unnamed_lines_dropped(spark, sheets):
    clean = {(r.run_id, r.sheet_ord): r for r in runs.clean_sample_sheet(spark, sheets).collect()}
    assert clean[("A", 1)].barcode == "NB01" and clean[("A", 1)].sample_id == "007"
    assert clean[("A", 2)].barcode == "NB02"
    assert ("A", 8) not in clean  # no sample id: dropped even with a bad barcode
    assert clean[("A", 1)].extras == {"ct_value": "15.2"}


def test_invalid_and_duplicate_barcodes(spark, sheets):
    bad = {(r.sheet_ord, r.barcode) for r in runs.invalid_barcodes(spark, sheets).filter("run_id = 'A'").collect()}
    assert bad == {(3, "nb03"), (4, "NB1"), (5, "NB97"), (6, None), (9, "NB00")}
    dups = {(r.barcode, r.lines) for r in runs.duplicate_barcodes(spark, sheets).collect()}
    assert dups == {("NB01", 2)}


def test_missing_columns_depend_on_genome_mode(spark, sheets):
    missing = {(r.run_id, r.missing) for r in runs.missing_sheet_columns(spark, sheets).collect()}
    assert missing == {("B", "reference"), ("C", "sample_id")}


def test_kit_from_first_remaining_line(spark, sheets):
    kits = {r.run_id: r.kit for r in runs.detect_kit(spark, sheets).collect()}
    assert kits == {"A": "NB", "B": "RB"}


def test_every_violation_is_reported(spark, sheets):
    kinds = sorted((r.run_id, r.kind) for r in runs.sheet_violations(spark, sheets).collect())
    assert kinds.count(("A", "invalid_barcode")) == 5 and ("A", "duplicate_barcode") in kinds
    assert ("B", "missing_column") in kinds and ("C", "missing_column") in kinds


def test_snapshot_round_trip_keeps_text(spark, sheets, scratch):
    back = {(r.run_id, r.sheet_ord): r for r in runs.snapshot_sample_sheet(spark, sheets, scratch + "/snap").collect()}
    assert back[("A", 1)].sample_id == "007"
    assert back[("A", 1)].reference is None
    assert back[("A", 6)].barcode is None
