"""Removes passages of words that an earlier document already has, by partitioning super-k-mers.

Consecutive windows of words that share a minimiser travel as one packed string to the bucket of that minimiser.  There
the strings are unpacked, and sorting brings equal windows together, which tells exactly in which document each began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.repeats import RANGES, WindowRule, anchor_edges, marked_ranges, repeated_ranges, window_ranks, with_removed


def repeated_word_ranges(docs: DataFrame, length: int = 50) -> DataFrame:
    """Word ranges covered by windows of ``length`` words that also start in a document with a smaller id."""

    def judge(table: pa.Table) -> tuple[pa.Array, pa.Array]:
        packed = [s.split() for s in table["string"].to_pylist()]
        sizes, windows = np.array([len(s) for s in packed]), table["windows"].to_numpy().astype(np.int64)
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for s in packed for w in s])
        rows = np.repeat(np.arange(len(sizes)), windows)
        offset = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)
        ranks = window_ranks(words, length, anchor_edges(table, sizes))[offset + np.repeat(np.cumsum(sizes) - sizes, windows)]
        doc = table["doc_id"].to_numpy()[rows]
        least = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, ranks, doc)
        return marked_ranges(least[ranks] < doc, rows, offset, length, len(sizes))

    rule = WindowRule(F.min("doc_id"), lambda first: first < F.col("doc_id"))
    return repeated_ranges(docs, judge, rule, F.col("copy.doc_id") > F.col("found.doc_id"), F.min("doc_id") < F.max("doc_id"),
                           length, gram=min(16, length), words=True)


def remove_repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, the word ranges ``removed`` and the words ``kept`` (joined by spaces) of every document.

    Words are what ASCII white space separates.  A word goes if a window of ``length`` words that covers it also starts
    in a document with a smaller id; windows are judged on the input.  A null or empty text has no words.  Rows with the
    same id don't count against each other; a null id sorts first.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, kept = [], []
            for text, removed in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("removed").to_pylist(), strict=True):
                words, at, parts = text.split(), 0, []
                for gap in removed:
                    parts += words[at:gap["start"]]
                    at = gap["end"]
                numbers.append(len(words))
                kept.append(b" ".join(parts + words[at:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(numbers, pa.int64()), batch.column("removed"), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "removed", "kept"])

    found = with_removed(docs.select("doc_id", "text"), repeated_word_ranges(docs, length))
    return (found.select(F.col("row.doc_id").cast("long").alias("doc_id"), "text", "removed")
            .mapInArrow(cut, f"doc_id long, n_words long, removed {RANGES}, kept string"))
