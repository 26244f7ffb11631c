"""Removes long passages that repeat anywhere in the corpus, found by longest-previous-factor arrays.

The distinct candidate passages of a task stand end to end in one array of bytes whose suffixes are sorted.  In suffix
order the nearest suffixes that start earlier in the text, one on either side, are the best earlier matches of a suffix
(its previous factor); one of ``length`` bytes makes its bytes a later copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from depthgauge.llm.repeats import WindowRule, anchor_edges, marked_ranges, repeated_ranges, window_ranks, with_removed


def previous_smaller(positions: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each entry the nearest one before it with a smaller position in the same group, or -1.

    Entries skip over those that their neighbour has already passed, so even long falling runs take few steps.
    """
    near = np.arange(len(positions)) - 1
    left = np.arange(len(positions))
    while len(left):
        at = near[left]
        left, at = left[at >= 0], at[at >= 0]
        other = group[at] != group[left]
        near[left[other]] = -1
        left, at = left[~other], at[~other]
        later = positions[at] > positions[left]
        left = left[later]
        near[left] = near[at[later]]
    return near


def has_previous_factor(ranks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether the longest match of each suffix with an earlier one reaches the sorted length.

    Suffixes of equal rank agree over that length and are neighbours in ``order``.
    """
    group = ranks[order]
    before = previous_smaller(order, group) >= 0
    after = previous_smaller(order[::-1], group[::-1])[::-1] >= 0
    found = np.zeros(len(order), bool)
    found[order] = before | after
    return found


def repeated_byte_ranges(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Byte ranges covered by ``length``-byte strings that also start elsewhere: the later copies, or all of them."""

    def judge(table: pa.Table) -> tuple[pa.Array, pa.Array]:
        strings = table["string"].combine_chunks().cast(pa.large_binary())
        ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
        data = np.frombuffer(strings.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        sizes, windows = np.diff(ends), table["windows"].to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(len(sizes)), windows)
        offset = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = offset + np.repeat(np.cumsum(sizes) - sizes, windows)
        ranks = window_ranks(data, length, anchor_edges(table, sizes))[at]
        if keep_first:
            marked = has_previous_factor(ranks, np.argsort(ranks, kind="stable"))
        else:
            order = np.argsort(ranks, kind="stable")
            first_copy = ~has_previous_factor(ranks, order)
            several = np.zeros(int(ranks.max()) + 1, bool)
            several[ranks[~first_copy]] = True
            marked = several[ranks] | np.repeat(table["copies"].to_numpy() > 1, windows)
        return marked_ranges(marked, rows, offset, length, len(sizes))

    place = lambda side: F.struct(f"{side}.doc_id", f"{side}.text_key", f"{side}.first")
    whole = (place("copy") != place("found")) if keep_first else F.lit(False)
    own = F.struct("doc_id", "text_key", F.col("first") + F.col("offset"))
    rule = WindowRule(F.min(own), lambda first: own > first) if keep_first else WindowRule(F.sum("copies"), lambda n: n > 1)
    return repeated_ranges(docs, judge, rule, whole, F.sum("weight") > 1, length, gram=min(48, length))


def kept_bytes(text: str, removed: str) -> Column:
    """The UTF-8 bytes of a text outside its removed ranges."""
    data = F.col(text).cast("binary")
    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept"))
    return F.aggregate(removed, start, lambda done, gap: F.struct(
        gap["end"].alias("at"), F.concat(done["kept"], F.substring(data, done["at"] + 1, gap["start"] - done["at"])).alias("kept")),
        lambda done: F.concat(done["kept"], F.substring(data, done["at"] + 1, F.octet_length(text))))


def find_repeated_bytes(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, the byte ranges ``removed`` and the bytes ``kept`` of every document.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same document or
    another; with ``keep_first`` the first such string (by document id, then place) stays.  Matches never cross
    documents and are judged on the input.  A null or empty text keeps nothing and loses nothing.  Rows with equal ids
    and texts are copies of each other.  Other columns are ignored.
    """
    found = with_removed(docs.select("doc_id", "text"), repeated_byte_ranges(docs, length, keep_first))
    return found.select("row.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "removed",
                        kept_bytes("text", "removed").alias("kept"))


@F.pandas_udf(StringType())
def _as_text(data: pd.Series) -> pd.Series:
    return data.map(lambda b: b.decode("utf-8", "ignore"))


def remove_later_copies(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without the later copies of repeated passages in ``text``; all rows and other columns stay."""
    found = with_removed(docs, repeated_byte_ranges(docs, length, keep_first=True))
    cut = F.when(F.size("removed") > 0, _as_text(kept_bytes("text", "removed"))).otherwise(F.col("row.text"))
    return found.select(F.col("row").withField("text", cut).alias("row")).select("row.*")
