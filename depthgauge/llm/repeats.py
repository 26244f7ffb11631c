"""Shared steps of the operators that find passages repeated anywhere in a corpus.

A window is ``length`` consecutive symbols (bytes or words).  Its anchor is the least hash among its short grams, so
equal windows have equal anchors.  Consecutive windows with the same anchor form a run that travels as one string:

1. every text is cut into runs, of which only hashes are kept;
2. runs whose anchor occurs once are dropped, which leaves little of an ordinary corpus;
3. equal runs are counted as one variant, so thousands of copies cost one string;
4. the variants of an anchor meet in one task, where the operator compares their windows exactly;
5. the outcome returns to every copy by the hashes of its run, and ranges are merged for each document.

Where many documents quote a passage, each between words of its own, its anchors have a variant for every document.  Such
crowded anchors don't go to one task: their windows are counted by a digest of their whole content instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.frames import NO_ID, discard, id_and_text, stored, text_blocks
from depthgauge.llm.words import grams_hash, prefix_hash, range_hash, word_spans

RUNS = "anchor long, content long, doc_id long, text_key long, first int, windows int, weight int"
VARIANTS = "anchor long, content long, doc_id long, text_key long, first int, windows int, copies long, string binary"
FOUND = "anchor long, content long, doc_id long, text_key long, first int, starts array<int>, ends array<int>"
WINDOWS = "anchor long, content long, doc_id long, text_key long, first int, copies long, offset int, digest binary"
#: Variants of one anchor that a task compares at most.
CROWDED = 10_000
RANGES = "array<struct<start: int, end: int>>"


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Least of each ``size`` neighbours."""
    step = 1
    n = len(x) - size + 1
    while 2 * step <= size:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:n], x[size - step:size - step + n])


def suffix_ranks(symbols: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` symbols, equal if and only if these are; by prefix multiplying.

    A round sorts each suffix by the ranks of several stretches in a row, packed into one number with its position: few
    suffixes have small ranks, so more stretches fit and fewer rounds are needed.  Suffixes shorter than ``length`` get
    ranks without meaning.
    """
    n, known = len(symbols), 1
    ranks, place = symbols.astype(np.uint64), np.arange(n, dtype=np.uint64)
    bits = np.uint64(max(1, (n - 1).bit_length()))
    while known < length:
        width = int(ranks.max()).bit_length() or 1
        stretches = min((64 - int(bits)) // width, -(-length // known))
        if stretches < 2:  # too many suffixes for one number
            shifted = np.append(ranks[min(known, length - known):], np.zeros(min(known, length - known, n), np.uint64))[:n]
            order = np.lexsort((shifted, ranks))
            new = (ranks[order][1:] != ranks[order][:-1]) | (shifted[order][1:] != shifted[order][:-1])
            known = min(2 * known, length)
        else:
            keys = ranks.copy()
            for k in range(1, stretches):
                shift = min(k * known, length - known)
                keys <<= np.uint64(width)
                keys[:max(0, n - shift)] |= ranks[shift:]
            keys = keys << bits | place
            keys.sort()
            order, keys = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), keys >> bits
            new = keys[1:] != keys[:-1]
            known = min(stretches * known, length)
        ranks = np.zeros(n, np.uint64)
        ranks[order[1:]] = np.cumsum(new)
    return ranks.astype(np.int64)


def window_ranks(symbols: np.ndarray, length: int, edges: np.ndarray, size: int = 30_000) -> np.ndarray:
    """``suffix_ranks`` for groups that begin at ``edges``: ranks grow from group to group, and are told apart within each.

    Groups are sorted some ``size`` symbols at a time, which stay in the processor's cache.
    """
    ranks, start, base = np.zeros(len(symbols), np.int64), 0, 0
    edges = np.append(edges[edges > 0], len(symbols))
    while start < len(symbols):
        stop = int(edges[max(np.searchsorted(edges, start + size, "right") - 1, np.searchsorted(edges, start, "right"))])
        ranks[start:stop] = base + suffix_ranks(symbols[start:stop], length)
        start, base = stop, int(ranks[start:stop].max()) + 1
    return ranks


def anchor_edges(table: pa.Table, sizes: np.ndarray) -> np.ndarray:
    """Where the strings of each anchor begin, if all stand end to end with these sizes."""
    anchors = table["anchor"].to_numpy()
    return (np.cumsum(sizes) - sizes)[np.append(True, anchors[1:] != anchors[:-1])]


def symbols_of(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of texts end to end, the texts' offsets in them, and each symbol's first byte and end."""
    if not words:
        at = np.arange(len(data) + 1)
        return data, offsets, at[:-1], at[1:]
    starts, ends = word_spans(data, offsets)
    return range_hash(prefix_hash(data), starts, ends), np.searchsorted(starts, offsets), starts, ends


def cut_runs(symbols: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """The runs of each text: its number, first window, number of windows, hashes, and 2 for a possible repeat inside."""
    if len(symbols) < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "windows", "anchor", "content", "weight")}
    prefix = prefix_hash(symbols)
    grams = grams_hash(prefix, gram)
    least = sliding_min(grams, length - gram + 1)
    fits = np.zeros(len(least) + 1, np.int32)  # windows that stay inside their text
    long = np.diff(offsets) >= length
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - length + 1, -1)
    fits = np.cumsum(fits[:-1]) > 0
    new = np.append(True, least[1:] != least[:-1])
    new[offsets[:-1][long]] = True
    at = np.flatnonzero(fits)
    heads = np.flatnonzero(new[at])
    first, windows = at[heads], np.diff(np.append(heads, len(at)))
    # A window that recurs within a run repeats the gram at the run's last window, unless the run is very long.
    inside = np.add.reduceat(grams[at] == np.repeat(grams[first + windows - 1], windows), heads) if len(heads) else heads
    text = np.searchsorted(offsets, first, "right") - 1
    return {"text": text, "first": first - offsets[text], "windows": windows, "anchor": least[first].view(np.int64),
            "content": range_hash(prefix, first, first + windows - 1 + length).view(np.int64),
            "weight": 1 + ((inside > 1) | (windows > length - gram))}


def whole_anchors(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.Table]:
    """Tables with about ``size`` bytes of strings from rows sorted by anchor; no anchor is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            held.append(batch.slice(start, 2000))
            if sum(x.column("string").nbytes for x in held) >= size:
                table = pa.Table.from_batches(held).combine_chunks()
                anchors = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield table.slice(0, whole).combine_chunks()
                held = table.slice(whole).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def marked_ranges(marked: np.ndarray, rows: np.ndarray, offset: np.ndarray, length: int, n: int) -> list[pa.Array]:
    """Ranges that marked windows cover, as ``starts`` and ``ends`` lists for each of ``n`` rows.

    ``rows`` and ``offset`` tell the row and the place in its string of each window, in order.
    """
    at = np.flatnonzero(marked)
    heads = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(rows[at]) > 0))) if len(at) else at
    tails = np.append(heads[1:], len(at)) - 1 if len(at) else at
    lists = np.searchsorted(rows[at[heads]], np.arange(n + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(lists, pa.array(x.astype(np.int32)))
            for x in (offset[at[heads]], offset[at[tails]] + length)]


class WindowRule(NamedTuple):
    """Which windows go, told from all windows of equal content: ``summary`` sums these up, ``goes`` compares it with one."""

    summary: Column
    goes: Callable[[Column], Column]


def crowded_ranges(variants: DataFrame, rule: WindowRule, length: int, words: bool) -> DataFrame:
    """What ``judge`` finds in ``repeated_ranges``, for anchors with any number of variants.

    Every window is a row with a digest of its content.  Summing up equal ones starts before the shuffle, so neither a
    crowded anchor nor a window that all of its variants share fills a task.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found = []
            for string, windows in zip(batch.column("string").to_pylist(), batch.column("windows").to_pylist(), strict=True):
                symbols = string.split() if words else string
                found.append([blake2b(b" ".join(part) if words else part, digest_size=16).digest()
                              for part in (symbols[i:i + length] for i in range(windows))])
            sizes = [len(f) for f in found]
            rows = batch.select([c.split()[0] for c in WINDOWS.split(", ")[:6]]).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            offset = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(offset), pa.array([d for f in found for d in f], pa.binary())],
                                             names=[*rows.schema.names, "offset", "digest"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("offsets")
            rows = np.repeat(np.arange(batch.num_rows), offsets.value_lengths().to_numpy())
            at = offsets.flatten().to_numpy()
            heads = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(rows) > 0)))
            lists = np.searchsorted(rows[heads], np.arange(batch.num_rows + 1)).astype(np.int32)
            bounds = [pa.ListArray.from_arrays(lists, pa.array(x.astype(np.int32)))
                      for x in (at[heads], at[np.append(heads[1:], len(at)) - 1] + length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *bounds], names=[*batch.schema.names[:-1], "starts", "ends"])

    windows = stored(variants.mapInArrow(digests, WINDOWS), "windows")
    sums = windows.groupBy("digest").agg(rule.summary.alias("summary"))
    gone = windows.join(sums, "digest").where(rule.goes(F.col("summary")))
    own = ["anchor", "content", "doc_id", "text_key", "first"]
    # A variant without such windows has no row: none of its copies loses anything but as a whole.
    offsets = gone.groupBy(*own).agg(F.array_sort(F.collect_list("offset")).alias("offsets"))
    found = stored(offsets.mapInArrow(ranges, FOUND), "crowded")
    none = F.array().cast("array<int>")
    every = windows.where("offset = 0").select(*own).join(found, own, "left")
    return every.select(*own, F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))


def repeated_ranges(docs: DataFrame, judge: Callable[[pa.Table], tuple[pa.Array, pa.Array]], rule: WindowRule, whole: Column,
                    repeated: Column, length: int, gram: int, words: bool = False) -> DataFrame:
    """Ranges of symbols to remove from each text: ``doc_id``, ``text_key``, ``removed`` (merged, in order).

    ``judge`` gets all variants of some anchors, sorted by anchor, document and place, and returns the ranges to remove
    from the first copy of each; ``rule`` tells the same by single windows, for crowded anchors.  ``whole`` tells which other copies (of ``copy``, against ``found``) go as a whole.
    ``repeated`` is the condition, over the runs of an anchor, for comparing them at all.
    """
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    keys = ["doc_id", "text_key"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            symbols, at, *_ = symbols_of(data, offsets, words)
            cut = cut_runs(symbols, at, length, gram)
            cut |= {k: batch.column(k).to_numpy()[cut["text"]] for k in keys}
            yield pa.RecordBatch.from_arrays([pa.array(cut[k].astype(t)) for k, t in RUN_TYPES.items()], names=list(RUN_TYPES))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            _, at, starts, ends = symbols_of(data, offsets, words)
            own = batch.column("variants")
            sizes = own.value_lengths().to_numpy()
            own = pa.RecordBatch.from_struct_array(own.flatten())
            first = own.column("first").to_numpy() + np.repeat(at[:-1], sizes)
            last = first + own.column("windows").to_numpy() + length - 2
            rows = [data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
            row_keys = [pa.array(np.repeat(batch.column(k).to_numpy(), sizes)) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [own.column("anchor"), own.column("content"), *row_keys, own.column("first"), own.column("windows"),
                 own.column("copies"), pa.array(rows, pa.binary())], names=[x.split()[0] for x in VARIANTS.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_anchors(batches):
            found = table.select(["anchor", "content", *keys, "first"]).to_batches()[0]
            yield pa.RecordBatch.from_arrays([*found.columns, *judge(table)], names=[*found.schema.names, "starts", "ends"])

    all_runs = stored(texts.mapInArrow(runs, RUNS), "runs")
    anchors = all_runs.groupBy("anchor").agg(repeated.alias("repeated"), (F.count("*") > CROWDED).alias("many")).where("repeated")
    copies = stored(all_runs.join(anchors.select("anchor", "many"), "anchor"), "copies")
    discard(all_runs)

    def variants(copies: DataFrame) -> DataFrame:
        """The first copy of each variant with its string."""
        first = (copies.groupBy("anchor", "content")
                 .agg(F.min(F.struct(*keys, "first", "windows")).alias("one"), F.count("*").alias("copies"))
                 .groupBy(*[F.col(f"one.{k}").alias(k) for k in keys])
                 .agg(F.collect_list(F.struct("anchor", "content", "one.first", "one.windows", "copies")).alias("variants")))
        # Both joins with the texts shuffle whatever the size, so that cost grows evenly with the input.
        # A row that was delivered twice must not meet itself as an earlier copy.
        return texts.join(first.hint("merge"), keys).dropDuplicates(keys).select(*keys, "text", "variants").mapInArrow(strings, VARIANTS)

    crowded = stored(copies.where("many").groupBy("anchor").agg(F.count_distinct("content").alias("n")).where(F.col("n") > CROWDED)
                     .select("anchor"), "crowded_anchors")
    apart = not crowded.isEmpty()
    few = copies.join(crowded, "anchor", "left_anti") if apart else copies
    found = variants(few).repartition("anchor").sortWithinPartitions("anchor", *keys, "first").mapInArrow(compare, FOUND)
    if apart:
        found = found.unionByName(crowded_ranges(variants(copies.join(crowded, "anchor", "left_semi")), rule, length, words))
    # Stored here, so that the texts' and strings' shuffle files go before the copies are shuffled.
    copy, found = copies.alias("copy"), stored(found, "found").alias("found")
    full = F.array(F.struct(F.col("copy.first").alias("start"),
                            (F.col("copy.first") + F.col("copy.windows") + F.lit(length - 1)).alias("end")))
    part = F.zip_with("starts", "ends", lambda a, b: F.struct(
        (a + F.col("copy.first")).alias("start"), (b + F.col("copy.first")).alias("end")))
    ranges = (copy.join(found, (F.col("copy.anchor") == F.col("found.anchor")) & (F.col("copy.content") == F.col("found.content")))
              .select(*[F.col(f"copy.{k}") for k in keys], F.when(whole, full).otherwise(part).alias("ranges"))
              .where(F.size("ranges") > 0))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [merge_ranges(rows) for rows in batch.column("ranges").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, RANGE_TYPE)], names=[*keys, "removed"])

    merged = ranges.groupBy(*keys).agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    return stored(merged.mapInArrow(merge, f"doc_id long, text_key long, removed {RANGES}"), "ranges")


RUN_TYPES = {x.split()[0]: {"long": np.int64, "int": np.int32}[x.split()[1]] for x in RUNS.split(", ")}
RANGE_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def merge_ranges(ranges: list[dict[str, int]]) -> list[dict[str, int]]:
    """Overlapping or touching ranges as one, in order."""
    merged: list[dict[str, int]] = []
    for one in sorted(ranges, key=lambda r: r["start"]):
        if merged and one["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], one["end"])
        else:
            merged.append(dict(one))
    return merged


def with_removed(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every row of ``docs``, as the struct ``row``, with its ``text`` (missing: empty) and ranges ``removed`` (none: empty)."""
    own = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"),
                      F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"))
    return (own.withColumn("text_key", F.xxhash64("text")).join(ranges.hint("merge"), ["doc_id", "text_key"], "left")
            .select("row", "text", F.coalesce("removed", F.array().cast(RANGES)).alias("removed")))
