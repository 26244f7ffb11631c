"""Phrases whose words occur together far more often than apart, by counting pairs in tiles.

A phrase of k words is a pair: the phrase of its first k - 1 words and its last word.  So one step, repeated, counts all
lengths:

1. words, and later phrases, are numbered by their frequency within a language, the most frequent first;
2. each block of text counts its pairs in tiles of 1024 by 1024 numbers.  The tiles of frequent numbers are dense and
   are counted by direct addressing; all others together as a sorted list of coordinates;
3. the counts travel packed, dealt by a hash of the pair, and are added up;
4. pairs that occur often enough are numbered by frequency and take the place of their first words in the blocks.

Rare words and phrases drop out at each step, since no phrase is more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.llm.frames import discard, giving_back, small_batches, stored, text_bytes
from depthgauge.llm.words import mix, word_spans
from depthgauge.operators.ranking import numbered

#: Characters that end a piece; no phrase crosses them.
STOPS = ".,;:!?\n\v\f\r"
STOP = np.isin(np.arange(256), list(STOPS.encode()))
BETWEEN = STOP | np.isin(np.arange(256), [9, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[list(ascii_uppercase.encode())] = list(ascii_lowercase.encode())

#: Bytes of text in a block, and of all texts a task holds before it writes blocks of them.
BLOCK, HELD = 1 << 22, 1 << 25
#: Binary digits of a tile's side, and pairs from which on a tile is dense.
SIDE, DENSE = 10, 1 << 15

#: How Parquet writes rows of megabytes: by default it looks at a page's size only every 100 rows.
LARGE = {"compression": "zstd", "parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"}

BLOCKS = "block long, lang string, words array<string>, times array<int>, codes binary"
TEXTS = "block long, lang string, words binary, first binary"
COUNTS = "block long, lang string, bucket int, pairs binary, times binary"
FREQUENT = "lang string, bucket int, pair long, times long"
DEALT = "lang string, bucket int, block long, pairs binary, ids binary"
KNOWN = "block long, pairs binary, ids binary"


def _row(schema: str, *values) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
             "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32())}
    fields = [x.split(" ") for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], types[t]) if not isinstance(v, pa.Array) else v
                                       for v, (_, t) in zip(values, fields, strict=True)], [n for n, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """The rows one at a time; their values are read where they are needed."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i] for name in batch.schema.names}


def _numbers(value: pa.Scalar, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _coded(data: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a text, how often each occurs, and the text as their numbers with -1 at the end of each piece."""
    starts, ends = word_spans(data, np.array([0, len(data)]), BETWEEN)
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.int32)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = LOWER[data[~BETWEEN[data]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    codes = words.indices.to_numpy()
    stops = np.cumsum(STOP[data], dtype=np.int32)
    cut = np.flatnonzero(stops[starts[1:]] != stops[ends[:-1] - 1]) + 1
    return words.dictionary.cast(pa.string()), np.bincount(codes).astype(np.int32), np.insert(codes, cut, -1)


@giving_back
def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each language end to end, cut into blocks between pieces; one longer piece stays whole."""
    held: dict[str, list[np.ndarray]] = {}
    number = TaskContext.get().partitionId() << 32

    def cut(lang: str, everything: bool) -> Iterator[pa.RecordBatch]:
        nonlocal number
        data, start = np.concatenate(held.pop(lang)), 0
        stops = np.flatnonzero(STOP[data]) + 1
        while len(data) - start >= BLOCK or everything and start < len(data):
            at = np.searchsorted(stops, start + BLOCK, "right") - 1
            end = int(stops[at]) if stops[at] > start else int(stops[at + 1])
            words, times, codes = _coded(data[start:end])
            one = pa.array([0, len(words)], pa.int32())
            yield _row(BLOCKS, number, lang, pa.ListArray.from_arrays(one, words), pa.ListArray.from_arrays(one, pa.array(times)), codes.tobytes())
            number, start = number + 1, end
        if start < len(data):
            held[lang] = [data[start:].copy()]

    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            some = batch.slice(start, 100)
            for lang in pc.unique(some["lang"]).to_pylist():
                data, _ = text_bytes(some.filter(pc.equal(some["lang"], lang))["text"])
                held.setdefault(lang, []).append(data)
                if sum(map(len, held[lang])) >= 2 * BLOCK:
                    yield from cut(lang, False)
            if sum(len(x) for parts in held.values() for x in parts) >= HELD:
                for lang in list(held):
                    yield from cut(lang, True)
    for lang in list(held):
        yield from cut(lang, True)


def tile_counts(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, as ``first << 32 | last``, and how often each occurs."""
    first, last = first.astype(np.int64), last.astype(np.int64)
    tile = (first >> SIDE) << 32 | last >> SIDE
    tiles, sizes = np.unique(tile, return_counts=True)
    pairs, times, sparse = [], [], np.ones(len(tile), bool)
    for t in tiles[sizes >= DENSE].tolist():
        here = tile == t
        sparse &= ~here
        low = (1 << SIDE) - 1
        cells = np.bincount((first[here] & low) << SIDE | last[here] & low)
        at = np.flatnonzero(cells)
        pairs.append(((t >> 32 << SIDE) + (at >> SIDE)) << 32 | ((t & 0xFFFFFFFF) << SIDE) + (at & low))
        times.append(cells[at])
    rest, n = np.unique(first[sparse] << 32 | last[sparse], return_counts=True)
    pairs, times = np.concatenate([*pairs, rest]), np.concatenate([*times, n])
    order = np.argsort(pairs)  # in order, pairs compress to half
    return pairs[order], times[order]


def _added(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The counts of equal pairs added up, pairs in order."""
    keys, n = np.concatenate(pairs), np.concatenate(times)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[heads], np.add.reduceat(n[order], heads) if len(keys) else n


def _pair_codes(row: dict[str, pa.Scalar], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where in a text pairs begin that make phrases of ``length`` words, and the two numbers of each."""
    words = _numbers(row["words"])
    first = words if length == 2 else _numbers(row["first"])
    n = max(0, len(words) - length + 1)
    fits = (first[:n] >= 0) & (words[length - 1:][:n] >= 0)
    if length > 2:  # the last words are frequent together too
        fits &= first[1:n + 1] >= 0
    at = np.flatnonzero(fits)
    return at, first[at], words[at + length - 1]


def _counted(length: int, buckets: int) -> Callable:
    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs, times = tile_counts(*_pair_codes(row, length)[1:])
            bucket = (mix(pairs.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            pairs, times = pairs[order], times[order].astype(np.int32)
            for k in np.flatnonzero(np.diff(edges)).tolist():
                here = slice(edges[k], edges[k + 1])
                yield _row(COUNTS, row["block"].as_py(), row["lang"].as_py(), k, pairs[here].tobytes(), times[here].tobytes())
    return run


def _summed(least: int) -> Callable:
    """Adds up the counts of each bucket, whose rows follow one another, and keeps the pairs that reach ``least``."""
    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pairs, times = None, [], []

        def frequent() -> Iterator[pa.RecordBatch]:
            if key:
                keys, n = _added(pairs, times)
                keys, n = keys[n >= least], n[n >= least]
                yield pa.RecordBatch.from_arrays([pa.array([key[0]] * len(n), pa.string()), pa.array(np.full(len(n), key[1], np.int32)),
                                                  pa.array(keys), pa.array(n)], ["lang", "bucket", "pair", "times"])

        for row in _rows(batches):
            own = row["lang"].as_py(), row["bucket"].as_py()
            if own != key:
                yield from frequent()
                key, pairs, times = own, [], []
            pairs.append(_numbers(row["pairs"], np.int64).copy())
            times.append(_numbers(row["times"]).astype(np.int64))
            if len(pairs) > 1 and sum(map(len, pairs[1:])) > max(1 << 20, len(pairs[0])):
                (pairs, times) = ([x] for x in _added(pairs, times))
        yield from frequent()
    return run


@giving_back
def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each block that got a number, with these; a bucket's row without a block comes first and tells them."""
    bucket, known, numbers = None, None, None
    for row in _rows(batches):
        own, pairs = (row["lang"].as_py(), row["bucket"].as_py()), _numbers(row["pairs"], np.int64)
        if not row["block"].is_valid:
            bucket, known, numbers = own, pairs.copy(), _numbers(row["ids"]).copy()
        elif own == bucket:
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            hit = known[at] == pairs
            if hit.any():
                yield _row(KNOWN, row["block"].as_py(), pairs[hit].tobytes(), numbers[at[hit]].tobytes())


@giving_back
def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbered pairs of each bucket, in order, as a row like those of the blocks."""
    for row in _rows(batches):
        pairs, ids = row["known"].values.field("pair").to_numpy(), row["known"].values.field("id").to_numpy()
        yield _row(DEALT, row["lang"].as_py(), row["bucket"].as_py(), None, pairs.tobytes(), ids.astype(np.int32).tobytes())


@giving_back
def _word_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the words' frequency ranks in place of their own numbers, -1 for rare ones."""
    for row in _rows(batches):
        codes, known = _numbers(row["codes"]), row["ids"].values
        ids = np.full(max(int(codes.max(initial=0)) + 2, 2), -1, np.int32)  # the last one stands for the end of a piece
        ids[known.field("at").to_numpy()] = known.field("id").to_numpy()
        yield _row(TEXTS, row["block"].as_py(), row["lang"].as_py(), ids[codes].tobytes(), None)


def _phrase_numbers(length: int) -> Callable:
    """Blocks in which the numbers of phrases of ``length`` words take the place of those of their first words."""
    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = row["found"].values
            known = np.concatenate([_numbers(x, np.int64) for x in found.field("pairs")])
            ids = np.concatenate([_numbers(x) for x in found.field("ids")])
            order = np.argsort(known)
            known, ids = known[order], ids[order]
            at, first, last = _pair_codes(row, length)
            pairs = first.astype(np.int64) << 32 | last
            place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            numbers = np.full(len(_numbers(row["words"])), -1, np.int32)
            numbers[at] = np.where(known[place] == pairs, ids[place], -1)
            yield _row(TEXTS, row["block"].as_py(), row["lang"].as_py(), row["words"].as_py(), numbers.tobytes())
    return run


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and the words in each language.

    The first table has lang, phrase (its words joined by spaces), size (their number) and times; the second lang and n.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The added line break keeps a text's last piece apart from the next text.
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, BLOCKS), "phrase_blocks", **LARGE)
    words = blocks.select("lang", F.inline(F.arrays_zip("words", "times"))).groupBy("lang", "words").agg(F.sum("times").alias("times"))
    words = stored(words, "phrase_words")
    order = [F.desc("times"), "word"]
    found = [stored(numbered(words.where(F.col("times") >= least).withColumnRenamed("words", "word"), ["lang"], order, "id"), "phrase_word_numbers")]
    own = blocks.select("block", "lang", F.posexplode("words").alias("at", "word")).join(found[0], ["lang", "word"])
    own = own.groupBy("block").agg(F.collect_list(F.struct("at", (F.col("id") - 1).cast("int").alias("id"))).alias("ids"))
    texts = stored(blocks.select("block", "lang", "codes").join(own, "block").mapInArrow(_word_numbers, TEXTS), "phrase_texts", **LARGE)
    discard(blocks)
    for length in range(2, longest + 1):
        counts = stored(texts.mapInArrow(_counted(length, buckets), COUNTS), "phrase_pairs", **LARGE)
        dealt = counts.drop("block").repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
        pairs = stored(dealt.mapInArrow(_summed(least), FREQUENT), "phrase_sums")
        pairs = stored(numbered(pairs, ["lang"], [F.desc("times"), "pair"], "id"), "phrase_numbers")
        found.append(pairs)
        if length < longest:
            known = pairs.groupBy("lang", "bucket").agg(F.sort_array(F.collect_list(F.struct("pair", (F.col("id") - 1).alias("id")))).alias("known"))
            seen = counts.select("lang", "bucket", "block", "pairs", F.lit(None).cast("binary").alias("ids")).unionByName(known.mapInArrow(_packed, DEALT))
            seen = seen.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket", F.col("block").asc_nulls_first())
            seen = seen.mapInArrow(_known, KNOWN).groupBy("block").agg(F.collect_list(F.struct("pairs", "ids")).alias("found"))
            before, texts = texts, stored(texts.join(seen, "block").mapInArrow(_phrase_numbers(length), TEXTS), "phrase_texts", **LARGE)
            discard(before)
        discard(counts)
    return _spelled(found), words.groupBy("lang").agg(F.sum("times").alias("n"))


def _spelled(found: list[DataFrame]) -> DataFrame:
    """The phrases of all lengths in words."""
    words = found[0].select("lang", (F.col("id") - 1).alias("last"), F.col("word").alias("last_word"))
    phrases = [found[0].select("lang", "id", F.col("word").alias("phrase"), "times")]
    for pairs in found[1:]:
        parts = pairs.select("lang", "id", "times", (F.shiftright("pair", 32) + 1).alias("first"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("last"))
        start = phrases[-1].select("lang", F.col("id").alias("first"), F.col("phrase").alias("start"))
        phrases.append(parts.join(start, ["lang", "first"]).join(words, ["lang", "last"]).select(
            "lang", "id", F.concat_ws(" ", "start", "last_word").alias("phrase"), "times"))
    return reduce(DataFrame.unionByName, [p.select("lang", "phrase", F.lit(k + 1).alias("size"), "times") for k, p in enumerate(phrases)])


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than by chance.

    Phrases have 2 to ``longest`` words and at least ``least`` occurrences (``a``).  Cut after any word, a phrase has two
    parts with ``l`` and ``r`` occurrences and, among ``n`` words, the score floor(1000 a n / (l r)); its weakest cut
    counts, the first of equal ones.  A phrase that occurs only inside one longer phrase is left out.  Ties in score go to
    the more frequent phrase, then to the first in byte order.  Only A-Z change their case.  A missing text is empty, a missing
    language is ``und``, and repeated rows count each time.
    """
    with small_batches(docs.sparkSession):  # a block's row has megabytes
        phrases, totals = phrase_counts(docs, longest, least)
    phrases = stored(phrases, "phrases")
    several = phrases.where("size > 1")
    inner = several.where("size > 2").select("lang", "times", "size", F.split("phrase", " ").alias("words")).selectExpr(
        "lang", "times", "explode(flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))) AS phrase")
    inner = inner.groupBy("lang", "phrase").agg(F.max("times").alias("inside"))
    left = several.join(inner, ["lang", "phrase"], "left").where("inside IS NULL OR inside < times")
    cuts = left.select("lang", "phrase", F.col("times").alias("a"), "size", F.split("phrase", " ").alias("words")).selectExpr(
        "lang", "phrase", "a", "words", "size", "explode(sequence(1, size - 1)) AS k").selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') AS head", "array_join(slice(words, k + 1, size - k), ' ') AS tail")
    part = [phrases.select("lang", F.col("phrase").alias(c), F.col("times").alias(n)) for c, n in (("head", "l"), ("tail", "r"))]
    cuts = cuts.join(part[0], ["lang", "head"]).join(part[1], ["lang", "tail"]).join(totals, "lang")
    score = F.expr("CAST(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0)) AS DECIMAL(38, 0)) div "
                   "CAST(CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)) AS DECIMAL(38, 0))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return weakest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
