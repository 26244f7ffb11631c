"""Token-id files compressed by Re-Pair grammars, with random access to any range of ids.

A shard holds the ids of consecutive documents.  Frequent pairs of neighbouring symbols are repeatedly replaced by new
symbols; the shard stores these rules and the number of ids that each rule expands to, so a reader finds the symbols
that cover a range without decoding what stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthgauge.llm.frames import id_and_text, own_id, text_blocks, write_parquet
from depthgauge.llm.tokens import word_tokenizer
from depthgauge.llm.words import ragged

SYMBOLS = 1 << 16  # symbols are stored in 16 bits: plain ids, then rules
SHARDS = ("task int, shard int, doc_ids array<long>, sizes array<long>, n_ids long, first_rule int, rules binary, "
          "expansions binary, symbols binary")


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def compress(ids: np.ndarray, first_rule: int, rounds: int = 4, least: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: the remaining symbols, and the pair behind each rule from ``first_rule`` on.

    A round replaces all pairs that occur at least ``least`` times and aren't rarer than a quarter of the most frequent
    (any frequent pair in the last rounds); overlapping pairs are replaced from the left.
    """
    seq, rules = ids.astype(np.uint64), []
    made = 0
    for k in range(rounds):
        if len(seq) < 2 or made >= SYMBOLS - first_rule:
            break
        pairs = seq[:-1] << np.uint64(16) | seq[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(edges, len(ordered)))
        good = counts >= max(least, counts.max() >> 2 * (k + 1))
        chosen, weight = ordered[edges[good]], counts[good]
        if not len(chosen):
            if counts.max() < least:
                break
            continue
        chosen = chosen[np.argsort(-weight, kind="stable")[:SYMBOLS - first_rule - made]]
        table = np.zeros(1 << 18, np.int64)  # by a hash of the pair: one of the chosen pairs that fall there, plus 1
        table[_slot(chosen[::-1])] = np.arange(len(chosen), 0, -1)
        rule = table[_slot(pairs)]
        hit = (rule > 0) & (chosen[rule - 1] == pairs)
        at = np.flatnonzero(hit)
        run = np.append(True, np.diff(at) > 1)  # hits in a row overlap: take every other one
        at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        seq[at] = (first_rule + made + rule[at] - 1).astype(np.uint64)
        seq = np.delete(seq, at + 1)
        rules.append(chosen)
        made += len(chosen)
    rules = np.concatenate([np.zeros(0, np.uint64), *rules])
    return seq.astype("<u2"), np.stack([rules >> np.uint64(16), rules & np.uint64(0xFFFF)], 1).astype("<u2")


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids every symbol stands for, plain ids included."""
    sizes = np.ones(first_rule + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        sizes[first_rule + k] = sizes[a] + sizes[b]
    return sizes


class Shard:
    """Decoder of one stored shard."""

    def __init__(self, first_rule: int, rules: bytes, expansions: bytes, symbols: bytes):
        self.first_rule, self.rules = first_rule, np.frombuffer(rules, "<u2").reshape(-1, 2)
        self.symbols = np.frombuffer(symbols, "<u2")
        lengths = np.concatenate([np.ones(first_rule, np.int64), np.frombuffer(expansions, "<u4")])
        self.ends = np.cumsum(lengths[self.symbols])
        self.starts = np.concatenate([np.arange(first_rule), first_rule + np.cumsum(lengths[first_rule:]) - lengths[first_rule:]])
        self.lengths = lengths
        self.plain = np.zeros(first_rule + int(lengths[first_rule:].sum()), "<u4")  # each symbol's ids, end to end
        self.plain[:first_rule] = np.arange(first_rule)
        starts, sizes = self.starts.tolist(), lengths.tolist()
        for k, (a, b) in enumerate(self.rules.tolist(), first_rule):
            middle = starts[k] + sizes[a]
            self.plain[starts[k]:middle] = self.plain[starts[a]:starts[a] + sizes[a]]
            self.plain[middle:middle + sizes[b]] = self.plain[starts[b]:starts[b] + sizes[b]]

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, decoding only the symbols that cover them."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        symbols = self.symbols[first:last + 1]
        skip = start - int(self.ends[first] - self.lengths[symbols[0]])
        return self.plain[ragged(self.starts[symbols], self.lengths[symbols])][skip:skip + stop - start]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, shard_ids: int = 1 << 20) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, in ascending order of ``doc_id``.

    The files are Parquet with one row for each shard of about ``shard_ids`` ids (or one longer document), so any
    storage that Spark writes will do.  A null or empty text is the end id alone.  Null ids come first; repeated rows
    are written as often as they occur.  Other columns are ignored.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        number, held, doc_ids, sizes = 0, [], [], []

        def close() -> pa.RecordBatch:
            nonlocal number, held, doc_ids, sizes
            ids, own = np.concatenate(held), np.concatenate(sizes)
            first_rule = int(ids.max()) + 1
            if first_rule > SYMBOLS:
                raise ValueError(f"ids must be below {SYMBOLS}")
            symbols, rules = compress(ids, first_rule)
            expansions = expansion_lengths(rules, first_rule)[first_rule:].astype("<u4")
            row = {"task": task, "shard": number, "doc_ids": np.concatenate(doc_ids), "sizes": own, "n_ids": len(ids),
                   "first_rule": first_rule, "rules": rules.tobytes(), "expansions": expansions.tobytes(),
                   "symbols": symbols.tobytes()}
            number, held, doc_ids, sizes = number + 1, [], [], []
            return pa.RecordBatch.from_pylist([row], schema=SHARD_TYPES)

        for batch, data, offsets in text_blocks(batches):
            ids, at = encode(data, offsets)
            held.append(np.insert(ids, at[1:], end_id))
            doc_ids.append(batch.column("doc_id").to_numpy())
            sizes.append(np.diff(at) + 1)
            if sum(map(len, held)) >= shard_ids:
                yield close()
        if held:
            yield close()

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_parquet(ordered.mapInArrow(shards, SHARDS), path)


SHARD_TYPES = pa.schema([("task", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                         ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("first_rule", pa.int32()),
                         ("rules", pa.binary()), ("expansions", pa.binary()), ("symbols", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SHARDS).parquet(path)
    # One number for each shard of about a million ids; the shards themselves stay where they are.
    earlier = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("task", "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                shard = Shard(row["first_rule"], row["rules"], row["expansions"], row["symbols"])
                ids, sizes = shard.read(0, row["n_ids"]), np.array(row["sizes"])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + ends - sizes), pa.array(sizes),
                     pa.array([ids[b - n:b].tobytes() for b, n in zip(ends.tolist(), row["sizes"], strict=True)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (files.join(bases, ["task", "shard"])
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
            .select(own_id(), "start", "n_tokens", "ids"))
