"""Byte-level BPE encoding and decoding by recursive SQL, run by DuckDB inside each Spark partition.

Every distinct word of a partition becomes rows of (word, position, token), with positions that run on from word to word.
Each step of the recursive query joins neighbouring tokens with the merge table and contracts each word's leftmost pair of
minimum rank; words without such a pair are done.  A long word contracts all places of that pair in one step.  Decoding
joins ids with their bytes and strings them together by an ordered aggregate.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from depthgauge.llm.frames import id_and_text, own_id, text_blocks
from depthgauge.llm.words import WordEncoder, ragged, spaced_spans

#: The split pattern of the rank files: contractions, words, numbers and other signs with a space before, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODE = """
WITH RECURSIVE step(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM letters
    UNION ALL
    (WITH near AS (
        SELECT word, pos, token, CASE WHEN lead(word) OVER w = word THEN lead(token) OVER w END AS next_token,
            lead(pos) OVER w AS next_pos
        FROM step WHERE NOT done WINDOW w AS (ORDER BY pos)),
    pair AS (
        SELECT near.*, (merged::BIGINT << 32) | pos AS rank
        FROM near LEFT JOIN merges ON first = token AND second = next_token),
    best AS (SELECT word, min(rank) AS rank, arg_min(next_pos, rank) AS gone FROM pair GROUP BY word)
    SELECT pair.word, pos, CASE WHEN pair.rank = best.rank THEN (best.rank >> 32)::INT ELSE token END, best.rank IS NULL
    FROM pair JOIN best USING (word)
    WHERE best.rank IS NULL OR pos <> gone)
)
SELECT word, pos, token FROM step WHERE done ORDER BY word, pos
"""

LONG = 256  # bytes from which a word contracts many pairs in a step

# For one long word: a step contracts all places of the minimum-rank pair, of overlapping ones every other.  That equals one
# place after the other, from the left, unless a new token and its neighbour make a pair of lower rank (a row of ``early``,
# where the merged token ranks before one of its parts).  Then only the leftmost place is taken.
ENCODE_LONG = """
WITH RECURSIVE step(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM letters
    UNION ALL
    (WITH near AS (
        SELECT word, pos, token, lag(token) OVER w AS before, lead(token) OVER w AS next_token, lead(token, 2) OVER w AS after,
            lead(pos) OVER w AS next_pos, row_number() OVER w AS place
        FROM step WHERE NOT done WINDOW w AS (ORDER BY pos)),
    pair AS MATERIALIZED (SELECT near.*, merged FROM near LEFT JOIN merges ON first = token AND second = next_token),
    least AS MATERIALIZED (
        SELECT pos, next_pos, before, after, merged, place - row_number() OVER (ORDER BY place) AS run
        FROM pair WHERE merged = (SELECT min(merged) FROM pair)),
    risk AS (
        SELECT count(*) AS n
        FROM (SELECT DISTINCT merged AS rank, unnest([before, merged, merged]) AS first, unnest([merged, after, merged]) AS second FROM least)
        JOIN early USING (first, second) WHERE merged < rank),
    taken AS MATERIALIZED (
        SELECT pos, next_pos, merged FROM least
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY pos) % 2 = 1 AND (row_number() OVER (ORDER BY pos) = 1 OR (SELECT n FROM risk) = 0))
    SELECT word, pair.pos, coalesce(taken.merged, token), (SELECT count(*) FROM taken) = 0
    FROM pair LEFT JOIN taken ON taken.pos = pair.pos
    WHERE pair.pos NOT IN (SELECT next_pos FROM taken))
)
SELECT word, pos, token FROM step WHERE done ORDER BY pos
"""

DECODE = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS piece FROM ids JOIN pieces USING (token) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder and decoder by one rank file; a Python worker keeps it, with the words seen, between tasks."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = np.array([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                           for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks], np.int32)
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        for name, rows in (("merges", merges), ("early", merges[merges[:, 2] < merges[:, :2].max(axis=1)])):
            self._load(name, first=rows[:, 0], second=rows[:, 1], merged=rows[:, 2])
        # One character for each byte, so that pieces of characters are text too.
        self._load("pieces", token=np.array(list(ranks.values()), np.int32), piece=[t.decode("latin-1") for t in ranks])
        self.split = regex.compile(PATTERN)
        self.encode = WordEncoder(self._encode_words, spaced_spans)

    def _load(self, name: str, **columns) -> None:
        rows = pa.table(columns)
        self.sql.register("rows_in", rows)
        self.sql.execute(f"CREATE TABLE {name} AS SELECT * FROM rows_in")
        self.sql.unregister("rows_in")

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.split.findall(w.decode("utf-8", "replace")) for w in words]
        number: dict[str, int] = {}
        codes = np.array([number.setdefault(p, len(number)) for own in parts for p in own])
        distinct = [p.encode() for p in number]
        # Long words first, each by itself; then the others, many at a time.
        order = np.argsort([len(w) < LONG for w in distinct], kind="stable")
        sorted_words = [distinct[i] for i in order]
        long = sum(len(w) >= LONG for w in distinct)
        merged = [self._merge([w], ENCODE_LONG) for w in sorted_words[:long]]
        merged += [self._merge(sorted_words[i:i + 8_000], ENCODE) for i in range(long, len(distinct), 8_000)]
        ids, sizes = map(np.concatenate, zip(*merged, strict=True))
        codes = np.argsort(order)[codes]
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[np.cumsum([len(own) for own in parts])]
        return ids[ragged((np.cumsum(sizes) - sizes)[codes], sizes[codes])], np.diff(ends, prepend=0)

    def _merge(self, words: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        self.sql.register("letters", pa.table({
            "word": word, "pos": np.arange(len(word), dtype=np.int32),
            "token": self.letters[np.frombuffer(b"".join(words), np.uint8)]}))
        found = self.sql.sql(query).to_arrow_table()
        self.sql.unregister("letters")
        return found["token"].to_numpy(), np.bincount(found["word"].to_numpy(), minlength=len(words))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of texts whose ids stand end to end."""
        sizes = np.diff(offsets)
        self.sql.register("ids", pa.table({
            "text": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), "pos": np.arange(len(ids), dtype=np.int32),
            "token": ids}))
        out = [b""] * len(sizes)
        found = self.sql.sql(DECODE).to_arrow_table()
        self.sql.unregister("ids")
        for text, piece in zip(found["text"].to_pylist(), found["piece"].to_pylist(), strict=True):
            out[text] = piece.encode("latin-1")
        return out


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBPE:
    return ByteBPE(path)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and the ``ids`` (array of int) of every whole text, by the rank file ``ranks``; no special tokens.

    A null or empty text has no ids.  Rows with null ids or repeated ones are encoded like any other; an empty table
    gives no rows and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for batch, data, offsets in text_blocks(batches):
            ids, at = bpe.encode(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(at.astype(np.int32), ids)], names=["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>").select(own_id(), "ids")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to the columns of ``encode_texts``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                ids = part.column("ids").fill_null([])
                sizes = ids.value_lengths().to_numpy()
                texts = bpe.decode(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
