"""Best-fit packing of tokenized documents into sequences of fixed capacity, planned on the histogram of lengths.

Only the number of pieces of each length (at most ``capacity`` numbers) reaches the driver.  Best-fit decreasing runs
over these counts: a step places all pieces of one length at once, so the plan has a few thousand lines however many
documents there are.  Each piece then takes the planned place of its rank among the pieces of its length.  Ranks come
from a running number in each task plus the counts of earlier tasks, so no length is sorted or gathered anywhere.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.llm.frames import id_and_text, own_id, stored, text_blocks
from depthgauge.llm.tokens import word_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, number of ranks, first sequence, offset in the sequence).

    Takes {length: number of pieces}.  The lengths are placed from the longest down, each into the fullest sequences
    that still have room.  Sequences filled alike stay one group until a length needs only part of them.
    """
    groups: dict[int, list[tuple[int, tuple]]] = {0: []}  # by free room: (sequences, their lengths as (length, times))
    rooms: list[int] = []

    def put(room: int, number: int, filling: tuple) -> None:
        if number:
            if room and not groups.get(room):
                insort(rooms, room)
            groups.setdefault(room, []).append((number, filling))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                number, filling = groups[room].pop()
                if not groups[room]:
                    del rooms[at]
            else:
                room, filling = capacity, ()
                number = -(-left // (capacity // length))
            times = room // length
            full = min(number, left // times)
            put(room - times * length, full, (*filling, (length, times)))
            left -= full * times
            rest = left if full < number else 0
            if rest:
                put(room - rest * length, 1, (*filling, (length, rest)))
                left = 0
            put(room, number - full - bool(rest), filling)
    places, ranks, sequence = [], defaultdict(int), 0
    for number, filling in (group for alike in groups.values() for group in alike):
        offset = 0
        for length, times in filling:
            for _ in range(times):
                places.append((length, ranks[length], number, sequence, offset))
                ranks[length] += number
                offset += length
        sequence += number
    return places


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity``; ``nth`` numbers equal lengths in a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch, data, offsets in text_blocks(batches):
            ids, at = encode(data, offsets)
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), TYPES, strict=True)], names=NAMES)

    return id_and_text(docs).mapInArrow(cut, PIECES)


NAMES = [x.split()[0] for x in PIECES.split(", ")]
TYPES = [{"int": pa.int32(), "long": pa.int64()}[x.split()[1]] for x in PIECES.split(", ")]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Places every document (``doc_id``, ``text``) in a training sequence of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there; no gaps).  Only documents longer than ``capacity``
    are cut.  A null or empty text is the end id alone.  Repeated rows and null ids are packed like any other row.  An
    empty table gives no rows; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    places = docs.sparkSession.createDataFrame(
        plan_sequences(histogram, capacity), "size long, first long, ranks long, sequence long, offset long")
    rank = F.col("before") + F.col("nth")
    return (pieces.join(before, ["length", "task"])
            # The plan depends on the histogram alone: a few lines for each length up to the capacity.
            .join(F.broadcast(places), (F.col("length") == F.col("size")) & (rank >= F.col("first"))
                  & (rank < F.col("first") + F.col("ranks")))
            .select(own_id(), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + rank - F.col("first")).alias("sequence_id"), "offset"))
