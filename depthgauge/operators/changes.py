"""Depth changes packed into one row per group and bin, so that no sort or hash table holds a row per position.

A packed row has the group's columns, ``bin``, and two lists of equal length: ``at``, offsets from the bin's first position,
and ``delta``, the change of the depth there.  CIGARs are walked and changes added up on whole Arrow batches with NumPy;
Spark deals and sorts the packed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.config import CIGAR_COVERING_OPS, CIGAR_SKIPPING_OPS

PACKED = "at array<int>, delta array<int>"
COVERS, ADVANCES, IS_OP = (np.isin(np.arange(256), list(ops.encode())) for ops in (
    CIGAR_COVERING_OPS, CIGAR_COVERING_OPS + CIGAR_SKIPPING_OPS, "MIDNSHP=X"))


def covered_blocks(pos: np.ndarray, cigars: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Record number, first position and end (exclusive) of every covering CIGAR operation of a batch of records."""
    ends = np.cumsum(np.array(pc.binary_length(cigars), np.int64))
    text = np.frombuffer(b"".join(cigars.cast(pa.binary()).to_pylist()), np.uint8)
    digit = (text >= 48) & (text <= 57)
    op = np.flatnonzero(IS_OP[text[1:]] & digit[:-1]) + 1
    record = np.searchsorted(ends, op, "right")
    first = (ends - np.diff(ends, prepend=0))[record]  # where the record's text begins
    number, scale, open_ = np.zeros(len(op), np.int64), 1, np.ones(len(op), bool)
    place = op - 1
    while len(op):  # from the last digit of each length to its first
        open_ &= (place >= first) & digit[np.maximum(place, 0)]
        if not open_.any():
            break
        number[open_] += (text[place[open_]].astype(np.int64) - 48) * scale
        scale, place = scale * 10, place - 1
    step = np.where(ADVANCES[text[op]], number, 0)
    before = np.cumsum(step) - step
    start = before[np.searchsorted(record, record)]  # what earlier records of the batch advanced
    kept = COVERS[text[op]] & (number > 0)
    low = (pos[record] + before - start)[kept]
    return record[kept], low, low + number[kept]


def _groups(columns: list[pa.Array]) -> np.ndarray:
    """A number for each row, equal where all columns are equal (nulls too)."""
    code = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        found = column.dictionary_encode(null_encoding="encode")
        code = np.unique(code * max(len(found.dictionary), 1) + found.indices.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    return code


def _added_up(group: np.ndarray, at: np.ndarray, delta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Changes in order of group and place, those of one place added up and zeros left out."""
    order = np.lexsort((at, group))
    group, at = group[order], at[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(group) != 0) | (np.diff(at) != 0)])[:len(at)])
    total = np.add.reduceat(delta[order], first) if len(first) else delta
    return group[first][total != 0], at[first][total != 0], total[total != 0]


def _lists(owner: np.ndarray, rows: int, values: np.ndarray) -> pa.Array:
    """``values`` as one list per row; ``owner`` is the ascending row of each value."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(values, pa.int32()))


def _packed(batch: pa.RecordBatch, keys: Sequence[str], row: np.ndarray, bins: np.ndarray, at: np.ndarray, delta: np.ndarray) -> pa.RecordBatch:
    """Changes of a batch, each with the row that it comes from, as packed rows."""
    group = _groups([batch[k] for k in keys])[row]
    span = int(bins.max(initial=0)) + 1
    found, first, number = np.unique(group * span + bins, return_index=True, return_inverse=True)
    number, at, delta = _added_up(number, at, delta)
    return pa.RecordBatch.from_arrays(
        [*(batch[k].take(pa.array(row[first])) for k in keys), pa.array(found % span), _lists(number, len(found), at), _lists(number, len(found), delta)],
        [*keys, "bin", "at", "delta"])


def _of_records(keys: Sequence[str], bin_size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, low, high = covered_blocks(batch["pos"].to_numpy(), batch["cigar"])
            low, real = np.maximum(low, 1), high > np.maximum(low, 1)
            row, low, high = row[real], low[real], high[real]
            first = (low - 1) // bin_size
            parts = (high - 2) // bin_size - first + 1
            block = np.repeat(np.arange(len(row)), parts)
            bins = first[block] + np.arange(len(block)) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = np.maximum(low[block] - 1 - bins * bin_size, 0)
            end = high[block] - 1 - bins * bin_size
            closed = end < bin_size  # a block that reaches the bin's end needs no change there
            yield _packed(batch, keys, np.concatenate([row[block], row[block][closed]]), np.concatenate([bins, bins[closed]]),
                          np.concatenate([begin, end[closed]]), np.concatenate([np.ones(len(block), np.int64), np.full(int(closed.sum()), -1)]))
    return run


def _of_events(keys: Sequence[str], bin_size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = batch["bin"].to_numpy()
            yield _packed(batch, keys, np.arange(batch.num_rows), bins, batch["pos"].to_numpy() - 1 - bins * bin_size, batch["delta"].to_numpy())
    return run


def _schema(df: DataFrame, names: Sequence[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in names)


def packed_records(counted: DataFrame, keys: Sequence[str], bin_size: int) -> DataFrame:
    """Changes by alignment records (keys, pos, cigar); each packed row holds whole records' blocks within its bin."""
    rows = counted.filter("pos IS NOT NULL AND cigar IS NOT NULL").select(*keys, F.col("pos").cast("long").alias("pos"), "cigar")
    return rows.mapInArrow(_of_records(keys, bin_size), f"{_schema(rows, keys)}, bin long, {PACKED}")


def packed_events(events: DataFrame, keys: Sequence[str], bin_size: int) -> DataFrame:
    """Event rows (keys, bin, pos, delta) as packed rows; a group may have several."""
    rows = events.select(*keys, F.col("bin").cast("long").alias("bin"), F.col("pos").cast("long").alias("pos"), F.col("delta").cast("long").alias("delta"))
    return rows.mapInArrow(_of_events(keys, bin_size), f"{_schema(rows, keys)}, bin long, {PACKED}")


def whole_groups(batches: Iterator[pa.RecordBatch], names: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """The first row of each group with the group's added changes, for rows in order of ``names``.

    The last group of a batch waits for the next one, as a single row, so a group may have any number of rows.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        code = _groups([batch[c] for c in names])
        new = np.concatenate([[True], np.diff(code) != 0])
        number, first = np.cumsum(new) - 1, np.flatnonzero(new)
        owner = np.repeat(number, np.array(pc.list_value_length(batch["at"]), np.int64))
        owner, at, delta = _added_up(owner, batch["at"].flatten().to_numpy(), batch["delta"].flatten().to_numpy().astype(np.int64))
        heads = batch.take(pa.array(first))
        last = len(first) - 1
        cut = int(np.searchsorted(owner, last))
        tail = heads.slice(last)
        held = pa.RecordBatch.from_arrays(
            [_lists(np.zeros(len(at) - cut, np.int64), 1, (at if f.name == "at" else delta)[cut:]).cast(f.type) if f.name in ("at", "delta")
             else tail[f.name] for f in batch.schema], schema=batch.schema)
        if last:
            yield heads.slice(0, last), owner[:cut], at[:cut], delta[:cut]
    if held is not None:
        at, delta = held["at"].flatten().to_numpy(), held["delta"].flatten().to_numpy().astype(np.int64)
        yield held, np.zeros(len(at), np.int64), at, delta


def _event_rows(keys: Sequence[str], bin_size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads, owner, at, delta in whole_groups(batches, [*keys, "bin"]):
            rows = heads.select([*keys, "bin"]).take(pa.array(owner))
            start = rows["bin"].to_numpy() * bin_size + 1
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(start + at), pa.array(delta)], [*keys, "bin", "pos", "delta"])
    return run


def _piece_rows(keys: Sequence[str], bin_size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads, owner, at, delta in whole_groups(batches, [*keys, "bin"]):
            groups = np.arange(heads.num_rows)
            # Each bin begins with a piece, whether or not the depth changes there.
            owner, at, delta = np.concatenate([groups, owner]), np.concatenate([0 * groups, at]), np.concatenate([0 * groups, delta])
            order = np.lexsort((at, owner))
            owner, at, delta = owner[order], at[order], delta[order]
            total = np.cumsum(delta)
            first = np.searchsorted(owner, groups)
            depth = total - (total - delta)[first][owner]
            low = heads["bin"].to_numpy()[owner] * bin_size
            size = np.minimum(heads["length"].to_numpy()[owner] - low, bin_size)  # positions of the bin
            follows = np.concatenate([np.diff(owner) == 0, [False]])
            end = np.minimum(np.where(follows, np.concatenate([at[1:], [0]]), size), size)
            kept = end > at
            rows = heads.select([*keys, "bin"]).take(pa.array(owner[kept]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array((low + at + 1)[kept]), pa.array((low + end)[kept]), pa.array(depth[kept])],
                                             [*keys, "bin", "start", "stop", "depth"])
    return run


def _dealt(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return packed.repartition(*keys, "bin").sortWithinPartitions(*keys, "bin")


def added_events(packed: DataFrame, keys: Sequence[str], bin_size: int) -> DataFrame:
    """The changes of each group and position added up, one row each: keys, bin, pos, delta (never 0)."""
    return _dealt(packed, keys).mapInArrow(_event_rows(keys, bin_size), f"{_schema(packed, keys)}, bin long, pos long, delta long")


def depth_pieces(packed: DataFrame, keys: Sequence[str], bin_size: int) -> DataFrame:
    """Pieces of constant depth that cover each bin up to the contig's ``length``: keys, bin, start, stop, depth."""
    return _dealt(packed, keys).mapInArrow(_piece_rows(keys, bin_size), f"{_schema(packed, keys)}, bin long, start long, stop long, depth long")
