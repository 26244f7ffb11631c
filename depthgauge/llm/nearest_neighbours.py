"""Approximate nearest neighbours by largest inner product, through multiprobe p-stable hashing.

Vectors are scaled and get one more coordinate, so that the largest inner product is the smallest Euclidean distance.
A table cuts space into cells by several random projections.  A query visits the cells around its own in the order of
the estimated chance to hold a neighbour, until the chances add up to the wanted success.  Candidates of all tables are
merged and ranked by the exact product of the original vectors.  How far neighbours are is measured on some queries.
A query that meets too few candidates is compared with all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthgauge.llm.frames import stored
from depthgauge.llm.vectors import SLICE, by_size, matrix, meet, usable

NEIGHBOURS = "query_id long, rank int, vec_id long, score double"
MEASURED = 200  # queries that are compared with every vector to learn how far neighbours are


def below(x: np.ndarray) -> np.ndarray:
    """The chance that a standard normal value is less than each x."""
    return np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in x.ravel()]).reshape(x.shape)


class StableHash:
    """Random projections of one table, cut into cells about twice as wide as a neighbour is far."""

    def __init__(self, dims: int, bits: int, longest: float, distance: float, seed: int):
        rng = np.random.default_rng(seed)
        self.longest, self.distance, self.width = longest, distance, 2 * distance
        self.directions = rng.normal(size=(dims + 1, bits))
        self.shift = rng.uniform(0, self.width, bits)
        self.steps = np.array(list(product((-1, 0, 1), repeat=bits)))

    def place(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Projections in cells: the whole part numbers the cell."""
        scale = np.linalg.norm(x, axis=1) if query else np.full(len(x), self.longest)
        x = x / scale[:, None]
        last = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))
        return (np.column_stack([x, last]) @ self.directions + self.shift) / self.width

    @staticmethod
    def key(cells: np.ndarray) -> np.ndarray:
        """One number for the cells of all projections."""
        return ((cells.astype(np.int64) + 512) << (10 * np.arange(cells.shape[-1]))).sum(-1)

    def visits(self, x: np.ndarray, success: float) -> tuple[np.ndarray, np.ndarray]:
        """The row of each query and the keys of the cells it visits."""
        at = self.place(x, query=True)
        inside = at - np.floor(at)
        spread = self.distance / self.width
        # The neighbour's projection differs by a normal amount: its chance to fall in the cell below, the same, above.
        low, high = (below(side / spread) for side in (-inside, 1 - inside))
        chances = np.stack([low, high - low, 1 - high])
        total = np.prod([chances[self.steps[:, k] + 1, :, k] for k in range(at.shape[1])], axis=0).T  # query, step
        order = np.argsort(-total, axis=1)
        before = np.cumsum(np.take_along_axis(total, order, 1), 1) - np.take_along_axis(total, order, 1)
        row, rank = np.nonzero(before < success)
        return row, self.key(np.floor(at)[row] + self.steps[order[row, rank]])


def least_scores(members: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest product of each query with all members but itself, or the least if there are fewer."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((len(ids), k), -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                scores = queries @ matrix(part["embedding"]).T
                scores[ids[:, None] == part["id"].to_numpy()] = -np.inf
                top = np.partition(np.hstack([top, scores]), -k, axis=1)[:, -k:]
        query, place = np.nonzero(top > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(top[query, place])], names=["query", "score"])

    first = Window.partitionBy("query").orderBy(F.desc("score"))
    found = (members.mapInArrow(best, "query long, score double").withColumn("rank", F.row_number().over(first))
             .where(F.col("rank") <= k).groupBy("query").agg(F.min("score").alias("score")).toArrow())
    return found["score"].to_numpy()


def neighbours_of_size(members: DataFrame, asked: DataFrame, n: int, k: int, tables: int, success: float) -> DataFrame:
    """``nearest_neighbours`` for ``n`` vectors of one size, with columns ``id`` and ``embedding``."""
    longest = members.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))).first()[0]
    longest = math.sqrt(longest) * (1 + 1e-12)
    bits = min(6, max(4, round(math.log(n / 2000 + 1, 3))))
    some = asked.orderBy(F.xxhash64("id", "embedding")).limit(MEASURED).toArrow()
    x = matrix(some["embedding"])
    scores = least_scores(members, some["id"].to_numpy(), x / np.linalg.norm(x, axis=1)[:, None], k)
    # Nearly all queries have their neighbours within this distance, also if most lie in a tight group.
    distance = max(float(np.quantile(np.sqrt(np.maximum(0, 2 - 2 * scores / longest)), 0.95)) if len(scores) else 0, 0.05)
    hashes = [StableHash(x.shape[1], bits, longest, distance, seed) for seed in range(tables)]

    def rows(batch: pa.RecordBatch, table: int, row: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        found = batch.take(pa.array(row))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(row), table, np.int32)), pa.array(keys), *found.columns],
                                          names=["table", "cell", "id", "embedding"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, cells in enumerate(hashes if batch.num_rows else []):
                yield rows(batch, table, np.arange(batch.num_rows), cells.key(np.floor(cells.place(matrix(batch["embedding"]), False))))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for table, cells in enumerate(hashes):
                    yield rows(part, table, *cells.visits(matrix(part["embedding"]), success))

    def rank(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not (len(asked) and len(found)):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, x = matrix(asked["embedding"]), matrix(found["embedding"])
        query, ids, out = asked["id"].to_numpy(), found["id"].to_numpy(), []
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], x[order]
        scores = q @ x.T
        scores[query[:, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
        for i, limit in enumerate(least):
            near = np.flatnonzero((scores[i] >= limit - 1e-9 * (1 + abs(limit))) & (scores[i] > -np.inf)) if limit > -np.inf else np.flatnonzero(scores[i] > -np.inf)
            exact = (x[near] * q[i]).sum(1)  # added up in one order everywhere, so that equal vectors tie
            best = np.argsort(-exact, kind="stable")[:k]
            out.append((np.full(len(best), query[i]), ids[near[best]], exact[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    def best(found: DataFrame) -> DataFrame:
        first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    schema, result = "table int, cell long, id long, embedding array<double>", "query_id long, vec_id long, score double"
    found = stored(best(meet(members.mapInArrow(index, schema), asked.mapInArrow(probe, schema), ["table", "cell"], rank, result)), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti"), "short")
    if short.isEmpty():
        return found
    slices = -(-n // SLICE)
    dealt = members.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
    everywhere = short.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    rest = everywhere.groupBy("slice").cogroup(dealt.groupBy("slice")).applyInArrow(rank, result)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(found.columns).union(best(rest))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, success: float = 0.85) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; a query isn't its own neighbour.  ``success`` is the chance to find a
    neighbour at the typical distance in one table.  Every query gets ``k`` rows, or all other vectors of its size if there
    are fewer.  Ties go to the smaller id, repeated rows count once.  Vectors that are null, zero or not finite take no
    part, nor do null ids; other columns are ignored.
    """
    members = usable(vectors, "vec_id").withColumnRenamed("vec_id", "id")
    asked = usable(queries, "vec_id").withColumnRenamed("vec_id", "id")
    having = dict(by_size(members))
    parts = [neighbours_of_size(*(x.where(F.size("embedding") == size) for x in (members, asked)), having[size], k, tables, success)
             for size, _ in by_size(asked) if size in having]
    return reduce(DataFrame.union, parts) if parts else vectors.sparkSession.createDataFrame([], NEIGHBOURS)
