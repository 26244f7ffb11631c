"""Near-duplicate embeddings within a label, by product quantisation.

A coarse quantiser assigns every vector to the inverted list of its nearest centroid, where a code of a few bytes tells
the residual in each subspace.  A query visits every list that can hold a vector within the wanted distance, which the
planes between centroids decide.  There tables of inner products by subspace and code give its distance to every code;
together with the known error of each code this rules out nearly all members, and the exact cosine decides on the rest.

Neighbouring lists of a label share a shelf of about ``BLOCK`` vectors, and a query is sent to a shelf once, however many of
its lists it visits.  Queries are dealt to parts of about the same size.  So a task holds one shelf and one part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.components import components, local_components
from depthgauge.llm.frames import stored
from depthgauge.llm.vectors import by_size, matrix, meet, sample, usable

FITTED = 16_384  # vectors that the quantisers are fitted to
BLOCK = 8192  # vectors of a label on one shelf, and queries that a task compares with them
PAIRS = 16_384  # exact cosines taken at once
LINKS = "id long, links long, root long"


def squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centres."""
    return np.maximum(0, (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1))


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``k`` groups of rows; a group that runs empty keeps its centre."""
    centres = x[np.random.default_rng(3).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = squared(x, centres).argmin(1)
        order = np.argsort(own, kind="stable")
        groups, first = np.unique(own[order], return_index=True)
        centres[groups] = np.add.reduceat(x[order], first, axis=0) / np.diff(np.append(first, len(x)))[:, None]
    return centres


class ProductQuantiser:
    """Coarse centroids and the code books of the residuals' subspaces."""

    def __init__(self, x: np.ndarray, lists: int, parts: int = 8, codes: int = 256):
        self.centroids = k_means(x, lists)
        rest = x - self.centroids[squared(x, self.centroids).argmin(1)]
        self.parts = np.array_split(np.arange(x.shape[1]), min(parts, x.shape[1]))
        self.books = [k_means(rest[:, p], codes) for p in self.parts]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List and codes of each vector."""
        own = squared(x, self.centroids).argmin(1)
        rest = x - self.centroids[own]
        codes = [squared(rest[:, p], book).argmin(1) for p, book in zip(self.parts, self.books, strict=True)]
        return own, np.stack(codes, 1).astype(np.uint8)

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The vectors that lists and codes stand for."""
        return self.centroids[lists] + np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], 1)

    def probes(self, x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of every list that can hold a vector within ``radius`` of the row.

        Such a vector is nearer to its own centroid than to the row's, so the row is at most ``radius`` before the plane
        between the two.
        """
        d = squared(x, self.centroids)
        own = d.argmin(1)
        between = np.sqrt(squared(self.centroids, self.centroids))[own]
        return np.nonzero(d - d[np.arange(len(x)), own][:, None] <= 2 * between * radius + 1e-9)

    def tables(self, x: np.ndarray) -> list[np.ndarray]:
        """Inner products of every centroid, and of every code of each subspace, with the queries."""
        pairs = [(self.centroids, x), *((book, x[:, p]) for p, book in zip(self.parts, self.books, strict=True))]
        return [(own @ asked.T).astype(np.float32) for own, asked in pairs]


def products(tables: list[np.ndarray], lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Inner products of coded members (rows) with the queries of ``tables``, by lookup."""
    total = tables[0][lists]
    for k, by_code in enumerate(tables[1:]):
        total += by_code[codes[:, k]]
    return total


def links_of_size(classes: DataFrame, n: int, cosine: float) -> DataFrame:
    """The number of links of each of ``n`` different vectors of one size, and a ``root`` for those that some links join."""
    radius = math.sqrt(2 - 2 * cosine) + 1e-9
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    lists = min(256, max(1, int(math.sqrt(n) / 6)))
    fitted = ProductQuantiser(unit(sample(classes, FITTED)), lists)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            own, codes = fitted.encode(unit(matrix(batch["embedding"])))
            shelf = own * batch["blocks"].to_numpy() // lists
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shelf), pa.array(own.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary())],
                                             names=[*batch.schema.names, "shelf", "list", "codes"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            row, visited = fitted.probes(unit(matrix(batch["embedding"])), radius)
            shelf, row = np.divmod(np.unique(visited * batch["blocks"].to_numpy()[row] // lists * batch.num_rows + row), batch.num_rows)
            for start, end in zip(first := np.unique(shelf, return_index=True)[1], [*first[1:], len(shelf)], strict=True):
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row[start:end])).columns, pa.array(shelf[start:end])],
                                                 names=[*batch.schema.names, "shelf"])

    def compare(asked: pa.Table, members: pa.Table) -> pa.Table:
        edges = []
        if len(asked) and len(members):
            x, y = unit(matrix(members["embedding"])), unit(matrix(asked["embedding"]))
            codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(len(x), -1)
            own_list, copies = members["list"].to_numpy(), members["copies"].to_numpy()
            ids, own, total = members["id"].to_numpy(), asked["id"].to_numpy(), np.zeros(len(y), np.int64)
            coded = fitted.decode(own_list, codes)
            # The least product with a code at which its vector can lie within the radius; the tables are exact to 1e-6.
            least = (1 + (coded * coded).sum(1) - (radius + np.linalg.norm(x - coded, axis=1)) ** 2) / 2 - 1e-5
            order = np.argsort(squared(y, fitted.centroids).argmin(1), kind="stable")  # neighbours visit the same lists
            for queries in np.split(order, range(256, len(y), 256)):
                tables = fitted.tables(y[queries])
                visited = np.flatnonzero(np.isin(own_list, fitted.probes(y[queries], radius)[1]))
                for some in np.split(visited, range(1024, len(visited), 1024)):
                    j, i = np.nonzero(products(tables, own_list[some], codes[some]) >= least[some][:, None])
                    near = [(y[queries[i[k:k + PAIRS]]] * x[some[j[k:k + PAIRS]]]).sum(1) >= cosine for k in range(0, len(i), PAIRS)]
                    near = np.flatnonzero(np.concatenate([[], *near]).astype(bool) & (own[queries[i]] != ids[some[j]]))
                    if len(near):
                        i, j = i[near], j[near]
                        total[queries] += np.bincount(i, copies[some[j]], len(queries)).astype(np.int64)
                        # A few links that join the same vectors stand for all of them.
                        nodes = np.concatenate([own[queries], ids[some]])
                        root = local_components(len(nodes), i, j + len(queries))
                        met = np.union1d(i, j + len(queries))
                        edges.append((nodes[met], nodes[root[met]]))
        if not edges:
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        a, b = (np.concatenate(e) for e in zip(*edges, strict=True))
        nodes = np.union1d(a, b)
        root = nodes[local_components(len(nodes), np.searchsorted(nodes, a), np.searchsorted(nodes, b))]
        number = np.zeros(len(nodes), np.int64)
        number[np.searchsorted(nodes, own[total > 0])] = total[total > 0]
        return pa.table({"id": nodes, "links": number, "root": root})

    blocks = classes.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sent = classes.join(blocks, "label").select(F.col("label").cast("string").alias("label"), "id", "copies", "embedding", "blocks")
    schema = "label string, id long, copies long, embedding array<double>, blocks long, shelf long"
    members = stored(sent.mapInArrow(index, f"{schema}, list int, codes binary"), "index")
    members = members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asked = sent.mapInArrow(probe, schema).withColumn("part", F.pmod(F.xxhash64("id"), "blocks"))
    return meet(members, asked, ["label", "shelf", "part"], compare, LINKS, 2 * BLOCK)


def link_embeddings(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """For every vector: ``n_links``, the others of its label at or above ``cosine``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links reach; its row is the one kept.  No link is missed: the lists visited
    and the members ruled out follow from distances that hold for any data.  Equal vectors are compared once.  Null
    labels link with nothing, nor do vectors that are null, zero or not finite, or vectors of
    different sizes.  Rows with equal ids
    count as one vector; other columns are ignored.
    """
    keys = ["label", "key", "other_key"]
    hashes = {"key": F.xxhash64("embedding"), "other_key": F.xxhash64(F.lit(1), "embedding")}
    rows = stored(usable(vectors, "vec_id", "label").where(F.col("label").isNotNull()).withColumns(hashes), "vectors")
    classes = stored(rows.groupBy(*keys).agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies"),
                                             F.first("embedding").alias("embedding")), "classes")
    parts = [links_of_size(classes.where(F.size("embedding") == size), n, cosine) for size, n in by_size(classes)]
    found = stored(reduce(DataFrame.union, parts) if parts else vectors.sparkSession.createDataFrame([], LINKS), "links")
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    outcome = (classes.drop("embedding").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(joined, "id", "left")
               .select(*keys, F.coalesce("component", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    linked = rows.select("vec_id", *keys).join(outcome, keys).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
