"""Near-duplicate documents: a Jaccard join on word n-grams by a MinHash LSH forest with exact verification.

Every tree of the forest sorts documents by a label made of several MinHash values, so those that share a prefix of it are
one node.  Documents with equal n-grams are one class from the start.  Classes meet in the nodes of whole labels first; then
the prefixes get shorter, value by value, until the links met so far show that the wanted share of all links is found.
Classes that meet compare sketches, which tell pages of one template from near copies.  What these link forms clusters,
each of which compares the n-grams themselves, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.components import components, local_components
from depthgauge.llm.frames import discard, id_and_text, own_id, stored, text_blocks
from depthgauge.llm.words import mix, prefix_hash, range_hash, word_spans

DEPTH = 8  # values in a label, one byte each: a shift of the label shortens the prefix
SKETCH_BITS = 4  # of each value
PAIRS = 1 << 17  # sketches compared at a time
BLOCK = 512  # classes of a cluster that one task compares with as many others


def prefix_length(trees: int, similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of this similarity meets in some tree with probability ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def ngram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's word n-grams, end to end, and their offsets.  A shorter text is one n-gram."""
    starts, ends = word_spans(data, offsets)
    edges = np.searchsorted(starts, offsets)
    prefix = prefix_hash(range_hash(prefix_hash(data), starts, ends))
    words = np.diff(edges)
    grams = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), grams)
    first = edges[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams)
    found = range_hash(prefix, first, np.minimum(first + size, edges[1:][text]))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[:len(found)]
    return found[new], np.searchsorted(text[new], np.arange(len(words) + 1))


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``left`` has in common with each of ``right`` (numbers of sets)."""
    used = np.union1d(left, right)
    grams, rows = np.concatenate([sets[k] for k in used]), np.repeat(used, [len(sets[k]) for k in used])
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    rows, column = rows[times[column] > 1], column[times[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    place = np.full((2, len(sets)), -1)
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    total = np.zeros((len(left), len(right)), np.float32)
    width = 4096  # n-grams at a time
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [start, start + width]))
        has = [np.zeros((len(side), width), np.float32) for side in (left, right)]
        for k in (0, 1):
            at = place[k, rows[own]]
            has[k][at[at >= 0], column[own][at >= 0] - start] = 1
        total += has[0] @ has[1].T
    return total


def labels_and_sketches(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's labels (one number a tree) and sketch (bytes), from its MinHash values in rows, tree by tree."""
    values = mix(signature)
    places = np.arange(DEPTH, dtype=np.uint64)[::-1, None] * np.uint64(8)
    labels = (values.reshape(-1, DEPTH, values.shape[1]) >> np.uint64(56) << places).sum(axis=1, dtype=np.uint64)
    bits = (values & np.uint64(2**SKETCH_BITS - 1)).astype(np.uint8)
    return labels.T, np.ascontiguousarray((bits[::2] << SKETCH_BITS | bits[1::2]).T)


def whole_nodes(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows again, such that no node is split, and for each row where the rows of its node end."""
    def measured(table: pa.Table) -> tuple[int, np.ndarray]:
        key = np.stack([table[k].to_numpy() for k in keys])
        edges = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
        return int(edges[-1]), np.repeat(np.append(edges[1:], table.num_rows), np.diff(np.append(edges, table.num_rows)))

    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held else table
            last, ends = measured(table)  # the last node may go on in the next batch
            held = table.slice(last)
            if last:
                yield table.slice(0, last), ends[:last]
    if held:
        yield held, measured(held)[1]


def node_pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one node, some at a time; ``ends`` tells for each row where the rows of its node end."""
    later = ends - np.arange(len(ends)) - 1
    total, row = np.append(0, np.cumsum(later)), 0
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + PAIRS, "right")) - 1)
        left = np.repeat(np.arange(row, stop), later[row:stop])
        yield left, left + 1 + np.arange(len(left)) - (total[left] - total[row])
        row = stop


def forest_links(classes: DataFrame, similarity: float, trees: int, recall: float) -> DataFrame:
    """Links (``a``, ``b``) that join all classes whose sketches are near and that meet in the forest.

    ``classes`` has ``class``, ``labels`` and ``sketch``.  A link of similarity s is met in a tree with probability
    s**length, so each one met stands for a known number of links, found or not.  Nodes count by their documents, not by
    their pairs, lest large groups outvote small ones.  Where nothing is met, the length that serves the threshold ends it.
    """
    # Below this estimate a pair at the threshold falls with a probability of some millionths.
    least = similarity - 4.5 * np.sqrt((1 - similarity) * (similarity + 1 / SKETCH_BITS) / (trees * DEPTH))
    keys = ["tree", "node", "low", "high"]

    def compare(length: int):
        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, ends in whole_nodes(batches, keys):
                ids, members, block = (table[k].to_numpy() for k in ("class", "members", "block"))
                across = table["low"].to_numpy() != table["high"].to_numpy()
                sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
                for a, b in node_pairs(ends):
                    apart = ~across[a] | (block[a] != block[b])
                    a, b = a[apart], b[apart]
                    unlike = np.zeros(len(a), np.int64)
                    for word in sketch.T:
                        unlike += np.bitwise_count(word[a] ^ word[b])
                    like = 1 - 2 * unlike / (64 * sketch.shape[1])
                    near = like >= least
                    if not near.any():
                        continue
                    a, b, like = a[near], b[near], like[near]
                    chance = np.maximum(like, similarity) ** length
                    weight = (like >= similarity) / (chance * members[a])
                    root = local_components(len(ids), a, b)
                    moved = np.flatnonzero(root != np.arange(len(ids)))
                    sums = np.zeros((2, len(moved)))
                    sums[:, 0] = weight.sum(), (weight * (1 - (1 - chance) ** trees)).sum()
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]]), *map(pa.array, sums)],
                                                     names=["a", "b", "links", "met"])
        return meet

    leaves = classes.select("class", F.posexplode("labels").alias("tree", "label"))
    shortest = prefix_length(trees, similarity, recall)
    for length in range(DEPTH, shortest - 1, -1):
        placed = leaves.select("class", "tree", F.shiftrightunsigned("label", 8 * (DEPTH - length)).alias("node"))
        nodes = placed.groupBy("tree", "node").agg(F.count("*").alias("members")).where("members > 1")
        # A node of many blocks sends each class to every pair of blocks that its own is in.
        dealt = (placed.join(nodes, ["tree", "node"]).withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
                 .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
                 .join(classes.select("class", "sketch").hint("merge"), "class")
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select("tree", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "members", "class", "sketch"))
        links = stored(dealt.repartition(*keys).sortWithinPartitions(*keys)
                       .mapInArrow(compare(length), "a long, b long, links double, met double"), "met")
        total, met = links.agg(F.sum("links"), F.sum("met")).first()
        if length == shortest or total and met >= recall * total:
            return links.select("a", "b")
        discard(links)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5, trees: int = 32, recall: float = 0.9995) -> DataFrame:
    """For every document: ``n_links``, the others at or above the Jaccard ``similarity``, and ``component_id``.

    N-grams are ``size`` words as white space separates them, compared as sets.  ``class_id`` is the smallest id with
    the same set, ``component_id`` the smallest that links reach, and ``kept`` marks the one document that stays of each
    component.  Null and empty texts link with nothing.  Rows with equal ids and texts count as one document, which
    ``doc_id`` and ``text_key`` (a hash of the text) tell from others.  Null ids sort first; other columns are ignored.
    """
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    factors = np.random.default_rng(5).integers(1, 2**63, (2, trees * DEPTH)).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches, 1 << 20):
            grams, edges = ngram_sets(data, offsets, size)
            sizes = np.diff(edges)
            full = np.flatnonzero(sizes)
            signature = np.zeros((trees * DEPTH, len(sizes)), np.uint64)
            content = np.zeros(len(sizes), np.uint64)
            if len(full):
                for k in range(trees * DEPTH):
                    signature[k, full] = np.minimum.reduceat((grams ^ factors[0, k]) * factors[1, k], edges[full])
                content[full] = mix(np.add.reduceat(mix(grams), edges[full]))
            labels, sketches = labels_and_sketches(signature)
            lists = pa.ListArray.from_arrays(np.arange(0, labels.size + 1, trees, dtype=np.int32), labels.ravel().view(np.int64))
            sketches = pa.FixedSizeBinaryArray.from_buffers(pa.binary(sketches.shape[1]), len(sizes), [None, pa.py_buffer(sketches)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(content.view(np.int64)), pa.array(sizes), lists, sketches.cast(pa.binary())],
                names=["doc_id", "text_key", "content", "grams", "labels", "sketch"])

    signed = stored(texts.mapInArrow(sign, "doc_id long, text_key long, content long, grams long, labels array<long>, sketch binary"), "signatures")
    # Classes are numbered, as ids may be missing or repeat; the numbers hold because they are stored.
    classes = stored(signed.where("grams > 0").groupBy("content", "grams")
                     .agg(F.min(F.struct("doc_id", "text_key", "labels", "sketch")).alias("one"), F.countDistinct("doc_id", "text_key").alias("copies"))
                     .select(F.monotonically_increasing_id().alias("class"), F.struct("one.doc_id", "one.text_key").alias("first"),
                             "content", "grams", "copies", "one.labels", "one.sketch"), "classes")
    clusters = components(forest_links(classes, similarity, trees, recall))
    clusters = stored(clusters.select(F.col("id").alias("class"), F.col("component").alias("cluster")), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (clusters.join(blocks, "cluster").join(classes.select("class", "first.doc_id", "first.text_key", "copies"), "class")
             .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            grams, edges = ngram_sets(data, offsets, size)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in ("cluster", "class", "copies", "block", "blocks")],
                 pa.ListArray.from_arrays(edges.astype(np.int32), grams.view(np.int64))],
                names=["cluster", "class", "copies", "block", "blocks", "grams"])

    sets = texts.join(dealt.hint("merge"), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).select(
        "cluster", "class", "copies", "block", "blocks", "text").mapInArrow(
        gather, "cluster long, class long, copies long, block int, blocks int, grams array<long>")
    # A cluster of many blocks sends each class to every pair of blocks that its own is in.
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "class", "copies", "grams")

    def verify(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["class"].to_numpy(), return_index=True)
        table = table.take(first)
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        grams = [x.values.to_numpy().view(np.uint64) for x in table["grams"]]
        sizes = np.array([len(x) for x in grams])
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, a, b = np.zeros(len(ids), np.int64), left[:0], left[:0]
        if len(left) and len(right):
            shared = shared_counts(grams, left, right).astype(np.int64)
            near = shared >= similarity * (sizes[left][:, None] + sizes[right] - shared) - 1e-9
            near &= left[:, None] != right
            links[left] += near @ copies[right]
            if low != high:
                links[right] += near.T @ copies[left]
            i, j = np.nonzero(near)
            a, b = left[i], right[j]
        return pa.table({"id": ids, "links": links, "root": ids[local_components(len(ids), a, b)]})

    found = stored(met.groupBy("cluster", "low", "high").applyInArrow(verify, "id long, links long, root long"), "links")
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    joined = joined.select(F.col("id").alias("class"), "component").join(classes.select("class", "first"), "class")
    joined = joined.select("class", "component").join(joined.groupBy("component").agg(F.min("first").alias("least")), "component")
    outcome = (classes.select("class", "first", "content", "grams", "copies")
               .join(found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links")), "class", "left")
               .join(joined.select("class", "least"), "class", "left")
               .select("content", "grams", "copies", "links", "first", F.coalesce("least", "first").alias("least")))
    return signed.select("doc_id", "text_key", "content", "grams").join(outcome, ["content", "grams"], "left").select(
        own_id(), F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.struct("doc_id", "text_key") == F.col("least"), F.lit(True)).alias("kept"), "text_key")
