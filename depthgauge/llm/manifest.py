"""A Merkle tree over a dataset: one digest for each document, each source and the whole, with a short proof per document.

The leaves of a source, in order of their ids, are cut into aligned blocks of 243.  A block keeps each level of its part
of the tree as one string of hexadecimal digests.  Cutting that string every three digests gives what the next level
hashes, and what stands beside a digest in its cut is the proof's segment for that level.  The blocks' roots are leaves
of the same kind one tier higher, until a source has one root; the sources' roots form the last tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.frames import stored
from depthgauge.operators.ranking import numbered

DEPTH = 5
BLOCK = 3**DEPTH
SIBLINGS = "array<struct<before: string, after: string>>"

# A block with room left is the only one of its source, which ends where one digest is left; any other climbs all levels.
LEVELS = f"""
aggregate(sequence(1, {DEPTH}), cast(array(digests) as array<binary>), (levels, i) ->
  if(block = 0 and size(members) < {BLOCK} and octet_length(element_at(levels, -1)) = 64, levels,
     cast(array_append(levels, cast(array_join(transform(
       sequence(0, (octet_length(element_at(levels, -1)) - 1) div 192),
       cut -> sha2(substring(element_at(levels, -1), int(192 * cut + 1), 192), 256)), '') as binary)) as array<binary>)))
"""
PROOF = f"""
cast(if(size(levels) = 1, array(), transform(sequence(0, size(levels) - 2), i -> named_struct(
  'before', string(substring(levels[i], int(192 * (at div int(pow(3, i + 1))) + 1), int(64 * (at div int(pow(3, i)) % 3)))),
  'after', string(substring(levels[i], int(64 * (at div int(pow(3, i)) + 1) + 1), int(64 * (2 - at div int(pow(3, i)) % 3))))))) as {SIBLINGS})
"""


def document_digest(*fields: Column | str) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or as a dash where it is missing."""
    def part(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))
    return F.sha2(F.concat(*map(part, fields)), 256)


def folded(digest: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root that a document's digest leads to along its proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(siblings, start, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def _climb(nodes: DataFrame) -> DataFrame:
    """Blocks of the nodes (``tree``, ``place`` from 1, ``digest``, ``own``) with their levels, and what lies above them.

    Columns: tree, block, members, levels, above (the siblings above the block's root) and top (the root of the tree).
    """
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "own")))
    blocks = nodes.groupBy("tree", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("digests", F.array_join("members.digest", "").cast("binary"))
    blocks = stored(blocks.select("tree", "block", "members", F.expr(LEVELS).alias("levels")), "manifest_blocks")
    root = F.element_at("levels", -1).cast("string")
    if blocks.where("block > 0").isEmpty():
        return blocks.select("*", F.array().cast(SIBLINGS).alias("above"), root.alias("top"))
    upper = _leaves(_climb(blocks.select("tree", (F.col("block") + 1).alias("place"), root.alias("digest"), F.lit(0).alias("own"))))
    return blocks.join(upper.select("tree", (F.col("place") - 1).alias("block"), F.col("siblings").alias("above"), "top"), ["tree", "block"])


def _leaves(blocks: DataFrame) -> DataFrame:
    """The nodes of blocks with all their ``siblings`` up to the root of their tree."""
    each = blocks.select("tree", "levels", "above", "top", F.posexplode("members").alias("at", "member"))
    return each.select("tree", "member.*", F.concat(F.expr(PROOF), "above").alias("siblings"), "top")


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     carry: Sequence[Column | str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``siblings``, ``carried``.

    Leaves ascend by ``doc_id`` (missing first) and, where ids are repeated, by their digest, so the root depends on the
    rows alone.  A missing source is a source of its own, before all others.  ``siblings`` holds, level by level, the
    digests before and after the own one.  ``carried`` is a struct of the columns of ``docs`` asked for in ``carry``.
    An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))  # orders a missing source first
    leaves = stored(docs.select(tree.alias("tree"), document_digest(*fields).alias("digest"), F.struct(
        F.col("doc_id"), F.struct(*(carry or [F.lit(None).alias("nothing")])).alias("carried")).alias("own")), "manifest_leaves")
    blocks = _climb(numbered(leaves, ["tree"], ["own.doc_id", "digest"], "place"))
    sources = numbered(blocks.where("block = 0").select("tree", "top"), [], ["tree"], "place")
    roots = _leaves(_climb(sources.select(F.lit("").alias("tree"), "place", F.col("top").alias("digest"), F.col("tree").alias("own"))))
    last = roots.select(F.col("own").alias("tree"), F.col("siblings").alias("last"), F.col("top").alias("root"))
    return _leaves(blocks).join(last, "tree").select(
        "own.doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("siblings", "last").alias("siblings"), "own.carried")
