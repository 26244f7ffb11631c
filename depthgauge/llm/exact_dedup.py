"""Exact deduplication by progressive refinement: texts are told apart by the cheapest property that can do it.

1. Documents are counted by the length of their text.
2. Those that share a length are counted by length and a hash of the text's beginning.
3. Only those that share this too have their whole text hashed, and equal hashes make a group.

Which lengths and beginnings are shared is kept in bitmaps of a fixed size, so no text is ever shuffled.  Two keys may
share a bit; that costs the reading of a text but changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.frames import stored

#: Bits over all bitmaps of a step: 4 MB.
BITS = 1 << 25
#: Characters of the text's beginning that the second step hashes.
PREFIX = 256
#: A group with more than one row in this many is joined by broadcast, which thus sends at most as many groups.
HEAVY = 1000


def normalised(text: Column | str = "text") -> Column:
    """The text as it is compared: A-Z in lower case, missing text as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def _slot(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITS)) + 1


def _shared(docs: DataFrame, *key: Column) -> DataFrame:
    """Bitmaps (bucket, bits) of the keys that more than one document has."""
    names = [f"k{i}" for i in range(len(key))]
    keys = docs.select(*[k.alias(n) for k, n in zip(key, names, strict=True)]).groupBy(*names).count().where("count > 1")
    slots = keys.select(_slot(*map(F.col, names)).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def _marked(docs: DataFrame, bitmaps: DataFrame, name: str, *key: Column) -> DataFrame:
    """``docs`` with ``name``: whether the bit of the key is set."""
    slot = _slot(*key)
    marked = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return marked.withColumn(name, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bits")


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Rows with their group's columns; a group that holds a large share of all rows never meets in one task."""
    heavy = groups.where(F.col("group_size") * HEAVY > total)
    rows = rows.join(F.broadcast(heavy), "full_hash", "left")
    settled = F.col("full_hash").isNull() | F.col("group_size").isNotNull()
    rest = rows.where(~settled).select(*[c for c in rows.columns if c not in ("winner", "group_size")])
    return rows.where(settled).unionByName(rest.join(groups.where(F.col("group_size") * HEAVY <= total), "full_hash", "left"))


def exact_duplicates(docs: DataFrame, carry: Sequence[Column | str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carried``.

    Texts are equal if they differ at most in the case of A-Z; missing texts count as empty and so equal each other.  Of
    a group, the row with the largest ``doc_id`` stays (``keep_id``), a missing id being the smallest; if that id is
    repeated in the group, one of its rows.  ``carried`` is a struct of the columns of ``docs`` asked for in ``carry``.
    """
    text, length = F.coalesce("_text", F.lit("")), F.octet_length(F.coalesce("_text", F.lit("")))
    start = F.xxhash64(normalised(F.substring(text, 1, PREFIX)))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("_text"),
                       F.struct(*(carry or [F.lit(None).alias("nothing")])).alias("carried"))
    alike = _marked(docs, _shared(docs, length), "same_length", length).where("same_length")
    found = _marked(docs, _shared(alike, length, start), "same_start", length, start)
    rows = stored(found.select("doc_id", "carried", F.monotonically_increasing_id().alias("row"),
                               F.when(F.col("same_start"), F.sha2(normalised("_text"), 256)).alias("full_hash")), "exact_rows")
    groups = rows.where("full_hash IS NOT NULL").groupBy("full_hash").agg(
        F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")).where("group_size > 1")
    out = _with_groups(rows, groups, rows.count())
    single = F.col("group_size").isNull()
    return out.select("doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("winner.doc_id")).alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      (single | (F.col("row") == F.col("winner.row"))).alias("kept"), "carried")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``exact_duplicates`` keeps."""
    return exact_duplicates(docs, docs.columns).where("kept").select("carried.*")
