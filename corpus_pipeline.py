"""Prepares a document corpus for training in five stages, from filtering to packed sequences.

Each stage takes (spark, docs, data folder) and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.llm.frames import NO_ID, stored, table
from depthgauge.llm.near_duplicates import near_duplicates
from depthgauge.llm.packing import pack_documents
from depthgauge.llm.personal_data import mask_personal_data
from depthgauge.llm.suffix_dedup import remove_later_copies
from depthgauge.llm.tokens import tokenizer_file
from depthgauge.llm.toxicity import score_toxicity, train_toxicity


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that reach the toxicity threshold of their language.

    Missing and empty texts are scored as empty ones; equal rows are judged alike.
    """
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "lang", "text")  # no column can clash with a score
    return score_toxicity(rows, model).where(~F.col("is_toxic")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or one without an id.

    Of rows with equal ids and texts, one stays; a missing text equals an empty one.
    """
    keys = ["doc_id", "text_key"]
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    kept = near_duplicates(docs).where("kept").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text_key")
    return rows.join(kept.hint("merge"), keys, "left_semi").dropDuplicates(keys).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the later copies of passages of at least 200 bytes."""
    return _recounted(remove_later_copies(docs))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return _recounted(mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens.

    A missing or empty text takes one token, its end mark; each of several equal rows has a place.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order on ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
