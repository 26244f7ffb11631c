"""The corpus operators applied to whole tables of a data folder: functions of (spark, folder) that return one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.llm.byte_bpe import decode_ids, encode_texts
from depthgauge.llm.embedding_dedup import link_embeddings
from depthgauge.llm.exact_dedup import exact_duplicates, normalised
from depthgauge.llm.frames import table
from depthgauge.llm.grammar import read_token_files, write_token_files
from depthgauge.llm.near_duplicates import near_duplicates
from depthgauge.llm.nearest_neighbours import nearest_neighbours
from depthgauge.llm.packing import pack_documents
from depthgauge.llm.personal_data import personal_spans
from depthgauge.llm.phrases import collocations
from depthgauge.llm.suffix_dedup import find_repeated_bytes
from depthgauge.llm.tokens import tokenizer_file
from depthgauge.llm.toxicity import held_out, score_toxicity, train_toxicity
from depthgauge.llm.window_dedup import remove_repeated_windows
from depthgauge.session import work_dir


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted to the labels that aren't held out."""
    docs = table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, train_toxicity(docs, table(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "is_toxic")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those of the four basic kinds."""
    found = personal_spans(table(spark, sf_dir, "documents"))
    basic = ("email", "ip", "card", "phone")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"), joined("spans").alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur more than once."""
    return find_repeated_bytes(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as grammar-compressed token files and read back."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the 50-word windows that an earlier document has."""
    return remove_repeated_windows(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def byte_level_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return decode_ids(encode_texts(table(spark, sf_dir, "documents"), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of documents that share four fifths of their five-word n-grams."""
    return near_duplicates(table(spark, sf_dir, "documents")).drop("text_key")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of at least 0.93."""
    return link_embeddings(table(spark, sf_dir, "embeddings"))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z, with a digest of each text."""
    found = exact_duplicates(table(spark, sf_dir, "documents"), [F.sha2(normalised(), 256).alias("text_sha256")])
    return found.select("doc_id", "keep_id", "group_size", "kept", "carried.text_sha256")


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most prefer each other's company."""
    return collocations(table(spark, sf_dir, "documents"))
