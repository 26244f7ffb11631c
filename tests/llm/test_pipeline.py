"""The whole pipeline on documents with repeated rows, missing texts and clashing columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumns(
        {"is_toxic": F.lit("mine"), "toxicity": F.lit(7), "kept_id": F.lit(1), "row": F.lit("r")})
    twice = "A plain report about the harvest, number {} of the season: " + " ".join(f"field{i} gave {i * 7} sacks" for i in range(60))
    made = spark.createDataFrame([(900_001, twice.format(1)), (900_001, twice.format(1)), (900_002, None), (900_002, None), (None, "no id here"),
                                  (None, "no id here"), (900_003, "")], "doc_id long, text string")
    spark_docs = docs.unionByName(made, allowMissingColumns=True)
    spark_docs.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    got = {}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), name)
        got[name] = docs
        if name != "packing":
            assert docs.columns == columns
    assert {r.is_toxic for r in got["toxicity"].select("is_toxic").distinct().collect()} == {"mine", None}
    left = got["repeated_passages"].where("doc_id = 900001").collect()
    assert [r.text for r in left] == [twice.format(1)]  # one of two deliveries stays, and stays whole
    ids = Counter(r.doc_id for r in got["personal_data"].select("doc_id").collect())
    assert max(ids.values()) == 1 and {900_001, 900_002, 900_003, None} <= set(ids)
    assert {r.doc_id for r in got["packing"].select("doc_id").distinct().collect()} == set(ids)
