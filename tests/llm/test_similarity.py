"""Near-duplicate documents and vectors against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from depthgauge.llm import embedding_dedup
from depthgauge.llm.components import components, local_components
from depthgauge.llm.embedding_dedup import link_embeddings
from depthgauge.llm.near_duplicates import DEPTH, forest_links, labels_and_sketches, near_duplicates
from depthgauge.llm.nearest_neighbours import nearest_neighbours


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(60), 60)
    links = [*zip(order[:40], order[1:40], strict=False), *zip(order[41:], order[42:], strict=False)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {x: min(part) for part in (order[:40], order[41:]) for x in part}


def test_document_links(spark):
    rng, texts = random.Random(4), []
    for _ in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(300)}"
            texts.append(" ".join(copy))
    base = [f"w{rng.randrange(300)}" for _ in range(150)]
    texts += [" ".join(w if k != i % 150 else f"x{i}" for k, w in enumerate(base)) for i in range(600)]  # more than one block
    texts += [*texts[:4], "", "a b", "a b", " "]
    sets = []
    for words in map(str.split, texts):
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5000, None, None), (0, texts[0], 1)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, copies int")).collect()}
    near = np.array([[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    least = local_components(len(texts), *np.nonzero(near))
    assert [found[i].n_links for i in range(len(texts))] == near.sum(1).tolist()
    assert [found[i].component_id for i in range(len(texts))] == least.tolist()
    assert found[5000].kept and found[5000].n_links == 0


def made_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 16))
    x[300:500] = x[:200] + rng.normal(size=(200, 16)) * 0.08
    x[500:560] = x[7]
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), i % 3 if i < 500 else 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, [1.0], 1), (1005, x[7].tolist(), None)]
    return x.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_vector_links(spark):
    x, vectors = made_vectors(spark)
    label = np.array([i % 3 if i < 500 else 1 for i in range(len(x))])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: r for r in link_embeddings(vectors).collect()}
    assert [found[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert [found[i].component_id for i in range(len(x))] == local_components(len(x), *np.nonzero(near)).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))
    assert link_embeddings(vectors.limit(0)).count() == 0


def test_vector_links_across_shelves(spark, monkeypatch):
    _, vectors = made_vectors(spark)
    whole = sorted(link_embeddings(vectors).collect())
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    groups = []

    def watched(members, asked, keys, *rest):
        groups.extend(r["count"] for side in (members, asked) for r in side.groupBy(*keys).count().collect())
        return meet(members, asked, keys, *rest)

    meet = embedding_dedup.meet
    monkeypatch.setattr(embedding_dedup, "meet", watched)
    assert sorted(link_embeddings(vectors).collect()) == whole
    assert len(groups) > 20 and max(groups) < 250  # the largest label has 567 different vectors


def test_nearest_vectors(spark):
    x, vectors = made_vectors(spark)
    x = np.vstack([x, x[7]])
    ids = np.array([*range(900), 1005])
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = (x * x[ids == query][0]).sum(1)
        scores[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -scores))[:20]]) & set(rows.vec_id))
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1)) and rows.score.is_monotonic_decreasing
    assert found.query_id.nunique() == 45 and hits >= 0.9 * 45 * 20
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def recall(spark, x: np.ndarray, asked: np.ndarray) -> float:
    """Share of the true 20 nearest that are found for the rows ``asked``."""
    rows = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))})
    vectors = spark.createDataFrame(rows)
    found = nearest_neighbours(vectors, vectors.where(F.col("vec_id").isin(asked.tolist()))).toPandas()
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -np.inf
    true = np.argpartition(-scores, 20, axis=1)[:, :20]
    return np.mean([len(set(t) & set(found.vec_id[found.query_id == q])) / 20 for q, t in zip(asked, true, strict=True)])


def unit_vectors(rng: np.random.Generator, n: int) -> np.ndarray:
    x = rng.normal(size=(n, 16))
    return x / np.linalg.norm(x, axis=1)[:, None]


def test_nearest_vectors_of_a_large_table(spark):
    assert recall(spark, unit_vectors(np.random.default_rng(5), 110_000), np.arange(0, 110_000, 1100)) >= 0.9


def test_nearest_vectors_beside_a_tight_group(spark):
    rng = np.random.default_rng(6)
    x = unit_vectors(rng, 6000)
    x[:2000] = x[0] + rng.normal(size=(2000, 16)) * 0.001
    assert recall(spark, x, np.arange(0, 6000, 60)[34:]) >= 0.9


def test_every_query_gets_all_its_neighbours(spark):
    x = np.random.default_rng(8).normal(size=(320, 16))
    x[:312] = x[0] + x[:312] * 0.001  # the other eight are far from everything
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for rows, n in ((vectors, 20), (vectors.where("vec_id >= 305"), 14)):
        found = nearest_neighbours(rows, rows).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(0 if n == 20 else 305, 320), n)


def test_documents_with_missing_or_repeated_ids(spark):
    base = [[f"{name}{i}" for i in range(100)] for name in "abc"]
    texts = [" ".join(words[:100 - cut]) for words in base for cut in (0, 1, 2)]
    rows = [(None, t) for t in [*texts[:6], texts[0]]] + [(7, texts[6]), (7, texts[7]), (8, texts[8]), (9, texts[3]), (None, None), (7, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).where("n_links > 0").collect()
    assert sorted(r.n_links for r in found) == [2] * 7 + [3] * 4
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and {(None, None), (7, "other")} < set(kept)
    assert sorted(t[0] for _, t in kept if t and t != "other") == ["a", "b", "c"]


def made_classes(spark, sets: list[np.ndarray], trees: int = 32):
    """Classes with the labels and sketches of sets of numbers, by plain random hashes."""
    hashes = np.random.default_rng(9).integers(0, 2**63, (trees * DEPTH, max(x.max() for x in sets) + 1)).astype(np.uint64)
    labels, sketches = labels_and_sketches(np.stack([hashes[:, x].min(axis=1) for x in sets], axis=1))
    rows = [(i, label.view(np.int64).tolist(), bytearray(sketch)) for i, (label, sketch) in enumerate(zip(labels, sketches, strict=True))]
    return spark.createDataFrame(rows, "class long, labels array<long>, sketch binary")


def test_pages_of_one_template_do_not_meet(spark):
    # Any two pages share half of all that they hold; the last two are near copies of the first two.
    pages = [np.append(np.arange(200), np.arange(100) + 200 + 100 * i) for i in range(700)]
    links = forest_links(made_classes(spark, [*pages, pages[0][5:], pages[1][5:]]), 0.8, 32, 0.9995).collect()
    assert {(r.a, r.b) for r in links} == {(700, 0), (701, 1)}


def test_links_at_the_threshold_are_met(spark):
    sets = [np.arange(90) + 200 * (i // 2) + 10 * (i % 2) for i in range(1000)]  # 80 of 100 in common
    links = forest_links(made_classes(spark, sets), 0.8, 32, 0.9995).distinct().collect()
    assert len(links) >= 498 and all(r.a == r.b + 1 and r.b % 2 == 0 for r in links)


def test_vectors_of_every_size_take_part(spark):
    rng = np.random.default_rng(12)
    rows = [(i, rng.normal(size=4 if i < 30 else 7).tolist(), 1) for i in range(50)]
    rows += [(100, rows[3][1], 1), (101, rows[40][1], 1), (102, rows[40][1], 1), (103, [1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(vectors).collect()}
    found = nearest_neighbours(vectors, vectors.where("vec_id in (3, 40, 103)"), k=40).collect()
    for own, size in ((3, 4), (40, 7), (103, 1)):
        x = dict(r[:2] for r in rows if len(r[1]) == size)
        cosine = {i: np.dot(v, x[own]) / np.linalg.norm(v) / np.linalg.norm(x[own]) for i, v in x.items() if i != own}
        assert links[own][0] == sum(c >= 0.93 for c in cosine.values())
        assert [r.vec_id for r in found if r.query_id == own] == sorted(cosine, key=lambda i: (-np.sum(np.multiply(x[i], x[own])), i))
    assert links[100][1] == links[3][1] and links[102][1] == links[40][1]
