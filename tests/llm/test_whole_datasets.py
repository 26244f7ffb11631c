"""Exact duplicates, dataset digests and phrases against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from depthgauge.llm import frames
from depthgauge.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from depthgauge.llm.frames import BATCH, small_batches
from depthgauge.llm.manifest import dataset_manifest, document_digest, folded
from depthgauge.llm.phrases import collocations, tile_counts

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, kept string, tree string"


def made_documents(spark, n: int = 1600):
    rng = random.Random(7)
    texts = ["", None, "Ä ß", "ä ß", "same words", "SAME words", "x" * 3000 + "A", "x" * 3000 + "b", "X" * 3000 + "B", "y" * 70_000]
    rows = [(i, rng.choice(["hot", "hot", "hot", "b", None, ""]), rng.choice(["en", None]), rng.randrange(9),
             rng.choice(texts) if i % 3 else f"text {i}\n", "x", "y") for i in range(n)]
    rows += [(None, "b", None, None, "same words", None, None), (None, "lone", None, None, None, None, None), rows[5], rows[5]]
    return rows, spark.createDataFrame(rows, SCHEMA)


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(spark):
    rows, docs = made_documents(spark)
    groups = defaultdict(list)
    for r in rows:
        groups[lowered(r[4])].append(-1 if r[0] is None else r[0])
    found = exact_duplicates(docs, ["text"]).collect()
    assert len(found) == len(rows)
    kept = Counter()
    for r in found:
        ids = groups[lowered(r.carried.text)]
        assert (r.group_size, -1 if r.keep_id is None else r.keep_id) == (len(ids), max(ids))
        assert not r.kept or r.doc_id == r.keep_id
        kept[lowered(r.carried.text)] += r.kept
    assert set(kept) == set(groups) and set(kept.values()) == {1}
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_duplicates(docs.limit(0)).collect() == []


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the nodes and each one's siblings, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 3 * 3:k // 3 * 3 + 3]
            proofs[i] += run[:k % 3] + run[k % 3 + 1:]
            at[i] = k // 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def test_manifest(spark):
    rows, docs = made_documents(spark)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append((-1 if r[0] is None else r[0], sha(*map(part, r[:5]))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in sorted(sources[s])]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    want = Counter((doc_id, leaf, trees[s][0], root, sha(*proof, *upper[k])) for k, s in enumerate(order)
                   for (doc_id, leaf), proof in zip(sorted(sources[s]), trees[s][1], strict=True))
    changed = document_digest("doc_id", "source", "lang", "n_chars", F.replace("text", F.lit("\n"), F.lit("")))
    found = dataset_manifest(docs, carry=["text", changed.alias("changed")]).select(
        "*", folded("leaf").alias("same"), folded("carried.changed").alias("other")).collect()
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root,
                    sha(*(x for s in r.siblings for x in s))) for r in found) == want
    assert all(r.same == root and (r.other == root) == ("\n" not in (r.carried.text or "")) for r in found)


def test_manifests_of_few_rows(spark):
    _, docs = made_documents(spark)
    assert dataset_manifest(docs.limit(0)).collect() == []
    lone = dataset_manifest(docs.where("source = 'lone'")).collect()[0]
    assert lone.leaf == lone.subroot == lone.root and lone.siblings == []


def test_tile_counts():
    rng = np.random.default_rng(5)
    first, last = (rng.integers(0, 2500, 200_000) ** 2 // 2500 for _ in range(2))
    pairs, times = tile_counts(first.astype(np.int32), last.astype(np.int32))
    assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == Counter((first << 32 | last).tolist())
    assert [len(x) for x in tile_counts(np.zeros(0, np.int32), np.zeros(0, np.int32))] == [0, 0]


def test_rows_of_megabytes_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = spark.conf.get(BATCH)
    with small_batches(spark):
        rows = spark.range(0, 30, 1, 1).select(F.repeat(F.lit("x"), 3_000_000).alias("text"))
        assert max(r.n for r in rows.mapInArrow(sizes, "n long").collect()) <= 3
    assert spark.conf.get(BATCH) == before


def test_blocks_of_phrases_reach_tasks_in_small_batches(spark, monkeypatch):
    seen, write = [], frames.write_parquet
    monkeypatch.setattr(frames, "write_parquet", lambda df, *a, **kw: (seen.append(spark.conf.get(BATCH)), write(df, *a, **kw)))
    collocations(spark.createDataFrame([("en", "some words")], "lang string, text string"), least=1)
    assert "8m" in seen and seen[-1] != "8m"


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    times, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            times.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p for p, a in times.items() if len(p) > 2 and a >= least}
    inner = defaultdict(int)
    for lang, *p in often:
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                inner[(lang, *p[i:i + k])] = max(inner[(lang, *p[i:i + k])], times[(lang, *p)])
    found = defaultdict(list)
    for p in often:
        lang, a = p[0], times[p]
        cuts = [(1000 * a * n[lang] // (times[p[:k]] * times[(lang, *p[k:])]), k, times[p[:k]], times[(lang, *p[k:])]) for k in range(2, len(p))]
        score, _, left, right = min(cuts)
        if inner[p] < a:
            found[lang].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, i + 1, x[2].decode(), -x[1], x[3], x[4], n[lang], -x[0]) for lang, all_ in found.items() for i, x in enumerate(sorted(all_)[:top]))


def test_collocations(spark):
    rng = random.Random(9)
    common = [f"W{i}" for i in range(30)] + ["é", "É", "x\u00a0y", "%"]
    fixed = ["new York city", "on the other hand side", "a a a a a a", "once upon a time"]
    rows = []
    for i in range(900):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(common) for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for p in parts), i))
    rows += [(None, None, 0), ("en", "", 0), ("de", "lone words", 0), rows[3], ("fr", "once upon a time " * 40_000, 0)]
    docs = spark.createDataFrame(rows, "lang string, text string, rank int")
    got = sorted(map(tuple, collocations(docs, least=20, top=60).collect()))
    assert got == plain_collocations([r[:2] for r in rows], 20, 60)
    assert {r[0] for r in got} == {"en", "fr", "und"}
    assert collocations(docs.limit(0)).collect() == []
