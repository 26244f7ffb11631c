"""Repeated passages against brute force, on small made-up texts with overlaps, periods, copies and odd rows."""

from __future__ import annotations

import random

import pytest

from depthgauge.llm import repeats
from depthgauge.llm.suffix_dedup import find_repeated_bytes, remove_later_copies
from depthgauge.llm.window_dedup import remove_repeated_windows

WORDS = ["the", "aé", "cat", "sat", "on", "mat", "dog", "x", "yy", "of"]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared = [words(60) for _ in range(5)]
    made = [words(rng.randint(0, 80)) + rng.choice(shared)[rng.randint(0, 60):] + words(rng.randint(0, 30)) + rng.choice(shared)
            for _ in range(40)]
    return [*made, "a" * 900, "a" * 300, "ab" * 200, "", "x", *made[:5], *[made[0]] * 4]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(1000, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, removed string")


@pytest.fixture(params=["few variants", "crowded anchors"])
def crowded(request, monkeypatch):
    """Runs a test as it is, and again with every anchor of more than two variants taken as crowded."""
    if request.param == "crowded anchors":
        monkeypatch.setattr(repeats, "CROWDED", 2)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("length", [64, 200])
def test_bytes(docs, texts, length, keep_first, crowded):
    data, seen = [t.encode() for t in texts], {}
    for i, t in enumerate(data):
        for p in range(len(t) - length + 1):
            seen.setdefault(t[p:p + length], []).append((i, p))
    found = {r.doc_id: bytes(r.kept) for r in find_repeated_bytes(docs, length, keep_first).collect()}
    for i, t in enumerate(data):
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            places = seen[t[p:p + length]]
            if len(places) > 1 and not (keep_first and places[0] == (i, p)):
                gone[p:p + length] = [True] * length
        assert found[i] == bytes(b for b, g in zip(t, gone, strict=True) if not g)
    assert found[1000] == b""


@pytest.mark.parametrize("length", [5, 50])
def test_words(docs, texts, length, crowded):
    split, first = [t.encode().split() for t in texts], {}
    for i, words in enumerate(split):
        for p in range(len(words) - length + 1):
            first.setdefault(tuple(words[p:p + length]), i)
    found = {r.doc_id: r.kept for r in remove_repeated_windows(docs, length).collect()}
    for i, words in enumerate(split):
        gone = [False] * len(words)
        for p in range(len(words) - length + 1):
            if first[tuple(words[p:p + length])] < i:
                gone[p:p + length] = [True] * length
        assert found[i] == b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()


def test_other_columns_stay_and_tables_may_be_empty(docs):
    cut = remove_later_copies(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert cut.where("doc_id = 1000 and text is null").count() == 1
    assert remove_later_copies(docs.limit(0)).count() == 0
    assert remove_repeated_windows(docs.limit(0)).count() == 0
