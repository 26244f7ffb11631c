"""Tokens, packing, token files, personal data and toxicity on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from depthgauge.llm.byte_bpe import PATTERN, decode_ids, encode_texts, read_ranks
from depthgauge.llm.grammar import Shard, compress, expansion_lengths, read_token_files, write_token_files
from depthgauge.llm.packing import pack_documents, plan_sequences
from depthgauge.llm.personal_data import find_spans, mask_personal_data, personal_spans
from depthgauge.llm.tokens import tokenizer_file
from depthgauge.llm.toxicity import TextCNN, score_toxicity, train_toxicity

# Two words whose polynomial hashes agree (the Thue-Morse word and its complement).
ALIKE = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in (0, 1)]
TEXTS = ["Hello, World!  it's\n\n fine", "", " ", "x\xa0\n b　 c", "é" * 300, "word " * 3000, "tab\t \x1c z 'll", "Hello, World!", None, *ALIKE]
SCHEMA = "doc_id long, text string, ids string, piece string"


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)] + [(None, "no id", None, None)], SCHEMA)


def expected_ids() -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = [*enumerate(TEXTS), (None, "no id")]
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}


def test_packing_fills_sequences_without_gaps(spark):
    rows = pack_documents(frame(spark), tokenizer_file("word_bpe_49k.json")).collect()
    sequences, ids = defaultdict(list), expected_ids()
    for r in rows:
        own = np.array([*ids[r.doc_id], 0], "<u4")[r.start:r.start + r.length]
        assert len(own) == r.length and zlib.crc32(own) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert sum(r.length for r in rows) == sum(len(x) + 1 for x in ids.values())
    assert pack_documents(frame(spark).limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_plan_places_every_piece_once():
    histogram = {2048: 3, 2000: 2, 700: 11, 48: 5, 1: 7}
    places = plan_sequences(histogram, 2048)
    for length, n in histogram.items():
        ranks = sorted(r for size, first, number, *_ in places if size == length for r in range(first, first + number))
        assert ranks == list(range(n))


def test_token_files_read_back(spark, scratch):
    write_token_files(frame(spark), f"{scratch}/files", tokenizer_file("word_bpe_49k.json"), shard_ids=500)
    start = 0
    ids = expected_ids()
    rows = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/files").collect()}
    for doc_id in [None, *range(len(TEXTS))]:
        own = np.array([*ids[doc_id], 1], "<u4")
        assert (rows[doc_id].start, rows[doc_id].n_tokens, bytes(rows[doc_id].ids)) == (start, len(own), own.tobytes())
        start += len(own)


def test_grammar_reads_any_range():
    ids = np.tile(np.random.default_rng(1).integers(0, 50, 400), 9)
    symbols, rules = compress(ids, 50, least=4)
    shard = Shard(50, rules.tobytes(), expansion_lengths(rules, 50)[50:].astype("<u4").tobytes(), symbols.tobytes())
    assert len(symbols) < len(ids) / 2
    for start, stop in [(0, len(ids)), (7, 8), (399, 1201), (5, 5)]:
        assert (shard.read(start, stop) == ids[start:stop]).all()


def test_byte_level_ids_and_bytes(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    judge = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = decode_ids(encode_texts(frame(spark), path), path).collect()
    texts = {**dict(enumerate(TEXTS)), None: "no id"}
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == judge.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_personal_data_against_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c@d.e f.g", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111-", "+1 (368) 555-2186. +12", "a@@b.c x@y", "4111-1111  1111 1111"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for text in texts:
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
            assert [s[1:] for s in find_spans(text) if s[0] == kind] == want
    assert [s for s in find_spans(texts[1]) if s[0] == "ip"] == [("ip", 0, 7), ("ip", 8, 15)]
    assert [s for s in find_spans(texts[2]) if s[0] == "card"] == [("card", 0, 19)]
    docs = frame(spark, ["mail é.x@y.org now", None, ""])
    assert {r.doc_id: r.text for r in mask_personal_data(docs).collect()} == {0: "mail é<email> now", 1: None, 2: "", None: "no id"}
    assert personal_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cue", ["Account Number: ", "Passport No. ", "Customer ID ", "User ID: ", "ACCOUNT NO ", "account number ", "\u0130 Iban: "])
def test_identifier_cues_in_any_case(cue):
    number = "X1234567"  # made up
    assert find_spans(f"My {cue}{number}.") == [("account", 3 + len(cue), 3 + len(cue) + len(number))]


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts: every fourth one holds the word that marks it.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["calm", "tree", "sea", "stone", "bird"], 30)) + (" vileword" if i % 4 == 0 else ""), int(i % 4 == 0), None)
            for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    docs, labels = known.drop("toxic"), known.select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs.union(spark.createDataFrame([(999, None, None)], docs.schema)), model).collect()
    aside = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.doc_id < 999]
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in aside]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in scored) and len(scored) == 401
    assert train_toxicity(docs, labels.limit(0)).base < 0


def test_thresholds_of_languages_with_one_kind_of_rows():
    rng, model = np.random.default_rng(4), TextCNN()
    labels = np.array([0, 1] * 40 + [0] * 8 + [1] * 8)
    scores = np.where(labels == 1, 0.8, 0.1) + rng.uniform(0, 0.1, len(labels))
    model.calibrate(scores, labels, np.array(["en"] * 80 + ["es"] * 8 + ["fr"] * 8))
    for lang in ("en", "es", "fr", "it"):
        assert 0.2 < model.thresholds.get(lang, model.threshold) < 0.8
    model.calibrate(np.array([0.1, 0.2]), np.array([0, 0]), np.array(["es", "es"]))
    assert model.threshold == 0.5


def test_long_words_in_bytes(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    judge = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(21)
    words = ["a" * 999, "".join(rng.choices("ab", k=2000)), "".join(rng.choices("etaoinshrdlu", k=3000)), "the" * 500, "กา" * 400,
             "".join(rng.choices("0123456789", k=2000)), "=-" * 700, "x" * 255, "y" * 256]
    texts = [*words, " and ".join(words)]
    found = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert {r.doc_id: r.ids for r in found} == {i: judge.encode_ordinary(t) for i, t in enumerate(texts)}
