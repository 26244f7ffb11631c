"""Toxicity by a small convolutional text classifier, trained in numpy.

Words are hashed into a table of embeddings.  Filters one, two and three words wide slide over the whole text, each
keeps its largest response, and a logistic layer scores these.  Words from fewer than a handful of training documents
have zero embeddings, so a rare word neither stirs a filter nor lets training learn a wrong label by heart.  Only texts enter a score; a document's language merely picks the threshold that rejects it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.frames import text_blocks
from depthgauge.llm.words import SPACE, prefix_hash, range_hash, word_spans

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BETWEEN = SPACE.copy()
BETWEEN[:128] |= [not chr(c).isalnum() for c in range(128)]
ENOUGH = 5  # calibration rows of either kind that a language needs for its own threshold
PAD = 3  # zero rows after each text, as many as the widest filter has words


@dataclass
class TextCNN:
    """The model: hashed word embeddings, filters by width, and the logistic layer on their maxima."""

    bits: int = 18
    size: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 12
    threshold: float = 0.5  # of languages without their own
    thresholds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(7)
        self.words = rng.normal(0, 0.01, ((1 << self.bits) + 1, self.size)).astype(np.float32)
        self.words[-1] = 0  # padding
        self.kernels = [rng.normal(0, 0.3, (w, self.size, self.filters)).astype(np.float32) for w in self.widths]
        self.bias = np.zeros(len(self.widths) * self.filters, np.float32)
        self.out = np.abs(rng.normal(0, 0.3, len(self.bias))).astype(np.float32) * np.where(np.arange(len(self.bias)) % 4, 1, -1)
        self.base = np.float32(0)

    def rows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedding rows of all words with PAD rows after each text; each text's first row and number of words."""
        lower = LOWER[data]
        starts, ends = word_spans(lower, offsets, BETWEEN)
        slots = (range_hash(prefix_hash(lower), starts, ends) >> np.uint64(64 - self.bits)).astype(np.int64)
        edges = np.searchsorted(starts, offsets)
        sizes = np.diff(edges)
        rows = np.full(len(slots) + PAD * len(sizes), 1 << self.bits)
        rows[np.arange(len(slots)) + PAD * np.repeat(np.arange(len(sizes)), sizes)] = slots
        return rows, edges[:-1] + PAD * np.arange(len(sizes)), sizes

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's response at every row, but for the last ones that a filter would leave."""
        x = self.words[rows]
        n = len(rows) - PAD + 1
        return np.concatenate([sum(x[k:k + n] @ kernel[k] for k in range(len(kernel))) for kernel in self.kernels], 1)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each text."""
        rows, first, sizes = self.rows(data, offsets)
        found = self.responses(rows)
        # A text's filters start at its words and its first padding row; what lies between texts is left out.
        edges = np.stack([first, first + sizes + 1], 1).ravel()
        edges = edges[:-1] if edges[-1] >= len(found) else edges
        top = np.maximum.reduceat(found, edges, axis=0)[::2]
        return 1 / (1 + np.exp(-(np.maximum(top + self.bias, 0) @ self.out + self.base).astype(np.float64)))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 0.05, least: int = 4) -> None:
        """Adagrad over single texts; only the word windows that hold a filter's maximum get a gradient.

        Words of fewer than ``least`` texts are taken as padding.
        """
        rng = np.random.default_rng(11)
        inputs = [self.rows(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0] for t in texts]
        common = np.zeros(len(self.words), np.int32)
        for rows in inputs:
            common[np.unique(rows)] += 1
        rare = common < least
        self.words[rare] = 0
        inputs = [np.where(rare[rows], 1 << self.bits, rows) for rows in inputs]
        weight = {y: len(labels) / (2 * max(1, (labels == y).sum())) for y in (0, 1)}
        params = [self.words, *self.kernels, self.bias, self.out]
        past = [np.full(p.shape, 0.01, np.float32) for p in params]

        def step(k: int, at, grad: np.ndarray) -> None:
            past[k][at] += grad * grad
            params[k][at] -= rate * grad / np.sqrt(past[k][at])

        for _ in range(epochs):
            for i in rng.permutation(len(inputs)):
                rows, y = inputs[i], int(labels[i])
                found = self.responses(rows)
                where = found.argmax(0)
                top = found[where, np.arange(len(where))] + self.bias
                held = np.maximum(top, 0)
                error = np.float32((1 / (1 + np.exp(-float(held @ self.out + self.base))) - y) * weight[y])
                back = error * self.out * (top > 0)
                step(len(params) - 1, slice(None), error * held)
                step(len(params) - 2, slice(None), back)
                self.base -= np.float32(0.01) * error
                for k, kernel in enumerate(self.kernels):
                    own = slice(k * self.filters, (k + 1) * self.filters)
                    windows = rows[where[own][:, None] + np.arange(len(kernel))]
                    seen = self.words[windows]  # filter, word, size
                    grad = back[own][:, None, None] * kernel.transpose(2, 0, 1)
                    step(1 + k, slice(None), (back[own][:, None, None] * seen).transpose(1, 2, 0))
                    slots, inverse = np.unique(windows, return_inverse=True)
                    total = np.zeros((len(slots), self.size), np.float32)
                    np.add.at(total, inverse.ravel(), grad.reshape(-1, self.size))
                    step(0, slots, total)
                self.words[-1] = 0

    def calibrate(self, scores: np.ndarray, labels: np.ndarray, langs: np.ndarray) -> None:
        """The threshold with the fewest mistakes on all these rows, and one for each language with enough of both kinds.

        A language's own threshold is drawn towards the common one, the more the fewer rows of its rarer kind there are.
        """
        self.threshold = best_cut(scores, labels)
        for lang in set(langs):
            own = langs == lang
            rarer = min((labels[own] == y).sum() for y in (0, 1))
            if rarer >= ENOUGH:
                share = rarer / (rarer + ENOUGH)
                self.thresholds[lang] = float(share * best_cut(scores[own], labels[own]) + (1 - share) * self.threshold)


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut halfway between two scores with the fewest mistakes, of equal ones the nearest to 0.5; 0.5 for a single kind."""
    order = np.argsort(scores)
    s, y = scores[order], labels[order]
    between = np.flatnonzero(s[1:] > s[:-1])
    if len(set(y)) < 2 or not len(between):
        return 0.5
    mistakes = np.cumsum(y == 1)[between] + np.cumsum((y == 0)[::-1])[::-1][between + 1]
    cuts = ((s[1:] + s[:-1]) / 2)[between][mistakes == mistakes.min()]
    return float(cuts[np.abs(cuts - 0.5).argmin()])


def held_out(doc_id: str = "doc_id"):
    """Whether a row's label is kept from training: one in five, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2000) -> TextCNN:
    """A model fitted to at most ``most`` toxic and ``most`` other labelled documents, drawn by a hash of the id.

    Three quarters train it and the rest set the thresholds.  Held-out rows and null labels take no part.  Without two
    kinds of labels the model scores every text alike, below one half.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    rows = docs.select("doc_id", "text", "lang") if "lang" in docs.columns else docs.select("doc_id", "text", F.lit("").alias("lang"))
    sample = (rows.where(F.col("text").isNotNull())
              .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")  # at most 2 * most rows of two numbers
              .toPandas().sort_values(["doc_id", "text"]).drop_duplicates("doc_id"))
    model, y = TextCNN(), sample["toxic"].to_numpy()
    if len(set(y)) < 2:
        model.base = np.float32(-3)
        return model
    aside = np.arange(len(sample)) % 4 == 3
    texts = sample["text"].to_numpy()
    model.fit(list(texts[~aside]), y[~aside])
    raw = [t.encode() for t in texts[aside]]
    scores = [model.scores(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in raw]
    model.calibrate(np.array(scores), y[aside], sample["lang"].fillna("").to_numpy()[aside])
    return model


def score_toxicity(docs: DataFrame, model: TextCNN) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic``: whether it reaches the threshold of the row's language.

    Whole texts are scored, null and empty ones as texts without words.  A missing or rare language has the
    threshold fitted to all languages.  Every row and column stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the number of hash slots

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts.fillna(""), pa.string())], names=["text"])
            found = [shared.value.scores(data, offsets) for _, data, offsets in text_blocks([batch], 1 << 19)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    limits = [F.when(F.col("lang") == k, F.lit(v)) for k, v in model.thresholds.items()] if "lang" in docs.columns else []
    return (docs.withColumn("toxicity", score("text"))
            .withColumn("is_toxic", F.col("toxicity") >= F.coalesce(*limits, F.lit(model.threshold))))
