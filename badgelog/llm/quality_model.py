"""A quality score for documents, learned from labelled ones.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and its context vector is the sum of its neighbours' random vectors.  A
word's shape (case, digits and the marks around it) counts as a word of its own,
as does a word said twice in a row.  A document is the mean of its words'
context vectors and of its shapes'.  A network with one hidden layer turns that
into a score, and a temperature fitted on rows left out of its training makes
the score a probability.

The model is fitted on a bounded sample of labelled documents; scoring reads
every text whole.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 5000
BUCKETS = 1 << 14
WIDTH = 48
HIDDEN = 32
KEEP = 0.3
CACHED_WORDS = 200_000
AGAIN = zlib.crc32(b"\0again") % BUCKETS


def _shape(word: str) -> str:
    letters = "".join(filter(str.isalpha, word))
    case = "" if not letters else "a" if letters.islower() else \
        "A" if letters.isupper() and len(letters) > 1 else "Aa" if letters[0].isupper() else "aA"
    marks = "".join(c for c in word if not c.isalnum())
    return f"\0{case}{'0' * any(map(str.isdigit, word))}{marks[:4]}"


class Words(dict):
    """The buckets of a word and of its shape, as one number."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = "".join(filter(str.isalpha, word)).lower()
        bucket = lambda s: zlib.crc32(s.encode("utf-8", "replace")) % BUCKETS
        self[word] = both = bucket(plain) * BUCKETS + bucket(_shape(word))
        return both


def buckets(text: str | None, words: Words) -> tuple[np.ndarray, np.ndarray]:
    both = np.fromiter(map(words.__getitem__, (text or "").split()), dtype=np.int64)
    word, shape = np.divmod(both, BUCKETS)
    shape[1:][both[1:] == both[:-1]] = AGAIN
    return word, shape


def word_vectors(texts: list[tuple[np.ndarray, np.ndarray]], seed: int = 3) -> np.ndarray:
    """Context vectors of length 1 for all buckets, by random indexing."""
    rng = np.random.default_rng(seed)
    index = np.zeros((BUCKETS, WIDTH), dtype=np.float32)
    for _ in range(4):
        index[np.arange(BUCKETS), rng.integers(WIDTH, size=BUCKETS)] += rng.choice([-1, 1], size=BUCKETS)
    context = np.zeros((BUCKETS, WIDTH), dtype=np.float32)
    for i in range(0, len(texts), 250):                    # a few texts at a time, for bounded memory
        words, shapes = (np.concatenate(ids) for ids in zip(*texts[i:i + 250]))
        words, shapes = words.astype(np.int64), shapes.astype(np.int64)
        pairs = []
        for a, b in ((words[1:], words[:-1]), (words, shapes), (shapes[1:], shapes[:-1])):
            pairs += [a * BUCKETS + b, b * BUCKETS + a]
        seen, times = np.unique(np.concatenate(pairs), return_counts=True)
        a, b = np.divmod(seen, BUCKETS)
        for k in range(WIDTH):
            context[:, k] += np.bincount(a, weights=index[b, k] * times, minlength=BUCKETS)
    # A word never seen keeps its own random vector.
    context = np.where(np.any(context, axis=1, keepdims=True), context, index)
    return context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)


def pooled(text: tuple[np.ndarray, np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean shape vector; zeros for a text without words."""
    if not len(text[0]):
        return np.zeros(2 * WIDTH, dtype=np.float32)
    return np.concatenate([
        np.add.reduce([vectors[ids[i:i + 4096]].sum(axis=0) for i in range(0, len(ids), 4096)]) / len(ids)
        for ids in text])


@dataclass
class Model:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pools: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pools - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, texts: pd.Series) -> np.ndarray:
        words = Words()
        pools = np.array([pooled(buckets(t, words), self.vectors) for t in texts])
        if not len(pools):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.logits(pools) / self.temperature, -50, 50)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train(texts: list[str | None], labels: np.ndarray, seed: int = 5, steps: int = 1500) -> Model:
    """Fit a model; every fifth row only sets the temperature.

    Without labels, or with labels of one kind only, scores follow their share.
    """
    rng = np.random.default_rng(seed)
    words = Words()
    found = [tuple(ids.astype(np.int32) for ids in buckets(t, words)) for t in texts]
    vectors = word_vectors(found)
    labels = np.asarray(labels, dtype=np.float64)
    if len(set(labels)) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        layers = [np.zeros((2 * WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return Model(vectors, np.zeros(2 * WIDTH), np.ones(2 * WIDTH), layers)
    pools = np.array([pooled(t, vectors) for t in found], dtype=np.float64)
    left_out = np.arange(len(labels)) % 5 == 4
    x, y = pools[~left_out], labels[~left_out]
    layers = [rng.normal(0, (2 * WIDTH) ** -0.5, (2 * WIDTH, HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    model = Model(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, layers)
    x = (x - model.mean) / model.scale
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        rows = rng.integers(len(y), size=min(256, len(y)))
        w1, b1, w2, b2 = layers
        hidden = np.tanh(x[rows] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -50, 50))) - y[rows]) / len(rows)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for w, g, m, v in zip(layers, slopes, first, second):   # Adam
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.003 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if left_out.any():
        logits = model.logits(pools[left_out])
        model.temperature = float(min(2.0 ** np.arange(0, 5, 0.125), key=lambda t: _loss(logits / t, labels[left_out])))
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is no label).
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    order = F.xxhash64("doc_id", "text")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(order, "doc_id").limit(sample).select("text", "quality").collect())
    return train([r["text"] for r in rows], np.array([r["quality"] for r in rows]))


def score(model: Model) -> Column:
    """The score of column text, from 0 to 1; a null text counts as empty."""
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype="float64")

    return F.pandas_udf(scores, "double")(F.col("text"))


def score_documents(docs: DataFrame, labels: DataFrame, keep: float = KEEP) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of ``keep``) of every row of ``docs``."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, keep: float = KEEP) -> DataFrame:
    """The rows of ``docs`` with a score of ``keep`` or more, with their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), score(fit(docs, labels)).alias("score"))
    return rows.where(F.col("score") >= keep).select("doc.*")
