"""A document quality classifier: a factorisation machine over hashed words and structure.

Every pair of features has a weight, the product of two short vectors, so pairs that never
met in training still get one. The sum over all pairs follows from the square of the sum and
the sum of squares, in time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.quality_rules import measure_texts
from visitflow.llm.texts import text_udf, utf8

BUCKETS = 4096
_LETTER_CASE = bytes(range(65, 91))


def structure(texts: list[bytes]) -> np.ndarray:
    """What the texts look like, whatever their words: one row of figures per text."""
    measures = np.array(list(measure_texts(texts)), float).reshape(-1, 6)
    words, chars, symbols, lines, dup_lines, repeats = measures.T
    capitals = np.array([len(t) - len(t.translate(None, _LETTER_CASE)) for t in texts], float)
    digits = np.array([len(t) - len(t.translate(None, b"0123456789")) for t in texts], float)
    distinct = np.array([len(set(t.split())) for t in texts], float)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(words), np.minimum(chars / some, 50) / 5, np.minimum(symbols / some, 3), np.log1p(lines),
        dup_lines / np.maximum(lines, 1), repeats / some, capitals / np.maximum(chars, 1), digits / np.maximum(chars, 1),
        distinct / some, words < 50,
    ])


def hashed_words(texts: list[bytes]) -> np.ndarray:
    """How often each bucket of word hashes occurs, scaled to length 1."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(counts, texts):
        hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
        row += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


@dataclass
class FactorisationMachine:
    """Bias, weights and factors, with the centre and scale of the structure figures."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, texts: list[bytes]) -> np.ndarray:
        figures = np.clip((structure(texts) - self.centre) / self.scale, -5, 5)
        return np.hstack([hashed_words(texts), figures.astype(np.float32)])

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.features(texts)).astype(float), -30, 30)))


def fit(
    texts: list[bytes], labels: np.ndarray, rank: int = 6, steps: int = 300, rate: float = 0.02, decay: float = 1e-3, seed: int = 5
) -> FactorisationMachine:
    """Fit by gradient steps on the logistic loss. Without texts every score is 0.5."""
    size = BUCKETS + structure([b""]).shape[1]
    figures = structure(texts) if texts else np.zeros((1, size - BUCKETS))
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(
        figures.mean(axis=0), figures.std(axis=0) + 0.05, 0.0,
        np.zeros(size, np.float32), rng.normal(0, 0.01, (size, rank)).astype(np.float32),
    )
    if not texts:
        model.factors[:] = 0
        return model
    x, y = model.features(texts), labels.astype(np.float32)
    squares = x**2
    parameters = [np.zeros(1, np.float32), model.weights, model.factors]
    means, spreads = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        model.bias = float(parameters[0][0])
        error = (1 / (1 + np.exp(-np.clip(model.margin(x), -30, 30))) - y) / len(y)
        pull = x.T @ (error[:, None] * (x @ model.factors)) - (squares.T @ error)[:, None] * model.factors
        slopes = [error.sum(keepdims=True), x.T @ error + decay * model.weights, pull + decay * model.factors]
        for p, slope, mean, spread in zip(parameters, slopes, means, spreads):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model.bias = float(parameters[0][0])
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no model may learn from: a fifth, chosen by their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, text: str = "text") -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents that are not held out.

    The sample is the labelled ids with the smallest hashes, so it is the same on every run.
    Rows without an id, label or text are passed over.
    """
    usable = labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    # At most ``sample`` rows of two numbers: small enough to send to every task.
    rows = docs.select("doc_id", F.col(text).alias("text")).filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id"), "text").limit(sample).select(utf8("text").alias("text"), "quality").collect()
    return fit([bytes(r["text"]) for r in rows], np.array([r["quality"] for r in rows]))


def _scores(model: FactorisationMachine) -> Callable[[Iterable[bytes]], Iterator[tuple]]:
    def measure(texts: Iterable[bytes]) -> Iterator[tuple]:
        texts = list(texts)
        for at in range(0, len(texts), 256):
            yield from ((float(s),) for s in model.score(texts[at : at + 256]))

    return measure


def score_documents(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Per document: whether it was held out, its score, and the predicted label.

    Only the text is looked at. Null and empty texts get the score of a text without words;
    equal texts get equal scores.
    """
    score = text_udf("score double", _scores(model))(utf8(text))["score"]
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
