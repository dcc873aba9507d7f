"""Toxicity grades by cumulative-link ordinal regression.

P(grade > k) = sigmoid(w.x - t_k): all thresholds t_0 < t_1 share one weight vector
over sparse text features (words and word beginnings, so that inflected forms
count too).  The output is the expected severity, the sum of these probabilities."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import derive, quoted, word_list
from .samples import Sparse, labelled_sample

WIDTH = 1 << 20
TOXIC = 0.25        # expected severity from which a document counts as toxic
STEMS = (4, 6)      # bytes of the word beginnings that are features beside the word


def word_features(word: bytes) -> list[int]:
    return [crc32(word) % WIDTH, *(crc32(word[:n], n) % WIDTH for n in STEMS if len(word) > n)]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SeverityModel:
    """Weights of the features that matter, and the thresholds between grades."""

    def __init__(self, weights: dict[int, float], thresholds: list[float]):
        self.weights, self.thresholds = weights, thresholds

    def scorer(self):
        weights, known = self.weights, {}

        def severity(text: bytes | None) -> float:
            total = 0.0
            for word in set(word_list(text)):
                if (weight := known.get(word)) is None:
                    if len(known) > 500_000:    # bounds the memory of a worker
                        known.clear()
                    weight = known[word] = sum(weights.get(f, 0.0) for f in word_features(word))
                total += weight
            return float(sum(sigmoid(total - t) for t in self.thresholds))
        return severity


def grades(toxic: np.ndarray, x: Sparse) -> np.ndarray:
    """0 for clean documents; toxic ones get 2 if they hold more distinct telling
    features than the middle toxic document, else 1."""
    held = x.dot(telling(x, toxic).astype(float))
    middle = np.median(held[toxic > 0]) if toxic.any() else 0
    return np.where(toxic > 0, 1 + (held > middle), 0)


def telling(x: Sparse, toxic: np.ndarray) -> np.ndarray:
    """Features of which at least half the documents are toxic, and more than chance
    explains: the log-likelihood that they gain over the common share of toxic
    documents exceeds that of one lucky feature among all."""
    n, of_toxic = np.bincount(x.at, minlength=x.width), x.back(toxic.astype(float))
    usual = np.clip(toxic.mean() if x.n else 0.5, 1e-9, 1 - 1e-9)
    share = of_toxic / np.maximum(n, 1)
    gain = (of_toxic * np.log(np.maximum(share, 1e-9) / usual)
            + (n - of_toxic) * np.log(np.maximum(1 - share, 1e-9) / (1 - usual)))
    return (2 * of_toxic >= n) & (gain > np.log(max(np.count_nonzero(n), 2)))


def fit(x: Sparse, grade: np.ndarray, penalty: float = 2e-5, steps: int = 1000) -> SeverityModel:
    """Proximal gradient descent with momentum over the telling features; the penalty on absolute weights leaves
    ordinary words at 0, so that long texts gather no noise."""
    levels = np.arange(1, 3)
    above = (grade[:, None] >= levels).astype(float)
    features, x = x.only(telling(x, (grade > 0).astype(float)))
    w, look, thresholds = np.zeros(x.width), np.zeros(x.width), np.array([2.0, 3.0])
    rate, momentum = 4.0 / max(1.0, np.sqrt(np.mean(x.sizes.astype(float)))), 1.0
    for _ in range(steps if x.n else 0):
        wrong = sigmoid(x.dot(look)[:, None] - thresholds) - above
        step = look - rate * x.back(wrong.sum(1)) / x.n
        new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        look, w = new + (momentum - 1) / following * (new - w), new
        momentum = following
        thresholds = np.sort(thresholds + 2.0 * wrong.mean(0))
    return SeverityModel({int(features[i]): float(w[i]) for i in np.flatnonzero(w)}, thresholds.tolist())


def fit_severity(docs: DataFrame, labels: DataFrame, most: int = 6_000, id_col: str = "doc_id",
                 text_col: str = "text") -> SeverityModel:
    """Fit on at most ``most`` labelled documents; ``labels`` has doc_id and toxic."""
    def make():
        return lambda texts: ([sorted(f for w in set(word_list(t)) for f in word_features(w)) for t in texts],)

    sample = labelled_sample(docs, labels, "toxic", most, id_col, text_col)
    found = derive(sample, [F.col("text")], {"features": "array<int>"}, make).select("label", "features").toPandas()
    x = Sparse(found["features"].tolist(), WIDTH)
    return fit(x, grades(found["label"].to_numpy(float), x))


def with_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade from 0 (clean) to 2.  Null and
    empty texts have the severity of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        severity = shared.value.scorer()
        return lambda texts: ([severity(t) for t in texts],)

    return derive(docs, [quoted(text_col).cast("binary")], {"severity": "double"}, make)
