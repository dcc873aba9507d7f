"""Text quality by a factorisation machine.

Inputs are hashed words, structure statistics and the length of the text.  Every
pair of inputs interacts through the product of their factor vectors; the sum over
all pairs takes linear time, as half the difference between the squared sum and
the sum of squares."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import derive, quoted, word_list
from .samples import Sparse, labelled_sample
from .toxicity import sigmoid

WORDS = 1 << 16         # hashed words come first, structure statistics after them
FACTORS = 8
SYMBOLS, MARKS, DIGITS, CAPITALS = b"#*$%&|<>{}[]=~^\\/_@", b"!?.,;:-", b"0123456789", bytes(range(65, 91))


def structure(text: bytes, words: list[bytes]) -> np.ndarray:
    """Statistics of form, each roughly between 0 and 3."""
    size, n = max(len(text), 1), max(len(words), 1)
    share = lambda kind: (size - len(text.translate(None, kind))) / size if text else 0.0
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = set(zip(words, words[1:]))
    return np.array([
        1.0,                                                    # lets each input act alone in pairs
        4 * np.sqrt(share(SYMBOLS)), 4 * np.sqrt(share(MARKS)), 4 * np.sqrt(share(DIGITS)),
        3 * np.sqrt(share(CAPITALS)), sum(map(len, words)) / n / 5,
        3 * (1 - (len(pairs) + 1) / n) if n > 1 else 0.0,       # repeated word pairs
        3 * (1 - len(set(lines)) / len(lines)) if lines else 0.0,
        np.log1p(n) / 4, np.log1p(size / max(len(lines), 1)) / 4,
    ])


STRUCTURE = len(structure(b"", []))
WIDTH = WORDS + STRUCTURE


def inputs(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the inputs of a text; distinct words share one unit."""
    text = text or b""
    words = word_list(text)
    hashed = np.fromiter({crc32(w) % WORDS for w in words}, np.int64)
    return (np.concatenate([hashed, np.arange(WORDS, WIDTH)]),
            np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), structure(text, words)]))


class FactorMachine:
    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.weights, self.factors = bias, weights, factors
        self.squares = (factors**2).sum(1)

    def score(self, at: np.ndarray, x: np.ndarray) -> float:
        sums = x @ self.factors[at]
        return float(sigmoid(self.bias + x @ self.weights[at] + (sums @ sums - x**2 @ self.squares[at]) / 2))


def fit(x: Sparse, label: np.ndarray, steps: int = 60, rate: float = 0.05, decay: float = 1e-4) -> FactorMachine:
    """Full-batch Adam on the logistic loss, both labels weighing the same."""
    random = np.random.default_rng(5)
    table = np.zeros((FACTORS + 1, x.width))        # linear weights, then factors
    table[1:] = random.normal(0, 0.02, (FACTORS, x.width))
    bias, first, second = 0.0, np.zeros_like(table), np.zeros_like(table)
    ones = max(label.sum(), 1)
    weight = np.where(label > 0, x.n / 2 / ones, x.n / 2 / max(x.n - ones, 1))
    squared = Sparse.__new__(Sparse)
    squared.__dict__.update(x.__dict__, values=x.values**2)
    for step in range(1, steps + 1 if x.n else 0):
        sums = np.stack([x.dot(v) for v in table[1:]])
        pairs = ((sums**2).sum(0) - squared.dot((table[1:]**2).sum(0))) / 2
        wrong = (sigmoid(bias + x.dot(table[0]) + pairs) - label) * weight / x.n
        own = squared.back(wrong)
        slope = np.stack([x.back(wrong), *(x.back(wrong * s) - own * v for s, v in zip(sums, table[1:]))])
        slope += decay * table
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        bias -= rate * wrong.sum()
    return FactorMachine(bias, table[0].copy(), table[1:].T.copy())


def fit_quality(docs: DataFrame, labels: DataFrame, usable=None, most: int = 6_000, id_col: str = "doc_id",
                text_col: str = "text") -> FactorMachine:
    """Fit on at most ``most`` labelled documents; ``labels`` has doc_id and quality,
    and ``usable`` is a condition on doc_id that learning keeps to."""
    def make():
        return lambda texts: tuple(zip(*((at, x) for at, x in map(inputs, texts))))

    sample = labelled_sample(docs, labels, "quality", most, id_col, text_col, usable)
    found = derive(sample, [F.col("text")], {"at": "array<int>", "x": "array<double>"}, make).select(
        "label", "at", "x").toPandas()
    return fit(Sparse(found["at"].tolist(), WIDTH, found["x"].tolist() or None), found["label"].to_numpy(float))


def with_quality(docs: DataFrame, model: FactorMachine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, higher for better texts.  Null and
    empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        machine = shared.value
        return lambda texts: ([machine.score(*inputs(t)) for t in texts],)

    return derive(docs, [quoted(text_col).cast("binary")], {"quality_score": "double"}, make)
