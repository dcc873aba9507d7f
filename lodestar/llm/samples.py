"""Bounded samples of labelled documents, and their features as flat arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import quoted


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str,
                    text_col: str, usable: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of at most about ``most`` labelled documents, chosen by a
    hash of their id.  The chosen ids are bounded by ``most`` and so broadcast.
    Labels without an id or a value are skipped; of several for an id one counts."""
    chosen = labels.select(quoted("doc_id").alias("doc_id"), quoted(label).cast("int").alias("label")).dropna()
    if usable is not None:
        chosen = chosen.filter(usable)
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


class Sparse:
    """Rows of (feature, value) pairs as flat arrays, with products both ways."""

    def __init__(self, rows: list, width: int, values: list | None = None):
        self.sizes = np.array([len(r) for r in rows], np.int64)
        self.at = np.concatenate([np.asarray(r, np.int32) for r in rows]) if rows else np.empty(0, np.int32)
        self.values = np.ones(len(self.at), np.float32) if values is None else np.concatenate(values).astype(np.float32)
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), self.sizes)
        self.width, self.n = width, len(rows)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.at] * self.values, self.n)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, errors[self.row] * self.values, self.width)

    def only(self, wanted: np.ndarray) -> tuple[np.ndarray, Sparse]:
        """The ``wanted`` features, and the rows with these alone, numbered in order."""
        features = np.flatnonzero(wanted)
        number = np.full(self.width, -1)
        number[features] = np.arange(len(features))
        kept = number[self.at] >= 0
        part = Sparse.__new__(Sparse)
        part.at, part.values, part.row = number[self.at[kept]], self.values[kept], self.row[kept]
        part.sizes, part.width, part.n = np.bincount(part.row, minlength=self.n), len(features), self.n
        return features, part
