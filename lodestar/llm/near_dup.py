"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Under each of 64 hash functions
both the smallest and the largest value of the set are kept, so a signature of
128 values costs 64 hash evaluations per shingle, and its estimate of the
Jaccard similarity varies less than that of 128 separate minima.

1. Documents with equal sets form a class; only its smallest id goes on.
2. Signature values are banded.  In each bucket every member is paired with one
   pivot, never with all others, so pairs grow with the number of documents.
3. Pairs are confirmed on the full sets, and confirmed links are contracted to
   components.
4. An exact search finds every link that is left between different components.
   All sets are put in one order, rare shingles first.  Two sets of the wanted
   similarity then share a shingle among the first of both, and what follows the
   first shared one is long enough in both for the overlap they need.

Steps 2 and 3 join most of each large group at little cost, so that step 4 meets few
pairs there; the result does not depend on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .rows import derive, quoted, scratch, stored

HASHES = 64
VALUES = 2 * HASHES
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)
BANDS = np.arange(VALUES).reshape(4, 32).T.tolist()     # positions of the values in each band
COUNTERS = 1 << 22  # counters of shingles, each shared by many: 4 MB in every task
SLICES = 64         # parts of the counters that are summed apart
BLOCK = 256         # rows of one shingle that meet all others in one task


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``words`` words; a text of
    fewer words is one shingle, and one without words has none.  Words are runs of
    anything but ASCII white space, with A-Z lower-cased."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(each))
    n = len(each) - width + 1
    mixed = each[:n].copy()
    for k in range(1, width):
        mixed = ((mixed ^ (mixed >> SHIFT)) * MIX) + each[k:k + n]
    return np.unique(mixed)


def signer():
    """A function from a shingle set to its 128 min-max values, as 32-bit integers."""
    random = np.random.default_rng(20)
    flips = random.integers(0, 2**63, HASHES, dtype=np.uint64)[:, None]
    factors = (random.integers(0, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]

    def sign(found: np.ndarray) -> np.ndarray:
        low, high = np.full(HASHES, 2**64 - 1, np.uint64), np.zeros(HASHES, np.uint64)
        for start in range(0, len(found), 4096):
            each = (found[start:start + 4096] ^ flips) * factors
            low, high = np.minimum(low, each.min(1)), np.maximum(high, each.max(1))
        return (np.concatenate([low, high]) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    return sign


def parity(found: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit; about one bit a shingle."""
    size = max(64, 1 << (len(found) - 1).bit_length())
    n = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((n & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles in which the sets of two ``parity`` values differ at least.
    The longer value is folded to the size of the shorter one."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum())


def shingle_counts(docs: DataFrame, words: int, text_col: str) -> np.ndarray:
    """How common the shingles of each counter are over all texts, on a scale of one byte
    (8 * log2).  It only decides in which order sets are searched, not what is found.

    Each task counts into one array, where a counter stops at 255, and the slices of
    these arrays are summed as they arrive."""
    size = COUNTERS // SLICES

    def count(batches):
        n = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            for text in batch.column(0):
                at = (shingles(text.as_py(), words) & np.uint64(COUNTERS - 1)).astype(np.int64)
                n[at] += n[at] < 255
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(
            [part.tobytes() for part in n.reshape(SLICES, size)], pa.binary())], names=["slice", "n"])

    def add(batches):
        total = {}
        for batch in batches:
            for part, n in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(n.as_py(), np.uint8).astype(np.int64)
        if total:
            level = [np.round(8 * np.log2(1 + n)).clip(0, 255).astype(np.uint8).tobytes() for n in total.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(level, pa.binary())], names=["slice", "n"])

    parts = docs.select(quoted(text_col).cast("binary").alias("text")).mapInArrow(count, "slice int, n binary")
    summed = parts.repartition(SLICES, "slice").mapInArrow(add, "slice int, n binary").collect()   # COUNTERS bytes in all
    return np.frombuffer(b"".join(r.n for r in sorted(summed)) or bytes(COUNTERS), np.uint8)


def signatures(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_key, signature, rare, parity); equal sets
    have equal keys.

    ``rare`` holds the first shingles of the set, rare ones first: so many that a set
    without any of them misses the similarity."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words, text_col))

    def make():
        sign, counts = signer(), shared.value

        def first(found):
            n = counts[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
            return found[np.argsort(n, kind="stable")][:len(found) + 1 + -len(found) * percent // 100].view(np.int64)

        def work(texts):
            sets = [shingles(t, words) for t in texts]
            return ([None] * len(sets), [len(s) for s in sets],
                    [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    [sign(s) if len(s) else None for s in sets],
                    [first(s) if len(s) else None for s in sets],
                    [parity(s) if len(s) else None for s in sets])
        return work

    ids = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).cast("binary").alias("text"),
                      F.xxhash64(quoted(text_col)).alias("text_hash"))
    return derive(ids, [F.col("text")],
                  {"text": "binary", "n_shingles": "bigint", "set_key": "binary", "signature": "array<int>",
                   "rare": "array<bigint>", "parity": "binary"},
                  make).drop("text")


def pivot_pairs(classes: DataFrame) -> DataFrame:
    """(a, b): each member of a bucket with the bucket's pivot, where their set sizes
    allow the similarity.  ``classes`` has (doc_id, n_shingles, least, signature)."""
    combined = ", ".join(f"array({', '.join(map(str, band))})" for band in BANDS)
    keys = F.expr(f"transform(array({combined}), (band, k) -> "
                  "xxhash64(k, transform(band, i -> signature[i])))")
    rows = classes.select("doc_id", "n_shingles", "least", F.explode(keys).alias("key"))
    pivots = rows.groupBy("key").agg(
        F.min(F.struct("doc_id", "n_shingles", "least")).alias("pivot"), F.max("doc_id").alias("last")
    ).filter("pivot.doc_id < last").select("key", "pivot")
    return rows.join(pivots, "key").filter(
        "doc_id != pivot.doc_id and n_shingles >= pivot.least and pivot.n_shingles >= least"
    ).select(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b")).distinct()


def open_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b): all pairs of different components that can reach the similarity.
    ``nodes`` has (doc_id, component, n_shingles, rare, parity).

    ``rest`` counts the shingles of a set from the shared one on.  The first shared
    one has the whole overlap behind it, in both sets.  A shingle of many rows is
    split into blocks that meet all its rows in separate tasks."""
    key = Window.partitionBy("key")
    rows = nodes.select("doc_id", "component", "n_shingles", F.posexplode("rare").alias("at", "key")).select(
        "key", "doc_id", "component", "n_shingles", (F.col("n_shingles") - F.col("at")).alias("rest"))
    shared = stored(rows.withColumns({
        "first": F.min("component").over(key), "last": F.max("component").over(key),
        "blocks": F.ceil(F.count("*").over(key) / BLOCK)}).filter("first < last").drop("last"), "shared")
    upper = shared.filter("component > first").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    lower = shared.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    pairs = upper.alias("x").join(lower.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.block") == F.col("y.block"))
                                 & F.expr("x.component > y.component and least(x.rest, y.rest) * "
                                          f"{100 + percent} >= {percent} * (x.n_shingles + y.n_shingles)")
                                 ).select(F.greatest("x.doc_id", "y.doc_id").alias("a"),
                                          F.least("x.doc_id", "y.doc_id").alias("b")).distinct()

    def make():
        return lambda a, b, n: ([(100 + percent) * least_difference(*each) <= (100 - percent) * both
                                 for *each, both in zip(a, b, n)],)

    bits = nodes.select("doc_id", "n_shingles", "parity")
    held = pairs.join(bits.toDF("a", "n_a", "parity_a"), "a").join(bits.toDF("b", "n_b", "parity_b"), "b")
    return derive(held, [F.col("parity_a"), F.col("parity_b"), F.col("n_a") + F.col("n_b")],
                  {"possible": "boolean"}, make).filter("possible").select("a", "b").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity.  ``docs`` has (doc_id, text)."""
    def make():
        def work(left, right):
            alike, last, kept = [], None, None
            for a, b in zip(left, right):
                if b != last:
                    last, kept = b, shingles(b, words)
                found = shingles(a, words)
                both = np.intersect1d(found, kept, assume_unique=True).size
                alike.append(100 * both >= percent * (len(found) + len(kept) - both))
            return (alike,)
        return work

    near = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    with scratch(docs.join(near, "doc_id", "left_semi"), "texts") as texts:
        held = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return stored(derive(held, [F.col("text_a"), F.col("text_b")], {"alike": "boolean"}, make, rows=64
                             ).filter("alike").select("a", "b"), "confirmed")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_hash) for every row of ``docs``.

    Documents are linked when 100 * intersection >= ``percent`` * union of their
    shingle sets.  ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has this id.  A null, empty or blank text has
    no shingles and is linked with nothing.  Rows without an id have no component
    and stay.  Repeated rows get equal results.  Other columns are ignored."""
    wide = signatures(docs, words, percent, id_col, text_col)
    with scratch(wide, "signatures") as signed:
        sets = stored(signed.select("doc_id", "n_shingles", "text_hash", "set_key"), "sets")
        classes = signed.filter("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"), F.first("rare").alias("rare"),
            F.first("parity").alias("parity")).withColumn("least", F.ceil(F.col("n_shingles") * percent / 100))
        with scratch(classes, "classes") as classes:
            labels = class_labels(classes, docs.select(
                quoted(id_col).alias("doc_id"), quoted(text_col).cast("binary").alias("text")), words, percent)
            members = stored(classes.join(labels, F.col("doc_id") == F.col("node"), "left").select(
                "set_key", F.coalesce("component", "doc_id").alias("component_id")), "members")
    return sets.join(members, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "text_hash"
    ).select("doc_id", "n_shingles", "component_id",
             F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")


def class_labels(classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the classes that are linked with others."""
    with scratch(pivot_pairs(classes), "pairs") as pairs:
        links = confirmed(pairs, texts, words, percent)
    labels = connected_components(links)
    nodes = classes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    with scratch(open_pairs(nodes, percent), "pairs") as pairs:
        found = confirmed(pairs, texts, words, percent)
    return labels if found.isEmpty() else connected_components(labels.union(found))
