"""Groups of spelling variants: frequent words, and the rarer ones that differ from
them by one letter.

Near words are found by partition-and-enumerate signatures (PartEnum).  A word is the
multiset of its letters, seen as a binary vector over (letter, occurrence).  One letter
replaced changes two places of the vector, one inserted or deleted changes one.  With
the letters dealt into four parts, two vectors that differ in at most two places agree
in at least two parts, and those that differ in one place agree in three.  So the
letters of each such choice of parts form a signature, near words share one exactly,
and an equi-join finds them.

One edit leaves the first or the second half of a word as it stands.  A signature
holds that half too, which parts words that are made of the same letters.  The join
keeps only pairs that differ by exactly one edit."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import quoted, stored

LETTERS = "[a-zÀ-ÿ]+"
PARTS = 4
TEXTS = 64      # texts counted at a time


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, word, n) for every text and distinct run of Latin letters in it, with
    A-Z lower-cased.  A null text has none."""
    ids = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).cast("binary").alias("text"))

    def run(batches):
        find = re.compile(LETTERS).findall
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                # bytes.lower leaves all but A-Z alone
                found = [Counter(find((t.as_py() or b"").lower().decode("utf-8", "replace"))) for t in part.column(1)]
                at = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at)), pa.array([w for f in found for w in f], pa.string()),
                     pa.array([n for f in found for n in f.values()], pa.int64())], names=["doc_id", "word", "n"])

    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, word string, n bigint")


def letter_parts(word: Column) -> Column:
    """The sorted letters of ``word`` in each part."""
    letters = F.array_sort(F.split(word, ""))
    return F.array(*[F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == k), "") for k in range(PARTS)])


def signatures(length: Column, dropped: int) -> Column:
    """Signatures of a row's word that it shares with every word one edit away whose
    letters agree in all ``parts`` but ``dropped``.  ``length`` is that of the shorter
    of both."""
    half = F.floor(length / 2).cast("int")
    halves = (F.substr("word", F.lit(1), half), F.substr("word", F.char_length("word") - (length - half) + 1))
    return F.array(*[F.xxhash64(F.lit(side), half_word, length, F.lit(str(kept)), *[F.col("parts")[k] for k in kept])
                     for side, half_word in enumerate(halves) for kept in combinations(range(PARTS), PARTS - dropped)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every two of the distinct ``words`` that differ by exactly one
    inserted, deleted or replaced code point, in both orders.

    A signature that very many words share makes one large join partition, which
    adaptive execution splits over several tasks."""
    length = F.char_length("word")
    dealt = words.select("word", letter_parts(F.col("word")).alias("parts"))
    shorter = dealt.select("word", F.explode(F.concat(signatures(length, 2), signatures(length, 1))).alias("key"))
    longer = dealt.select(F.col("word").alias("near"),
                          F.explode(F.concat(signatures(length, 2), signatures(length - 1, 1))).alias("key"))
    pairs = shorter.hint("merge").join(longer, "key").filter(
        "(char_length(near) > char_length(word) or near > word) and levenshtein(word, near, 1) = 1"
    ).select("word", "near").distinct()
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def spelling_variants(counts: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``counts`` with
    at least ``shortest`` code points and ``least`` occurrences.

    ``counts`` has rows (word, n), several for a word if need be.  ``n_near`` counts
    the words that differ by one code point.  The most frequent of these (of equals
    the first in code-point order) is the word's form if it occurs at least ``ratio``
    times as often, else the form is null.  The root is reached by following forms to
    the last.  ``ratio`` must exceed 1, so that no form leads back.  Null words are
    skipped, other columns are ignored, and an empty table gives an empty result."""
    words = stored(counts.select("word", "n").filter(F.char_length("word") >= shortest).groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least), "words")
    about = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = about.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")), "forms")

    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:     # each round doubles the number of forms followed
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
