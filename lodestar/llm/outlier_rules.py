"""Quality rules: text statistics, fixed limits on them, and multivariate outliers.

Statistic vectors of a language and source are compared with a minimum-covariance-
determinant estimate of that group: the mean and covariance of the part of the
documents with the smallest Mahalanobis distances, found by concentration steps.
Outliers of a group cannot stretch the estimate they are judged by.  All of it is
DataFrame expressions; only sums per group leave a partition."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import quoted, stored

BLANK = "[\\x20\\x09-\\x0D]+"
FEATURES = ("word_length", "symbols", "capitals", "marks", "repeats")
# Spread below which a difference in a feature says nothing about quality.
LEAST_SPREAD = (0.08, 0.03, 0.05, 0.03, 0.06)
MEDIAN_DISTANCE = 4.351     # of a chi-squared variable with five degrees of freedom


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_capitals and n_marks of every whole text; a null text counts as empty.

    Words are runs without ASCII white space.  n_repeat_words counts the words inside
    three-word windows that stand twice or more in the text: windows are hashed,
    packed with their positions into one number each and sorted, so equal ones meet."""
    text = F.coalesce(quoted(text_col), F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace("__text", pattern, "")).cast("long")
    trimmed = F.btrim("__text", F.lit(" \t\n\x0b\f\r"))
    step = docs.withColumn("__text", text).withColumns({
        "__words": F.when(trimmed != "", F.split(trimmed, BLANK)).otherwise(F.expr("cast(array() as array<string>)")),
        "__lines": F.filter(F.split("__text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
        "word_chars": left(BLANK), "n_symbols": left("[^#*$%&|<>]+"), "n_capitals": left("[^\\p{Lu}]+"),
        "n_marks": left("[\\p{L}\\p{M}\\p{N}\\s]+"),
    }).withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__hashes": F.expr("slice(transform(__words, (x, i) -> xxhash64(x, get(__words, i + 1), "
                           "get(__words, i + 2))), 1, greatest(size(__words) - 2, 0))"),
    })
    # low bits: the position; the bits above: the hash
    step = step.withColumn("__bits", F.expr("cast(ceil(log2(size(__hashes) + 2)) as int)"))
    step = step.withColumn("__sorted", F.sort_array(F.expr(
        "transform(__hashes, (x, i) -> shiftleft(x, __bits) | cast(i as bigint))")))
    same = ("coalesce(shiftright(x, __bits) = shiftright(get(__sorted, {0}), __bits) and "
            "get(__hashes, cast(x & (shiftleft(1L, __bits) - 1) as int)) = "
            "get(__hashes, cast(get(__sorted, {0}) & (shiftleft(1L, __bits) - 1) as int)), false)")
    step = step.withColumn("__found", F.expr(
        f"filter(__sorted, (x, i) -> {same.format('i - 1')} or {same.format('i + 1')})"))
    step = step.withColumn("__places", F.sort_array(F.expr(
        "transform(__found, x -> x & (shiftleft(1L, __bits) - 1))")))
    return step.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(__places, (x, i) -> least(3L, coalesce(get(__places, i + 1), x + 3) - x)), "
        "0L, (sum, x) -> sum + x)")).drop("__text", "__words", "__lines", "__hashes", "__bits", "__sorted",
                                          "__found", "__places")


def features() -> list[Column]:
    """The statistics on scales where ordinary texts scatter evenly."""
    share = lambda name: F.sqrt(F.col(name) / F.greatest("word_chars", F.lit(1)))
    words = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / words), share("n_symbols"), share("n_capitals"),
            share("n_marks"), F.col("n_repeat_words") / words]


def distances(rows: DataFrame, core: float, steps: int) -> DataFrame:
    """``rows`` (cell, f0, f1, ...) with the squared robust ``distance`` to their cell."""
    n = len(FEATURES)
    axes = [f"f{i}" for i in range(n)]
    medians = [F.percentile_approx(a, 0.5).alias(f"m{i}") for i, a in enumerate(axes)]
    centers = stored(rows.groupBy("cell").agg(*medians), "centers")
    spread = lambda i: F.percentile_approx(F.abs(F.col(f"f{i}") - F.col(f"m{i}")), 0.5) * 1.4826
    scales = stored(rows.join(centers, "cell").groupBy("cell").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(n)],
        *[(1 / F.greatest(spread(i), F.lit(LEAST_SPREAD[i]))).alias(f"w{i}{i}") for i in range(n)]), "scales")
    fit = scales.select("cell", *[f"m{i}" for i in range(n)],
                        *[(F.col(f"w{i}{i}") if i == j else F.lit(0.0)).alias(f"w{i}{j}")
                          for i in range(n) for j in range(i + 1)])
    for _ in range(steps):
        placed = rows.join(fit, "cell").withColumn("distance", squared(n)).select("cell", *axes, "distance")
        limits = placed.groupBy("cell").agg(F.percentile_approx("distance", core).alias("limit"))
        inner = placed.join(stored(limits, "limits"), "cell").filter("distance <= limit")
        fit = stored(whitening(inner.groupBy("cell").agg(
            *[F.avg(a).alias(f"m{i}") for i, a in enumerate(axes)],
            *[F.covar_pop(axes[i], axes[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)]), n), "fit")
    placed = rows.join(fit, "cell").withColumn("distance", squared(n))
    middle = stored(placed.groupBy("cell").agg(F.percentile_approx("distance", 0.5).alias("middle")), "middle")
    scale = F.least(F.lit(1.0), MEDIAN_DISTANCE / F.greatest("middle", F.lit(1e-9)))
    return placed.join(middle, "cell").withColumn("distance", F.col("distance") * scale)


def squared(n: int) -> Column:
    """Squared length of the vector after centring and whitening."""
    parts = [reduce(add, [F.col(f"w{i}{j}") * (F.col(f"f{j}") - F.col(f"m{j}")) for j in range(i + 1)])
             for i in range(n)]
    return reduce(add, [p * p for p in parts])


def whitening(fit: DataFrame, n: int) -> DataFrame:
    """Means, and the inverse w of the Cholesky factor of each covariance, whose
    diagonal is raised by the least spreads so that it can be inverted."""
    for j in range(n):
        for i in range(j, n):
            rest = F.col(f"c{i}{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            fit = fit.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(n):
        for j in range(i + 1):
            sums = [F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)]
            top = F.lit(1.0) if i == j else -reduce(add, sums)
            fit = fit.withColumn(f"w{i}{j}", top / F.col(f"l{i}{i}"))
    return fit.select("cell", *[f"m{i}" for i in range(n)], *[f"w{i}{j}" for i in range(n) for j in range(i + 1)])


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", cut: float = 60.0, core: float = 0.75, steps: int = 3,
                  least_rows: int = 100) -> DataFrame:
    """(doc_id, text statistics, base_failed, distance, kept) for every row of ``docs``.

    base_failed: fewer than 50 words, or more than half of the words in repeated
    three-word windows.  Other documents are kept unless their squared distance to
    their group exceeds ``cut``.  ``core`` is the part of a group that shapes its
    estimate.  Languages and sources (null counts as one) with fewer than
    ``least_rows`` documents are judged with the other small sources of the language,
    and failing that with all such.  Repeated rows get equal results."""
    key = lambda name: F.coalesce(quoted(name).cast("string"), F.lit("\x00")) if name in docs.columns else F.lit("\x00")
    counted = text_statistics(docs.select(
        quoted(id_col).alias("doc_id"), key(lang_col).alias("lang"), key(source_col).alias("source"),
        quoted(text_col).alias("text"))).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(counted.withColumn("base_failed", failed), "statistics")

    sizes = stats.filter("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = sizes.filter(F.col("n") < least_rows).groupBy("lang").agg(F.sum("n").alias("n_small"))
    cells = stored(sizes.join(small, "lang", "left").select("lang", "source", F.when(
        F.col("n") >= least_rows, F.struct("lang", "source")).when(
        F.col("n_small") >= least_rows, F.struct("lang", F.lit("").alias("source"))).otherwise(
        F.struct(F.lit("").alias("lang"), F.lit("").alias("source"))).alias("cell")), "cells")
    rows = stored(stats.filter("not base_failed").join(cells, ["lang", "source"]).select(
        "*", *[f.alias(f"f{i}") for i, f in enumerate(features())]), "features")

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = distances(rows, core, steps).select(*columns, "distance", (F.col("distance") <= cut).alias("kept"))
    return judged.union(stats.filter("base_failed").select(
        *columns, F.lit(None).cast("double"), F.lit(False)))
