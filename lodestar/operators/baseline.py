"""Baselines of earlier batches.

A batch is judged against the up-to-12 most recent earlier batches (batch ids
sort in time order) that have data.  Profiles hold one row per (dataset, batch),
so the windows below run over profile rows, never raw rows: their size is the
number of batches of one dataset, which the schedule bounds, and datasets are
spread over tasks by ``partitionBy``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEPTH = 12          # most recent earlier batches in a baseline
MIN_BASELINE = 8    # smallest baseline a statistical monitor judges against


def preceding(keys: list[str], order: str = "batch_id", depth: int = DEPTH):
    """Window over the ``depth`` rows before the current one, per ``keys``."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(-depth, -1)


def with_baseline_values(profile: DataFrame, value: str, keys: list[str],
                         out: str = "baseline", depth: int = DEPTH) -> DataFrame:
    """Add ``out`` = array of ``value`` over the preceding batches of each row."""
    return profile.withColumn(out, F.collect_list(F.col(value).cast("double"))
                              .over(preceding(keys, depth=depth)))


def baseline_pairs(batches: DataFrame, keys: list[str], depth: int = DEPTH) -> DataFrame:
    """(keys..., batch_id, base_batch_id, lag) linking every batch to each of its
    up-to-``depth`` preceding batches.

    Used when a monitor pools many rows per baseline batch (value counts,
    sample values): the pooled rows are joined on ``base_batch_id`` and
    aggregated, which keeps the work distributed instead of collecting the
    pooled values into one array."""
    w = Window.partitionBy(*keys).orderBy("batch_id")
    ordered = (batches.select(*keys, "batch_id").distinct()
               .withColumn("_ord", F.row_number().over(w)))
    expanded = (ordered.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(depth))))
                .withColumn("_base_ord", F.col("_ord") - F.col("lag")))
    base = ordered.select(*keys, F.col("_ord").alias("_base_ord"),
                          F.col("batch_id").alias("base_batch_id"))
    return expanded.join(base, [*keys, "_base_ord"]).select(*keys, "batch_id",
                                                            "base_batch_id", "lag")


def baseline_size(pairs: DataFrame, keys: list[str]) -> DataFrame:
    return pairs.groupBy(*keys, "batch_id").agg(F.count("*").cast("int").alias("baseline_size"))

