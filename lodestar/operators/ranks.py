"""Distributed running sums and exact quantiles.

Running (cumulative) sums in value order are the core of the two-sample KS
statistic and of exact percentiles.  A window per group would put a whole
group — one batch's distinct values — in one task.  Here the rows are
range-partitioned by (group, value), so a huge group is spread over many
partitions; each partition computes its local running sums, and the totals of
earlier partitions of the same group (a table of at most partitions x groups
rows) are added as offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PID = "_pid"


def running_sums(df: DataFrame, keys: list[str], order: str, sums: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ``run_<c>`` = sum of ``c`` over rows of the same ``keys`` with
    ``order`` at or before the row's, for each ``c`` in ``sums``.  Rows must be
    unique per (keys, order).  No task holds more than one range partition."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Partition ids must stay fixed between the two uses below, so the
    # range-partitioned rows are checkpointed (the range bounds come from a
    # sample and could differ if recomputed).
    ranged = (df.repartitionByRange(n, *keys, order).withColumn(PID, F.spark_partition_id())
              .checkpoint())
    w = Window.partitionBy(PID, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(*df.columns, PID, *[F.sum(c).over(w).alias(f"_loc_{c}") for c in sums])
    totals = ranged.groupBy(PID, *keys).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(PID, *keys, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0))
                                          .alias(f"_off_{c}") for c in sums])
    return (local.join(offsets, [PID, *keys])
            .select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"run_{c}")
                                   for c in sums]))


def exact_quantiles(counts: DataFrame, keys: list[str], probs: list[float],
                    value: str = "value", count: str = "cnt") -> DataFrame:
    """Linear-interpolation quantiles per ``keys`` from (keys, value, count)
    rows, one value per row: columns q0, q1, ... for ``probs``.  NaN sorts
    above every number, as in Spark's ordering of doubles."""
    run = running_sums(counts, keys, value, [count])
    n = counts.groupBy(*keys).agg(F.sum(count).alias("_n"))
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(p)
        targets += [F.floor(pos).cast("long").alias(f"_lo{i}"), F.ceil(pos).cast("long").alias(f"_hi{i}"),
                    (pos - F.floor(pos)).alias(f"_fr{i}")]
    tgt = n.select(*keys, *targets)
    j = run.join(tgt, keys)
    before = F.col(f"run_{count}") - F.col(count)
    after = F.col(f"run_{count}")
    aggs = []
    for i in range(len(probs)):
        for side in ("lo", "hi"):
            r = F.col(f"_{side}{i}")
            aggs.append(F.max(F.when((before <= r) & (r < after), F.col(value))).alias(f"_v{side}{i}"))
        aggs.append(F.first(f"_fr{i}").alias(f"_fr{i}"))
    picked = j.groupBy(*keys).agg(*aggs)
    outs = [F.when(F.col(f"_fr{i}") == 0, F.col(f"_vlo{i}"))
            .otherwise(F.col(f"_vlo{i}") + F.col(f"_fr{i}") * (F.col(f"_vhi{i}") - F.col(f"_vlo{i}")))
            .alias(f"q{i}") for i in range(len(probs))]
    return picked.select(*keys, *outs)
