"""Per-batch profiles in tall form.

Every profile is one aggregation grouped by batch (and column), so a thousand
batches cost one job.  Distinct counts use a tall (batch, column, value) count
rather than several count-distinct aggregates, which Spark would expand into
one copy of every row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import round6
from .ranks import exact_quantiles
from ..sources.tables import ORDER_COLUMNS, ORDER_NUMERIC, ORDER_TYPES

QUANTILES = [0.05, 0.5, 0.95]
CATEGORY_LIMIT = 40     # text columns with more distinct values get no distribution
SAMPLE_SIZE = 512       # bounded numeric sample per batch
TOP_VALUES = 8


def table_profile(df: DataFrame, columns: list[str] = ORDER_COLUMNS,
                  batch: str = "batch_id") -> DataFrame:
    """Row count, column count and duplicate-row rate per batch.

    duplicate_rate = (rows - distinct rows over ``columns``) / max(1, rows);
    null equals null and NaN equals NaN (Spark normalises both in grouping keys).
    Two-stage hash aggregation: rows are first combined per distinct row
    map-side, so a heavily repeated row never lands whole on one task."""
    per_row = df.groupBy(batch, *columns).agg(F.count("*").alias("_copies"))
    return per_row.groupBy(batch).agg(
        F.sum("_copies").alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        ((F.sum("_copies") - F.count("*")) / F.greatest(F.sum("_copies"), F.lit(1)))
        .cast("double").alias("duplicate_rate"))


def _tall_values(df: DataFrame, columns: list[str], batch: str) -> DataFrame:
    """(batch, column_name, value text) for every row and column.  Doubles get
    +0.0 added so that -0.0 and 0.0 count as one value; NaN stays one value."""
    dtypes = dict(df.dtypes)
    exprs = []
    for c in columns:
        v = F.col(c)
        if dtypes[c] in ("double", "float"):
            v = v + F.lit(0.0)
        exprs.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")))
    return df.select(batch, F.explode(F.array(*exprs)).alias("_cv")).select(
        batch, "_cv.column_name", "_cv.value")


def value_counts(df: DataFrame, columns: list[str], batch: str = "batch_id") -> DataFrame:
    """(batch, column_name, value, value_count) for non-null values."""
    return (_tall_values(df, columns, batch).where(F.col("value").isNotNull())
            .groupBy(batch, "column_name", "value").agg(F.count("*").alias("value_count")))


def column_profile(df: DataFrame, columns: list[str] = ORDER_COLUMNS,
                   numeric: list[str] = ORDER_NUMERIC, types: dict = ORDER_TYPES,
                   batch: str = "batch_id") -> DataFrame:
    """Per (batch, column): null and distinct counts and numeric summaries.

    Numeric statistics are exact: percentiles interpolate linearly between
    order statistics, NaN sorts above every number, results are rounded to 6
    decimals and a NaN or infinite result becomes null."""
    aggs = [F.count("*").alias("_n")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std")]
    wide = df.groupBy(batch).agg(*aggs)
    # exact percentiles from per-value counts and distributed running counts,
    # so no task holds a whole batch's distinct values
    num_counts = (df.select(batch, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("double") + F.lit(0.0)).alias("value"))
        for c in numeric])).alias("_v")).select(batch, "_v.*")
        .where(F.col("value").isNotNull())
        .groupBy(batch, "column_name", "value").agg(F.count("*").alias("cnt")))
    quant = exact_quantiles(num_counts, [batch, "column_name"], QUANTILES)
    rows = []
    for c in columns:
        num = c in numeric

        def stat(name, c=c, num=num):
            return round6(F.col(f"{c}__{name}")) if num else F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
            F.col(f"{c}__nulls").alias("null_count"),
            (F.col(f"{c}__nulls") / F.greatest(F.col("_n"), F.lit(1))).alias("null_rate"),
            stat("min").alias("min_value"), stat("max").alias("max_value"),
            stat("mean").alias("mean_value"), stat("std").alias("std_value")))
    tall = wide.select(batch, F.explode(F.array(*rows)).alias("_r")).select(batch, "_r.*")
    quantiles = quant.select(batch, "column_name", round6(F.col("q0")).alias("p05"),
                             round6(F.col("q1")).alias("median_value"), round6(F.col("q2")).alias("p95"))
    tall = tall.join(quantiles, [batch, "column_name"], "left")
    distinct = (value_counts(df, columns, batch).groupBy(batch, "column_name")
                .agg(F.count("*").alias("distinct_count")))
    out = tall.join(distinct, [batch, "column_name"], "left")
    return out.select(batch, "column_name", "data_type", "null_count", "null_rate",
                      F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                      "min_value", "max_value", "mean_value", "median_value", "std_value",
                      "p05", "p95")


def value_distribution(df: DataFrame, columns: list[str], batch: str = "batch_id",
                       limit: int = CATEGORY_LIMIT) -> DataFrame:
    """Value counts of text columns with at most ``limit`` distinct non-null
    values in the batch; wider columns give no rows."""
    counts = value_counts(df, columns, batch)
    narrow = (counts.groupBy(batch, "column_name").agg(F.count("*").alias("_distinct"))
              .where(F.col("_distinct") <= limit).select(batch, "column_name"))
    return counts.join(narrow, [batch, "column_name"], "left_semi")


def numeric_sample(df: DataFrame, column: str = "amount", key: list[str] = ("row_number",),
                   batch: str = "batch_id", size: int = SAMPLE_SIZE, seed: int = 17) -> DataFrame:
    """A reproducible sample without replacement of up to ``size`` non-null values
    per batch.  Rows are ranked by a hash of (seed, batch, key); the limit is
    applied per group before the shuffle (WindowGroupLimit), so a huge batch
    ships at most ``size`` rows per task."""
    rank_key = F.xxhash64(F.lit(seed), F.col(batch), *[F.col(k) for k in key])
    w = Window.partitionBy(batch).orderBy(rank_key, F.col(column))
    return (df.where(F.col(column).isNotNull())
            .select(batch, F.col(column).cast("double").alias("value"),
                    F.row_number().over(w).alias("_rank"))
            .where(F.col("_rank") <= size).select(batch, "value"))


def time_range(order_feed: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Extremes of the order time text (character order, unparsed) and of the
    extraction time per batch."""
    return order_feed.groupBy(batch).agg(
        F.min("ordered_at").alias("min_ordered_at"), F.max("ordered_at").alias("max_ordered_at"),
        F.min("extracted_at").alias("min_extracted_at"),
        F.max("extracted_at").alias("max_extracted_at"))


def approx_column_profile(df: DataFrame, columns: list[str] = ORDER_COLUMNS,
                          quantile_column: str = "amount", batch: str = "batch_id",
                          lg_k: int = 12, accuracy: int = 10000) -> DataFrame:
    """Approximate distinct counts (HLL sketches, about 1.6 % standard error at
    lg_k 12, exact for small counts) and amount quantiles (rank error 1/accuracy)
    with memory bounded per group, for batches too large for exact profiling."""
    dtypes = dict(df.dtypes)
    aggs = []
    for c in columns:
        v = F.col(c)
        if dtypes[c] in ("double", "float"):
            v = (v + F.lit(0.0)).cast("string")
        elif dtypes[c] == "string":
            # the sketch skips empty strings: prefix every text so '' counts
            v = F.concat(F.lit("~"), v)
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).alias(f"{c}__d"))
    q = F.col(quantile_column).cast("double")
    aggs.append(F.percentile_approx(F.when(~F.isnan(q), q),
                                    F.array(*[F.lit(x) for x in QUANTILES]), accuracy).alias("_q"))
    wide = df.groupBy(batch).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__d").cast("bigint").alias("approx_distinct"),
                     *[(F.get(F.col("_q"), i) if c == quantile_column else F.lit(None).cast("double"))
                       .alias(name) for i, name in enumerate(["approx_p05", "approx_median",
                                                               "approx_p95"])])
            for c in columns]
    return wide.select(batch, F.explode(F.array(*rows)).alias("_r")).select(batch, "_r.*")


def top_values(df: DataFrame, column: str = "status", batch: str = "batch_id",
               k: int = TOP_VALUES) -> DataFrame:
    """The ``k`` most frequent non-null values per batch with their share of all
    rows of the batch; ties by value in binary order."""
    totals = df.groupBy(batch).agg(F.count("*").alias("_rows"))
    counts = (df.where(F.col(column).isNotNull()).groupBy(batch, F.col(column).alias("value"))
              .agg(F.count("*").alias("value_count")))
    w = Window.partitionBy(batch).orderBy(F.col("value_count").desc(), F.col("value").asc())
    ranked = counts.withColumn("value_rank", F.row_number().over(w)).where(F.col("value_rank") <= k)
    return (ranked.join(totals, batch)
            .select(batch, F.col("value_rank").cast("int"), "value", "value_count",
                    (F.col("value_count") / F.col("_rows")).alias("share")))


def delivered_fields(items: DataFrame, fields: list[str], types: dict,
                     batch: str = "batch_id") -> DataFrame:
    """(batch, column_name, data_type) for fields non-null in at least one item."""
    wide = items.groupBy(batch).agg(*[F.count(f).alias(f) for f in fields])
    tall = wide.select(batch, F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.lit(types[f]).alias("data_type"),
                 F.col(f).alias("_present")) for f in fields])).alias("_f"))
    return (tall.where(F.col("_f._present") > 0)
            .select(batch, "_f.column_name", "_f.data_type"))
