"""Monitors that compare each batch with its baseline of earlier batches.

Each monitor reads tall profiles (one row per batch, or per batch and column or
value), never raw rows, except the distribution test, which reads per-value
counts that were pre-aggregated per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import array_median, ks_pvalue, with_robust_bounds, xlog2_ratio
from .baseline import MIN_BASELINE, baseline_pairs, with_baseline_values
from .ranks import running_sums

KEY = "dataset_id"


def _keyed(df: DataFrame, dataset: str | None) -> DataFrame:
    return df if KEY in df.columns else df.withColumn(KEY, F.lit(dataset or "dataset"))


def volume_bounds(counts: DataFrame, value: str = "row_count", rel: float = 0.25,
                  floor_abs: float = 1.0, dataset: str | None = None) -> DataFrame:
    """Robust bounds of ``value`` for every judged batch (baseline of >= 8)."""
    d = with_baseline_values(_keyed(counts, dataset), value, [KEY])
    d = (d.withColumn("baseline_size", F.size("baseline").cast("int"))
         .where(F.col("baseline_size") >= MIN_BASELINE))
    d = with_robust_bounds(d, "baseline", rel, floor_abs)
    return d.select(KEY, "batch_id", value, "baseline_size", "center", "lower", "upper",
                    ((F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper"))).alias("flagged"))


def volume_anomalies(counts: DataFrame, dataset: str | None = None) -> DataFrame:
    return (volume_bounds(counts, dataset=dataset).where("flagged")
            .select(KEY, "batch_id", "row_count", "center", "lower", "upper",
                    F.lit("critical").alias("severity")))


def duplicate_anomalies(table_profile: DataFrame, jump: float = 0.05,
                        dataset: str | None = None) -> DataFrame:
    """Batches whose duplicate-row rate exceeds the baseline median by ``jump``."""
    d = with_baseline_values(_keyed(table_profile, dataset), "duplicate_rate", [KEY])
    return (d.where(F.size("baseline") >= MIN_BASELINE)
            .withColumn("baseline_median", array_median(F.col("baseline")))
            .where(F.col("duplicate_rate") > F.col("baseline_median") + jump)
            .select(KEY, "batch_id", "duplicate_rate", "baseline_median",
                    F.lit("critical").alias("severity")))


def null_spike_anomalies(column_profile: DataFrame, table_profile: DataFrame,
                         jump: float = 0.08, min_rows: int = 30,
                         dataset: str | None = None) -> DataFrame:
    """(batch, column) pairs whose null rate exceeds the baseline median by
    ``jump``; judged when the batch has >= ``min_rows`` rows and the column was
    profiled in >= 8 baseline batches."""
    cp = _keyed(column_profile, dataset)
    rows = table_profile.select("batch_id", "row_count")
    d = (cp.select(KEY, "batch_id", "column_name", "null_rate")
         .withColumn("baseline", F.collect_list("null_rate").over(
             Window.partitionBy(KEY, "column_name").orderBy("batch_id").rowsBetween(-12, -1))))
    return (d.join(rows, "batch_id")
            .where((F.size("baseline") >= MIN_BASELINE) & (F.col("row_count") >= min_rows))
            .withColumn("baseline_median", array_median(F.col("baseline")))
            .where(F.col("null_rate") > F.col("baseline_median") + jump)
            .select(KEY, "batch_id", "column_name", "null_rate", "baseline_median",
                    F.lit("critical").alias("severity")))


def category_drift(distribution: DataFrame, batches: DataFrame, batch_rows: DataFrame,
                   threshold: float = 0.12, min_rows: int = 30,
                   dataset: str | None = None) -> DataFrame:
    """Jensen-Shannon divergence (base 2) between each batch's value mix and the
    pooled mix of its baseline batches, per column.

    ``distribution``: (batch_id, column_name, value, value_count);
    ``batches``: batches that count as baseline members; ``batch_rows``:
    (batch_id, rows) used for the minimum-size condition."""
    # The distribution is a small profile table read four times below:
    # materialise it once in the shared checkpoint folder.
    distribution = distribution.checkpoint()
    pairs = baseline_pairs(_keyed(batches.select("batch_id").distinct(), dataset), [KEY])
    sizes = pairs.groupBy("batch_id").agg(F.count("*").alias("baseline_size"))
    eligible = (sizes.where(F.col("baseline_size") >= MIN_BASELINE)
                .join(batch_rows.where(F.col("rows") >= min_rows), "batch_id", "left_semi"))
    current = distribution.join(eligible, "batch_id", "left_semi")
    judged_cols = current.select("batch_id", "column_name").distinct()
    pooled = (pairs.join(eligible, "batch_id", "left_semi")
              .join(distribution.withColumnRenamed("batch_id", "base_batch_id"), "base_batch_id")
              .groupBy("batch_id", "column_name", "value")
              .agg(F.sum("value_count").alias("base_count"))
              .join(judged_cols, ["batch_id", "column_name"], "left_semi"))
    both = (current.select("batch_id", "column_name", "value",
                           F.col("value_count").alias("cur_count"))
            .join(pooled, ["batch_id", "column_name", "value"], "full")
            .fillna(0, ["cur_count", "base_count"]))
    w = Window.partitionBy("batch_id", "column_name")
    # without any counted value on one side there is no mix to compare, hence no finding
    p = F.try_divide("base_count", F.sum("base_count").over(w))
    q = F.try_divide("cur_count", F.sum("cur_count").over(w))
    terms = both.select("batch_id", "column_name", p.alias("p"), q.alias("q"))
    m = (F.col("p") + F.col("q")) / 2
    div = (terms.groupBy("batch_id", "column_name")
           .agg((F.lit(0.5) * F.sum(xlog2_ratio(F.col("p"), m))
                 + F.lit(0.5) * F.sum(xlog2_ratio(F.col("q"), m))).alias("divergence")))
    return (div.where(F.col("divergence") > threshold)
            .select("batch_id", "column_name", "divergence", F.lit("warning").alias("severity")))


def numeric_drift(values: DataFrame, batch_rows: DataFrame, column: str = "amount",
                  d_threshold: float = 0.30, p_threshold: float = 0.01, min_rows: int = 30,
                  dataset: str | None = None, judged: list[str] | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of each batch's values against the
    pooled values of its baseline batches.  ``judged`` names the batches whose
    verdicts are wanted; by default all.

    Values are first counted per (batch, value), the pooled baseline is the
    sum of those counts over the baseline batches, and the statistic D is the
    largest gap between the two running (cumulative) distributions."""
    vals = values.where(F.col(column).isNotNull() & ~F.isnan(F.col(column)))
    pairs = baseline_pairs(_keyed(batch_rows.select("batch_id"), dataset), [KEY])
    if judged is not None:
        pairs = pairs.where(F.col("batch_id").isin(judged)).checkpoint()    # a row per batch and baseline batch
        compared = pairs.select("batch_id").union(pairs.select("base_batch_id")).distinct()
        vals = vals.join(F.broadcast(compared), "batch_id", "left_semi")
    # per-(batch, value) counts are read twice (current and pooled): materialise once
    counts = (vals.groupBy("batch_id", F.col(column).alias("value")).agg(F.count("*").alias("cnt"))
              .checkpoint())
    sizes = pairs.groupBy("batch_id").agg(F.count("*").alias("baseline_size"))
    eligible = (sizes.where(F.col("baseline_size") >= MIN_BASELINE)
                .join(batch_rows.where(F.col("rows") >= min_rows), "batch_id", "left_semi")
                .select("batch_id"))
    current = counts.join(eligible, "batch_id", "left_semi").select(
        "batch_id", "value", F.col("cnt").alias("cur"))
    pooled = (pairs.join(eligible, "batch_id", "left_semi")
              .join(counts.withColumnRenamed("batch_id", "base_batch_id"), "base_batch_id")
              .groupBy("batch_id", "value").agg(F.sum("cnt").alias("base")))
    both = current.join(pooled, ["batch_id", "value"], "full").fillna(0, ["cur", "base"])
    cum = running_sums(both, ["batch_id"], "value", ["cur", "base"])
    totals = both.groupBy("batch_id").agg(F.sum("cur").alias("n"), F.sum("base").alias("m"))
    stat = (cum.join(totals, "batch_id")
            .groupBy("batch_id", "n", "m")
            .agg(F.max(F.abs(F.col("run_cur") / F.col("n") - F.col("run_base") / F.col("m"))).alias("D"))
            .where((F.col("n") >= min_rows) & (F.col("m") >= min_rows)))
    p = ks_pvalue(F.col("D"), F.col("n"), F.col("m"))
    return (stat.select("batch_id", F.col("D").alias("ks_statistic"), p.alias("p_value"))
            .where((F.col("ks_statistic") > d_threshold) & (F.col("p_value") < p_threshold))
            .withColumn("severity", F.lit("warning")))


def metric_anomalies(metrics: DataFrame, rel: float = 0.40, floor_abs: float = 100.0,
                     prefix: str = "revenue:", exclude: tuple = ("revenue:Unmatched",),
                     dataset: str | None = None) -> DataFrame:
    """Business metrics outside robust bounds of the baseline batches.

    Keys judged for a batch are those present in any of its baseline batches;
    a key missing from a batch counts 0 there; new keys are not flagged."""
    # the metric table (one row per batch and key) is read four times below:
    # materialise it once in the shared checkpoint folder
    metrics = metrics.checkpoint()
    batches = metrics.select("batch_id").distinct()
    pairs = baseline_pairs(_keyed(batches, dataset), [KEY])
    sizes = pairs.groupBy("batch_id").agg(F.count("*").alias("baseline_size"))
    judged_pairs = pairs.join(sizes.where(F.col("baseline_size") >= MIN_BASELINE), "batch_id",
                              "left_semi").select("batch_id", "base_batch_id")
    m = metrics.where(F.col("metric_key").startswith(prefix)
                      & ~F.col("metric_key").isin(*exclude))
    base_m = m.select(F.col("batch_id").alias("base_batch_id"), "metric_key",
                      F.col("value").alias("base_value"))
    keys = (judged_pairs.join(base_m, "base_batch_id")
            .select("batch_id", "metric_key").distinct())
    grid = (keys.join(judged_pairs, "batch_id")
            .join(base_m, ["base_batch_id", "metric_key"], "left")
            .groupBy("batch_id", "metric_key")
            .agg(F.collect_list(F.coalesce("base_value", F.lit(0.0))).alias("baseline"))
            .checkpoint())   # one row per (batch, key): materialised before the array math
    cur = m.select("batch_id", "metric_key", "value")
    # bounds are computed on the materialised grid before the join, so the
    # outlier filter below refers to plain columns instead of being pushed
    # down with the array expressions inlined into it
    bounds = with_robust_bounds(grid, "baseline", rel, floor_abs).drop("baseline")
    scored = (bounds.join(cur, ["batch_id", "metric_key"], "left")
              .withColumn("value", F.coalesce("value", F.lit(0.0))))
    delta = F.round((F.col("value") - F.col("center"))
                    / F.greatest(F.col("center"), F.lit(1.0)) * 100, 2)
    return (scored.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
            .select("batch_id", "metric_key", "value", "center", "lower", "upper",
                    delta.alias("delta_pct"), F.lit("critical").alias("severity")))


def schema_drift(fields: DataFrame, dataset: str | None = None) -> DataFrame:
    """Fields added or removed compared with the previous batch that delivered
    fields.  ``fields``: (batch_id, column_name) delivered."""
    fields = fields.checkpoint()   # small, read three times
    batches = fields.select("batch_id").distinct()
    prev = (baseline_pairs(_keyed(batches, dataset), [KEY], depth=1)
            .select("batch_id", F.col("base_batch_id").alias("prev_batch_id")))
    cur = fields.select("batch_id", "column_name", F.lit(True).alias("_now"))
    before = (prev.join(fields.withColumnRenamed("batch_id", "prev_batch_id"), "prev_batch_id")
              .select("batch_id", "column_name", F.lit(True).alias("_before")))
    cmp = (cur.join(prev.select("batch_id"), "batch_id", "left_semi")
           .join(before, ["batch_id", "column_name"], "full"))
    change = (F.when(F.col("_before").isNull(), F.lit("added"))
              .when(F.col("_now").isNull(), F.lit("removed")))
    return (cmp.select("batch_id", "column_name", change.alias("change"))
            .where(F.col("change").isNotNull())
            .withColumn("severity", F.when(F.col("change") == "removed", F.lit("critical"))
                        .otherwise(F.lit("warning"))))


def run_failure_findings(run_log: DataFrame, health: float = 30.0) -> DataFrame:
    """A critical pipeline-failure finding per failed run, on the asset of its
    first failed stage."""
    first_failed = F.get(F.filter("stages", lambda s: s["status"] == "failed"), 0)
    return (run_log.where(F.col("status") == "failed")
            .select("run_id", "batch_id", first_failed["asset"].alias("asset_id"),
                    first_failed["error"].alias("error"),
                    F.lit("pipeline_failure").alias("kind"), F.lit("critical").alias("severity"),
                    F.lit(float(health)).alias("health")))


def materializations(run_log: DataFrame) -> DataFrame:
    """(asset, materialized_at, run_id): succeeded stages of succeeded runs, at
    the run's finish time."""
    return (run_log.where((F.col("status") == "succeeded") & F.col("finished_at").isNotNull())
            .select("run_id", "finished_at", F.explode("stages").alias("s"))
            .where(F.col("s.status") == "succeeded")
            .select(F.col("s.asset").alias("asset"),
                    F.col("finished_at").alias("materialized_at"), "run_id"))


def freshness_sweep(run_log: DataFrame, as_of, threshold_seconds: int = 180,
                    health_cap: int = 40) -> DataFrame:
    """Assets whose last materialisation at or before ``as_of`` is older than
    the threshold."""
    as_of_col = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    last = (materializations(run_log).where(F.col("materialized_at") <= as_of_col)
            .groupBy(F.col("asset").alias("asset_id"))
            .agg(F.max("materialized_at").alias("last_materialized")))
    age = (F.unix_micros(as_of_col) - F.unix_micros("last_materialized")) / 1e6
    return (last.where(age > threshold_seconds)
            .select("asset_id", "last_materialized", F.round(age).cast("bigint").alias("age_seconds"),
                    F.lit("critical").alias("severity"), F.lit(health_cap).alias("health_cap")))


def batch_calendar(spark, start, end, step_minutes: int) -> DataFrame:
    """Expected batch slots start, start + step, ... while < end, generated as a
    distributed range."""
    from ..functions.text import batch_id_of
    bounds = spark.range(1).select(F.lit(start).cast("timestamp").alias("s"),
                                   F.lit(end).cast("timestamp").alias("e"))
    n = bounds.select(F.ceil((F.unix_seconds("e") - F.unix_seconds("s"))
                             / (step_minutes * 60)).alias("n")).first()["n"]
    slots = spark.range(0, max(int(n or 0), 0)).select(
        (F.lit(start).cast("timestamp")
         + F.make_dt_interval(mins=F.col("id") * step_minutes)).alias("slot_start"))
    slots = slots.where(F.col("slot_start") < F.lit(end).cast("timestamp"))
    return slots.select("slot_start", batch_id_of(F.col("slot_start")).alias("batch_id"))


def missing_batches(calendar: DataFrame, counts: DataFrame) -> DataFrame:
    """Calendar slots joined to arrivals; slots without rows count 0 and are missing."""
    rc = F.coalesce("row_count", F.lit(0)).cast("bigint")
    return (calendar.join(counts.select("batch_id", "row_count"), "batch_id", "left")
            .select("slot_start", "batch_id", rc.alias("row_count"), (rc == 0).alias("missing")))
