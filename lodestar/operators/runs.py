"""The run log: admission, seeds, stage accounting, retries and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import sha256_seed
from ..functions.text import utc_date

GENERATED_ID = r"_[0-9]"   # generated asset ids carry '_' followed by digits; core ids do not
COMPLETED = ("succeeded", "failed")


def admission(run_log: DataFrame) -> DataFrame:
    """One admitted run per idempotency key: the earliest submission (then the
    smaller run_id) wins; ``duplicates`` counts the refused ones."""
    return run_log.groupBy("idempotency_key").agg(
        F.min_by(F.struct("run_id", "created_at"), F.struct("created_at", "run_id")).alias("_w"),
        (F.count("*") - 1).alias("duplicates")).select(
        "idempotency_key", "_w.run_id", "_w.created_at", "duplicates")


def seeds(run_log: DataFrame) -> DataFrame:
    return run_log.select("run_id", "idempotency_key", sha256_seed(F.col("idempotency_key")).alias("seed"))


def stage_accounting(run_log: DataFrame, assets: DataFrame) -> DataFrame:
    """Stage counts, total duration and rows extracted by root assets per run.

    Root assets (empty parent lists) are few and fixed by the registry's core,
    and are matched against stages by a join on the exploded stage rows."""
    stages = run_log.select("run_id", F.explode_outer("stages").alias("s"))
    roots = assets.where(F.size("parents") == 0).select(F.col("asset_id").alias("_asset"),
                                                        F.lit(True).alias("_root"))
    j = stages.join(roots, F.col("s.asset") == F.col("_asset"), "left")
    return j.groupBy("run_id").agg(
        F.count("s").cast("int").alias("stages_total"),
        F.count_if(F.col("s.status") == "succeeded").cast("int").alias("stages_succeeded"),
        F.count_if(F.col("s.status") == "failed").cast("int").alias("stages_failed"),
        F.coalesce(F.sum("s.duration_ms"), F.lit(0)).cast("bigint").alias("duration_ms"),
        F.coalesce(F.sum(F.when(F.col("_root"), F.col("s.rows"))), F.lit(0)).cast("bigint")
        .alias("records"))


def retry_resolution(run_log: DataFrame) -> DataFrame:
    # drop only the last ':retry:' suffix: the greedy group keeps earlier ones
    base = F.regexp_replace("idempotency_key", r"^(.*):retry:.*$", "$1")
    return run_log.groupBy(base.alias("base_key")).agg(
        F.count("*").alias("attempts"),
        F.coalesce(F.bool_or(F.col("status") == "succeeded"), F.lit(False)).alias("done"),
        F.coalesce(F.bool_or(F.col("status").isin("queued", "running")), F.lit(False)).alias("_busy")
    ).select("base_key", "attempts", "done", (~F.col("done") & ~F.col("_busy")).alias("needs_retry"))


def success_rate(run_log: DataFrame) -> DataFrame:
    completed = F.col("status").isin(*COMPLETED)
    return run_log.groupBy(utc_date(F.col("created_at")).alias("run_date")).agg(
        F.count_if(completed).alias("completed"),
        F.count_if(F.col("status") == "succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "queued").alias("backlog")).select(
        "run_date", "completed", "succeeded",
        F.when(F.col("completed") > 0, F.col("succeeded") / F.col("completed")).alias("success_rate"),
        "backlog")


def latest_runs(run_log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recent non-rejected runs (top-k, no global sort)."""
    w = Window.orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    top = (run_log.where(F.col("status") != "rejected")
           .orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(k))
    return top.select(F.row_number().over(w).cast("int").alias("run_rank"), "run_id", "batch_id",
                      "status", "trigger", "created_at")


def stage_failures(run_log: DataFrame) -> DataFrame:
    """Stage count, failures and exact median duration per asset.  The median
    comes from per-(asset, duration) counts and running counts, so an asset
    with very many runs is not sorted in one task."""
    from .ranks import exact_quantiles
    s = run_log.select(F.explode("stages").alias("s")).select("s.*")
    counts = (s.where(F.col("duration_ms").isNotNull())
              .groupBy("asset", F.col("duration_ms").cast("double").alias("value"))
              .agg(F.count("*").alias("cnt")))
    med = exact_quantiles(counts, ["asset"], [0.5]).withColumnRenamed("q0", "median_duration_ms")
    return (s.groupBy("asset").agg(F.count("*").alias("stage_runs"),
                                   F.count_if(F.col("status") == "failed").alias("failures"))
            .join(med, "asset", "left").select("asset", "stage_runs", "failures", "median_duration_ms"))


def pending_stages(run_log: DataFrame, assets: DataFrame) -> DataFrame:
    """(batch_id, asset_id) core assets not yet committed for each batch with a
    non-rejected run."""
    core = assets.where(~F.col("asset_id").rlike(GENERATED_ID)).select("asset_id")
    batches = run_log.where(F.col("status") != "rejected").select("batch_id").distinct()
    done = (run_log.select("batch_id", F.explode("stages").alias("s"))
            .where(F.col("s.status") == "succeeded")
            .select("batch_id", F.col("s.asset").alias("asset_id")).distinct())
    # one row with the ids of all core assets, spread over the batches
    ids = core.agg(F.collect_set("asset_id").alias("ids")).withColumn("every", F.lit(1))
    grid = batches.withColumn("every", F.lit(1)).join(ids, "every").select(
        "batch_id", F.explode("ids").alias("asset_id"))
    return grid.join(done, ["batch_id", "asset_id"], "left_anti")


def health_trend(run_log: DataFrame, scores: DataFrame, accounting: DataFrame,
                 k: int = 24) -> DataFrame:
    """The ``k`` newest completed runs, oldest first, with mean health over the
    run's stage assets (100 for assets without a score) and records."""
    runs = (run_log.where(F.col("status").isin(*COMPLETED))
            .orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(k))
    stages = runs.select("run_id", "created_at", F.explode_outer("stages").alias("s")) \
                 .select("run_id", "created_at", F.col("s.asset").alias("dataset_id"))
    h = stages.join(scores.select("dataset_id", "run_id", "health"), ["run_id", "dataset_id"], "left")
    mean = h.groupBy("run_id", "created_at").agg(
        F.avg(F.when(F.col("dataset_id").isNotNull(), F.coalesce("health", F.lit(100.0))))
        .alias("mean_health"))
    w = Window.orderBy(F.col("created_at").asc(), F.col("run_id").asc())
    return (mean.join(accounting.select("run_id", "records"), "run_id", "left")
            .select(F.row_number().over(w).cast("int").alias("trend_rank"), "run_id",
                    F.col("created_at").alias("started"), "mean_health", "records"))
