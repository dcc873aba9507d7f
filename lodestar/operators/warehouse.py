"""Asset tables by batch, with a log of the (batch, asset) pairs that are complete.

Assets are built in lineage order; each reads the written tables of its parents.  A table
has one partition for each step that wrote to it, with rows sorted by batch: a folder for
each batch and asset would cost more time than the rows in it.  A pair enters the log, with
the number of its step, only after all its files are in place, and rows of steps that are
not in the log of their asset do not count.  A restart reads the log and builds what is missing: pairs that were stopped,
failed or blocked before.  Batches are built in groups, and the assets of a group level
by level, so that a stop costs at most one level of one group."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import sinks
from .runs import pending_stages

CURRENT = "current"     # the one batch of a reference asset
LOG = "batch_id string, asset_id string, status string, row_count bigint, reason string, attempt bigint"


@dataclass(frozen=True)
class Asset:
    """How to build one asset.  ``rows`` gets a function from a parent's id to its rows
    and returns those of the asset; ``failures`` returns (batch_id, reason, ...) of
    batches that must not be built.  ``reference`` assets have no batches."""
    rows: Callable[[Callable[[str], DataFrame]], DataFrame]
    failures: Callable[[Callable[[str], DataFrame]], DataFrame] | None = None
    reference: bool = False


def build_log(spark: SparkSession, path: str) -> DataFrame:
    """The last outcome of every (batch, asset) pair built at ``path``."""
    return sinks.latest_per_key(sinks.read_or_empty(spark, f"{path}/log", LOG), ["batch_id", "asset_id"], ["attempt"])


def declared(plan: dict[str, Asset]) -> dict:
    """The schema of every asset's table, also while it holds no rows."""
    frames: dict[str, DataFrame] = {}
    for asset, how in plan.items():
        frames[asset] = how.rows(frames.__getitem__)
    return {a: (f.withColumn("batch_id", F.lit(CURRENT)) if plan[a].reference else f).schema for a, f in frames.items()}


def logged_steps(log: DataFrame) -> dict[str, list[int]]:
    """The steps whose rows count, by asset."""
    done = log.where("status = 'succeeded'").groupBy("asset_id").agg(F.collect_set("attempt").alias("steps"))
    return {r.asset_id: r.steps for r in done.collect()}


def asset_rows(spark: SparkSession, path: str, asset: str, how: Asset, schema, batches: list[str],
               steps: dict[str, list[int]]) -> DataFrame:
    """Written rows of one asset: those of ``batches``, or all of a reference asset.
    ``steps``: see ``logged_steps``."""
    stored = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    rows = sinks.read_or_empty(spark, f"{path}/{asset}", stored).where(F.col("epoch").isin(steps.get(asset, []))).drop("epoch")
    return rows.drop("batch_id") if how.reference else rows.where(F.col("batch_id").isin(batches))


def build(spark: SparkSession, path: str, plan: dict[str, Asset], assets: DataFrame, ancestors: dict[str, set[str]],
          batches: DataFrame, group: int = 500) -> DataFrame:
    """Build the assets of ``plan``, given in lineage order, for all ``batches`` that lack
    them; returns the log.

    A batch that fails for an asset is blocked for those with the asset among their
    ``ancestors``, and all other assets of the batch are still built.  ``group`` batches
    are built at a time; only their ids and outcomes pass through the driver.  Feeds must
    not change between a stop and the restart."""
    steps = logged_steps(build_log(spark, path))
    batches = batches.select("batch_id").distinct()
    schemas, last = declared(plan), ""

    def build_group(ids: list[str], reference: bool) -> None:
        part = {k: a for k, a in plan.items() if a.reference == reference}
        _build_group(spark, path, plan, part, schemas, _pending(spark, path, assets, ids), ancestors, steps)

    build_group([CURRENT], True)
    while True:
        ids = [r.batch_id for r in batches.where(F.col("batch_id") > last).orderBy("batch_id").limit(group).collect()]
        if not ids:
            return build_log(spark, path)
        build_group(ids, False)
        last = ids[-1]


def _pending(spark: SparkSession, path: str, assets: DataFrame, ids: list[str]) -> dict[str, list[str]]:
    """Batches among ``ids`` that each asset still lacks."""
    stage = F.struct(F.col("asset_id").alias("asset"), "status")
    told = build_log(spark, path).where(F.col("batch_id").isin(ids)).groupBy("batch_id").agg(F.collect_list(stage).alias("stages"))
    runs = spark.createDataFrame([(i,) for i in ids], "batch_id string").join(told, "batch_id", "left").withColumn(
        "status", F.lit("running"))
    found: dict[str, list[str]] = {}
    for r in pending_stages(runs, assets).collect():
        found.setdefault(r.asset_id, []).append(r.batch_id)
    return found


def _levels(plan: dict[str, Asset], ancestors: dict[str, set[str]]) -> list[list[str]]:
    """Assets in steps: each depends on assets of earlier steps alone."""
    depth: dict[str, int] = {}
    for asset in plan:
        depth[asset] = max((depth[a] + 1 for a in ancestors.get(asset, ()) if a in depth), default=0)
    return [[a for a in plan if depth[a] == d] for d in sorted(set(depth.values()))]


def _build_group(spark, path, plan, part, schemas, pending, ancestors, steps) -> None:
    lost: dict[str, dict[str, str]] = {}        # asset -> batch -> reason

    def build_asset(asset: str, step: int) -> list[tuple]:
        """Write one asset; returns its log rows."""
        how, wanted = plan[asset], pending[asset]
        gone = {b: f"{a} has no such batch" for a in ancestors.get(asset, ()) for b in lost.get(a, ())}
        status = dict.fromkeys(gone, "blocked")

        def reader(batches: list[str]):
            return lambda parent: asset_rows(spark, path, parent, plan[parent], schemas[parent], batches, steps)

        possible = [b for b in wanted if b not in gone]
        if how.failures and possible:
            for r in how.failures(reader(possible)).where(F.col("batch_id").isin(possible)).collect():
                gone[r.batch_id], status[r.batch_id] = r.reason, "failed"
        ready, counts = [b for b in possible if b not in gone], {}
        if ready:
            rows = how.rows(reader(ready))
            rows = rows.withColumn("batch_id", F.lit(CURRENT)) if how.reference else rows.where(F.col("batch_id").isin(ready))
            sinks.write_epoch(rows, f"{path}/{asset}", step)
            written = sinks.read_or_empty(spark, f"{path}/{asset}", "batch_id string, epoch long").where(F.col("epoch") == step)
            counts = {r.batch_id: r["count"] for r in written.groupBy("batch_id").count().collect()}
        lost[asset] = gone
        return [(b, asset, status.get(b, "succeeded"), None if b in gone else counts.get(b, 0), gone.get(b), step)
                for b in wanted]

    for level in _levels(part, ancestors):
        if not any(a in pending for a in level):
            continue
        step = (sinks.read_or_empty(spark, f"{path}/log", LOG).agg(F.max("attempt")).first()[0] or 0) + 1
        with ThreadPoolExecutor(len(level)) as pool:     # small writes of one level share the cluster
            builds = [pool.submit(build_asset, a, step) for a in level if a in pending]
        complete = [row for b in builds if not b.exception() for row in b.result()]
        if complete:
            spark.createDataFrame(complete, LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
            for asset in {row[1] for row in complete if row[2] == "succeeded"}:
                steps.setdefault(asset, []).append(step)
        for b in builds:
            b.result()      # raises what stopped a build
