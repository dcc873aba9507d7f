"""Data of the estate's detail pages and owner reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import reports, warehouse as wh
from ..session import fresh_path
from . import materialize as mt, quality
from .inputs import Inputs

NOT_PROFILED = ("batch_id", "row_number", "extracted_at")
PROFILES, RESULTS = 24, 40      # newest entries on a page


def _reached(reach: DataFrame, of: str, other: str, name: str) -> DataFrame:
    """(asset_id, map of the datasets at the ``other`` end and their distance)."""
    return reach.groupBy(F.col(of).alias("asset_id")).agg(
        F.map_from_entries(F.collect_list(F.struct(other, "distance"))).alias(name))


def recent_profiles(spark: SparkSession, path: str, plan: dict[str, wh.Asset], log: DataFrame, k: int = PROFILES) -> DataFrame:
    """(asset_id, batch_id, row_count, duplicate_rate) of the latest ``k`` batches with rows
    of every asset in the warehouse at ``path``.  Only these batches are read."""
    newest = Window.partitionBy("asset_id").orderBy(F.desc("batch_id"))
    batches: dict[str, list[str]] = {}
    for r in log.where("row_count > 0").withColumn("k", F.row_number().over(newest)).where(F.col("k") <= k).collect():
        batches.setdefault(r.asset_id, []).append(r.batch_id)      # k for each core asset
    schemas, steps, found = wh.declared(plan), wh.logged_steps(log), None
    for asset, ids in batches.items():
        rows = wh.asset_rows(spark, path, asset, plan[asset], schemas[asset], ids, steps)
        if plan[asset].reference:
            rows = rows.withColumn("batch_id", F.lit(wh.CURRENT))
        copies = rows.groupBy("batch_id", *[c for c in rows.columns if c not in NOT_PROFILED]).agg(F.count("*").alias("n"))
        part = copies.groupBy("batch_id").agg(F.sum("n").alias("row_count"), F.count("*").alias("different")).select(
            F.lit(asset).alias("asset_id"), "batch_id", "row_count",
            ((F.col("row_count") - F.col("different")) / F.col("row_count")).alias("duplicate_rate"))
        found = part if found is None else found.union(part)
    return found


def dataset_detail(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per dataset for its page: lineage with distances, profiles of its latest
    batches, latest rule results and findings.

    Profiles come from the warehouse at ``path``, which is brought up to date first."""
    inp = Inputs(spark, data_dir)
    path = path or fresh_path(spark, "warehouse")
    mt.warehouse_backfill(spark, data_dir, path)
    log, reach = wh.build_log(spark, path), inp.lineage()[2]

    def newest_first(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
        listed = F.sort_array(F.collect_list(F.struct("place", *fields)))
        return rows.groupBy("asset_id").agg(F.transform(listed, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(name))

    by_batch = Window.partitionBy("asset_id").orderBy(F.desc("batch_id"))
    profiles = recent_profiles(spark, path, mt.core_assets(inp), log)
    _, results = quality._results(inp)
    results = results.withColumnRenamed("dataset_id", "asset_id").withColumn(
        "place", F.row_number().over(by_batch.orderBy(F.desc("batch_id"), "rule_id"))).where(F.col("place") <= RESULTS)
    findings = reports.recent_per_dataset(inp.table("findings")).groupBy(F.col("dataset_id").alias("asset_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("finding_rank", "finding_id"))), lambda r: r["finding_id"]).alias("findings"))
    page = inp.table("assets").select("asset_id")
    for part in (_reached(reach, "node_id", "start_id", "upstream"), _reached(reach, "start_id", "node_id", "downstream"),
                 newest_first(profiles.withColumn("place", F.row_number().over(by_batch)), "profiles",
                              ["batch_id", "row_count", "duplicate_rate"]),
                 newest_first(results, "results", ["batch_id", "rule_id", "status", "failed_count"]), findings):
        page = page.join(part, "asset_id", "left")
    none = {"upstream": F.create_map().cast("map<string,int>"), "downstream": F.create_map().cast("map<string,int>")}
    return page.select("asset_id", *[F.coalesce(c, none.get(c, F.array().cast(page.schema[c].dataType))).alias(c)
                                     for c in page.columns[1:]])
