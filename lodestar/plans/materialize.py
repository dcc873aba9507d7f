"""Builds of the 19 core assets: the whole history into a warehouse, and the
scheduled run of one batch with its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import batch_time
from ..operators import (detect, health as hl, incidents as inc, lineage as ln, profile, rules as rl, sinks,
                         transforms as tx, warehouse as wh)
from ..operators.baseline import DEPTH
from ..operators.runs import GENERATED_ID
from ..session import fresh_path
from ..sources import feeds
from ..sources.tables import ORDER_COLUMNS, PAYMENT_FIELDS, PAYMENT_TYPES
from .faults import latest_batch
from .inputs import Inputs
from .quality import reference_tables

FEEDS = ("order_feed", "order_line_feed", "payment_pages", "shipment_feed", "stock_snapshots")


def core_assets(inp: Inputs) -> dict[str, wh.Asset]:
    """How each core asset is built, in lineage order: raw assets from the feeds, all
    others from the written tables of their parents."""
    Asset = wh.Asset
    return {
        "ref_countries": Asset(lambda read: inp.table("country_codes"), reference=True),
        "ref_customers": Asset(lambda read: inp.table("customer_directory"), reference=True),
        "ref_products": Asset(lambda read: inp.table("product_catalog"), reference=True),
        "src_orders": Asset(lambda read: inp.order_feed),
        "src_order_lines": Asset(lambda read: inp.table("order_line_feed")),
        "src_payments": Asset(lambda read: inp.payment_items().select("batch_id", *PAYMENT_FIELDS)),
        "src_shipments": Asset(lambda read: inp.table("shipment_feed")),
        "src_stock": Asset(lambda read: feeds.without_headers(inp.table("stock_snapshots"))),
        "stg_orders": Asset(lambda read: tx.clean_orders(read("src_orders"))),
        "stg_payments": Asset(lambda read: feeds.complete_payments(read("src_payments")),
                              lambda read: feeds.payment_batch_failures(read("src_payments"))),
        "stg_stock": Asset(lambda read: feeds.clean_stock(read("src_stock")),
                           lambda read: feeds.stock_batch_failures(read("src_stock"))),
        "cur_orders": Asset(lambda read: tx.fact_orders(read("stg_orders"), read("stg_payments"), read("ref_countries"))),
        "cur_shipments": Asset(lambda read: tx.fact_shipments(read("src_shipments"), read("stg_orders"))),
        "cur_order_lines": Asset(lambda read: tx.fact_order_lines(read("src_order_lines"), read("ref_products"))),
        "agg_country_revenue": Asset(lambda read: tx.country_revenue(read("cur_orders"))),
        "agg_daily_revenue": Asset(lambda read: tx.daily_revenue(read("cur_orders"))),
        "agg_payment_mix": Asset(lambda read: tx.payment_method_mix(read("stg_payments"))),
        "agg_stock_health": Asset(lambda read: tx.stock_health(read("stg_stock"), read("ref_products"))),
        "agg_category_revenue": Asset(lambda read: tx.category_revenue(read("cur_order_lines"))),
    }


def lineage_levels(assets: DataFrame) -> DataFrame:
    """(asset_id, level): number of core assets upstream, so that an asset's level is
    above those of all it is built from."""
    core = assets.where(~F.col("asset_id").rlike(GENERATED_ID))
    reach = ln.closure(ln.edges(core))
    lv = reach.groupBy(F.col("node_id").alias("asset_id")).agg(F.count_if(F.col("start_id") != F.col("node_id")).alias("level"))
    return (core.select("asset_id").join(lv, "asset_id", "left")
            .select("asset_id", F.coalesce("level", F.lit(0)).cast("int").alias("level")))


def core_ancestors(assets: DataFrame) -> dict[str, set[str]]:
    """The core assets that each core asset is built from, directly or not."""
    core = assets.where(~F.col("asset_id").rlike(GENERATED_ID))
    found: dict[str, set[str]] = {}
    for r in ln.closure(ln.edges(core)).collect():      # pairs of core assets alone
        if r.start_id != r.node_id:
            found.setdefault(r.node_id, set()).add(r.start_id)
    return found


def build_warehouse(inp: Inputs, path: str, batches: DataFrame, group: int = 500) -> DataFrame:
    """Build all core assets of ``batches`` at ``path``; returns the build log."""
    assets = inp.table("assets")
    return wh.build(inp.spark, path, core_assets(inp), assets, core_ancestors(assets), batches, group)


def warehouse_backfill(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the core assets for every batch of any feed and account for each batch and
    asset: how many rows it has, or that it failed or was blocked by a failed parent.

    With the ``path`` of an earlier call, only what that one left undone is built.  The
    log there also holds the reason of each failure."""
    inp = Inputs(spark, data_dir)
    batches = inp.table(FEEDS[0]).select("batch_id")
    for name in FEEDS[1:]:
        batches = batches.union(inp.table(name).select("batch_id"))
    log = build_warehouse(inp, path or fresh_path(spark, "warehouse"), batches)
    return log.select("batch_id", "asset_id", "status", "row_count")


def order_findings(orders: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """(dataset, kind, anomalies) of the order feed's batches against their baselines."""
    contract = orders.select("batch_id", *ORDER_COLUMNS)
    table = profile.table_profile(contract)
    nulls = contract.groupBy("batch_id").agg(*[F.avg(F.col(c).isNull().cast("int")).alias(c) for c in ORDER_COLUMNS])
    rates = nulls.unpivot("batch_id", ORDER_COLUMNS, "column_name", "null_rate")
    rows = table.select("batch_id", F.col("row_count").alias("rows"))
    return [("src_orders", "volume", detect.volume_anomalies(table)),
            ("src_orders", "duplicates", detect.duplicate_anomalies(table)),
            ("src_orders", "null_spike", detect.null_spike_anomalies(rates, table)),
            ("src_orders", "numeric_drift", detect.numeric_drift(orders.select("batch_id", "amount"), rows))]


def payment_findings(payments: DataFrame, facts: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """(dataset, kind, anomalies) of the payments' and order facts' batches."""
    counts = payments.groupBy("batch_id").agg(F.count("*").alias("row_count"))
    mix = profile.value_distribution(payments.select("batch_id", "country_code", "payment_method"),
                                     ["country_code", "payment_method"])
    fields = profile.delivered_fields(payments, PAYMENT_FIELDS, PAYMENT_TYPES).select("batch_id", "column_name")
    return [("src_payments", "volume", detect.volume_anomalies(counts)),
            ("src_payments", "distribution_drift", detect.category_drift(
                mix, counts.select("batch_id"), counts.withColumnRenamed("row_count", "rows"))),
            ("src_payments", "schema_drift", detect.schema_drift(fields)),
            ("cur_orders", "business_metric", detect.metric_anomalies(tx.business_metrics_one_pass(facts)))]


def logged_runs(log: DataFrame) -> DataFrame:
    """(run_id, status, created_at, stages) of the run of every batch in a build log.
    Reference assets have no batches: they are part of each run."""
    built = log.where("status = 'succeeded'").select("batch_id", F.struct(F.col("asset_id").alias("asset"), "status").alias("stage"))
    shared = F.col("batch_id") == wh.CURRENT
    own = built.where(~shared)
    stages = own.union(own.select("batch_id").distinct().crossJoin(built.where(shared).select("stage")))
    return stages.groupBy("batch_id").agg(F.collect_list("stage").alias("stages")).select(
        F.xxhash64("batch_id").alias("run_id"), F.lit("succeeded").alias("status"), batch_time(F.col("batch_id")).alias("created_at"), "stages")


def run_batch_materialization(spark: SparkSession, data_dir: str, batch: str | None = None,
                              path: str | None = None) -> DataFrame:
    """Run one batch (default: the latest order batch) and return a row per core asset, in
    lineage order, with its outcome, profile, findings, health and incident.

    The batch and the baseline before it are built in the warehouse at ``path``; what an
    earlier run completed there is reused.  Monitors and rules read the written tables.
    Findings are kept once each and folded, with those of earlier runs, into incidents."""
    inp = Inputs(spark, data_dir)
    batch = batch or latest_batch(inp.order_feed)
    path = path or fresh_path(spark, "runs")
    recent = inp.order_feed.where(F.col("batch_id") <= batch).select("batch_id").distinct().orderBy(
        F.desc("batch_id")).limit(DEPTH + 1)
    log = build_warehouse(inp, f"{path}/warehouse", recent)
    plan = core_assets(inp)
    schemas, ids, steps = wh.declared(plan), [r.batch_id for r in recent.collect()], wh.logged_steps(log)
    frames = {a: wh.asset_rows(spark, f"{path}/warehouse", a, plan[a], schemas[a], ids, steps) for a in plan}
    mine = {a: df if plan[a].reference else df.where(F.col("batch_id") == batch) for a, df in frames.items()}

    profiles = None
    for asset, df in mine.items():
        cols = [c for c in df.columns if c not in ("batch_id", "row_number")]
        copies = df.groupBy(*cols).agg(F.count("*").alias("n"))
        row = copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("different")).select(
            F.lit(asset).alias("asset_id"), "rows", F.lit(len(cols)).alias("columns"),
            ((F.col("rows") - F.col("different")) / F.greatest("rows", F.lit(1))).alias("duplicate_rate"))
        profiles = row if profiles is None else profiles.union(row)

    anomalies = None
    for dataset, kind, flagged in (order_findings(frames["src_orders"])
                                   + payment_findings(frames["stg_payments"], frames["cur_orders"])):
        part = flagged.where(F.col("batch_id") == batch).select(
            F.lit(dataset).alias("dataset_id"), F.lit(kind).alias("kind"), "severity")
        anomalies = part if anomalies is None else anomalies.union(part)
    anomalies = anomalies.distinct().checkpoint()
    rules = rl.active_rules(inp.table("rule_log"))
    checked = {a: mine[a] for a in ("src_orders", "src_order_lines", "src_shipments", "src_stock", "cur_orders")}
    checked |= {"src_payments": mine["stg_payments"], "ref_customers": mine["ref_customers"].withColumn("batch_id", F.lit(wh.CURRENT))}
    results = rl.evaluate_rules(rules, checked, reference_tables(inp))
    severities = spark.createDataFrame([(r.rule_id, r.severity) for r in rules], "rule_id bigint, severity string")
    results = results.join(severities, "rule_id").checkpoint()
    health = hl.health_from_results(results, anomalies, ["dataset_id"]).select(
        F.col("dataset_id").alias("asset_id"), "health", F.col("status").alias("health_status"))

    found = anomalies.union(results.where("not passed").select("dataset_id", F.lit("quality_failure"), "severity"))
    found = found.groupBy("dataset_id", "kind").agg(F.min("severity").alias("severity")).withColumn(   # critical before warning
        "batch_id", F.lit(batch)).select(F.xxhash64("batch_id", "dataset_id", "kind").alias("finding_id"), "*",
                                         F.xxhash64("batch_id").alias("run_id"), batch_time(F.col("batch_id")).alias("created_at"))
    sinks.append_new(spark, found, f"{path}/findings", ["finding_id"])
    findings = spark.read.schema(found.schema).parquet(f"{path}/findings")
    _, components, reach = inp.lineage()
    events = inc.correlate(findings, components, reach, logged_runs(log)).where(F.col("finding_id").isNotNull())
    flagged = events.join(findings.where(F.col("batch_id") == batch).select("finding_id"), "finding_id", "left_semi").groupBy(
        F.col("dataset_id").alias("asset_id")).agg(F.count("*").alias("findings"), F.min("incident_id").alias("incident_id"))

    outcome = log.where(F.col("batch_id").isin(batch, wh.CURRENT)).select("asset_id", F.col("status").alias("stage_status"), "reason")
    out = (outcome.join(profiles, "asset_id").join(lineage_levels(inp.table("assets")), "asset_id", "left")
           .join(flagged, "asset_id", "left").join(health, "asset_id", "left")
           .select(F.lit(batch).alias("batch_id"), "asset_id", "level", "stage_status", "reason", "rows", "columns",
                   "duplicate_rate", F.coalesce("findings", F.lit(0)).alias("findings"), "incident_id",
                   F.coalesce("health", F.lit(100.0)).alias("health"),
                   F.coalesce("health_status", F.lit("healthy")).alias("status")).checkpoint())
    sinks.append_new(spark, out, f"{path}/profiles", ["batch_id", "asset_id"])
    return out.orderBy("level", "asset_id")
