"""Jobs that follow the estate over its whole history: orders across batches, changes
made by people, types of delivered files, and drills for outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import WHOLE_NUMBER, trimmed
from ..operators import detect, faults as fi
from ..session import fresh_path
from ..sources import feeds
from ..sources.files import STOCK_COLUMNS
from ..sources.tables import PAYMENT_FIELDS
from .inputs import Inputs

DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
OWNER_LENGTH = 120


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every order, in whichever batch it was paid or shipped; payments and
    shipments of unknown orders are listed too."""
    inp = Inputs(spark, data_dir)
    orders = inp.order_feed.groupBy("order_id").agg(
        F.min("batch_id").alias("order_batch"),
        F.min_by(F.struct("amount"), F.struct("batch_id", "row_number"))["amount"].alias("amount"))
    paid = inp.payment_items().select(*PAYMENT_FIELDS).where("order_id is not null").distinct().groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("captured"))
    shipped = inp.table("shipment_feed").groupBy("order_id").agg(
        F.count_distinct("shipment_id").alias("shipments"), F.min("batch_id").alias("shipped_batch"))
    gap = F.round(F.col("captured") - F.col("amount"), 4)
    state = (F.when(F.col("order_batch").isNull(), "unknown_order").when(F.col("payments") == 0, "unpaid")
             .when(gap.isNull() | F.isnan(gap) | (F.abs(gap) > 0.01), "mismatch")
             .when(F.col("shipments") == 0, "unshipped").otherwise("fulfilled"))
    return (orders.join(paid, "order_id", "full").join(shipped, "order_id", "full")
            .fillna(0, ["payments", "shipments"]).select(
                "order_id", "order_batch", "amount", "payments", "captured", "shipments", "shipped_batch", state.alias("state")))


def estate_change_log(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Rules created or switched and owners assigned, each with the value before and after.
    Rejected assignments are written to a report table with the reason."""
    inp = Inputs(spark, data_dir)
    known = inp.table("assets").select(F.col("asset_id").alias("dataset_id"), F.lit(True).alias("known"))
    length = F.coalesce(F.char_length("owner"), F.lit(0))
    judged = inp.table("owner_assignments").join(known, "dataset_id", "left").withColumn(
        "reason", F.when(F.col("known").isNull(), "no such dataset").when(length == 0, "no owner")
        .when(length > OWNER_LENGTH, f"owner longer than {OWNER_LENGTH} characters"))
    judged.where("reason is not null").drop("known").write.parquet(report_path or fresh_path(spark, "rejected-owners"))
    per_dataset = Window.partitionBy("dataset_id").orderBy("assigned_at", "assignment_id")
    owners = judged.where("reason is null").select(
        F.lit("ownership").alias("kind"), F.col("assignment_id").alias("source_id"),
        F.row_number().over(per_dataset).alias("version"), F.col("dataset_id").alias("component"),
        F.col("assigned_at").alias("changed_at"), F.lag("owner").over(per_dataset).alias("before"), F.col("owner").alias("after"))
    state = F.when(F.col("enabled"), "enabled").otherwise("disabled")
    per_rule = Window.partitionBy("rule_id").orderBy("version")
    rules = inp.table("rule_log").select(
        F.when(F.col("version") == 1, "rule_created").otherwise("rule_updated"), "rule_id", "version", "dataset_id",
        "changed_at", F.lag(state).over(per_rule), state)
    return owners.union(rules)


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the supplier's files whose values are of another type than in the latest
    earlier batch with values."""
    lines = feeds.stock_lines(Inputs(spark, data_dir).table("stock_snapshots"))
    values = lines.unpivot("batch_id", STOCK_COLUMNS, "column_name", "value").withColumn("value", trimmed(F.col("value"))).where(
        "value != ''")
    whole = F.col("value").rlike(WHOLE_NUMBER) & F.col("value").try_cast("bigint").isNotNull()
    kinds = values.groupBy("batch_id", "column_name").agg(
        F.when(F.every(whole), "bigint").when(F.every(F.col("value").rlike(DECIMAL)), "double").otherwise("string").alias("after"))
    earlier = Window.partitionBy("column_name").orderBy("batch_id")     # one row per batch
    return kinds.withColumn("before", F.lag("after").over(earlier)).where("before != after").select(
        "batch_id", "column_name", "before", "after", F.lit("warning").alias("severity"))


def availability_drill(spark: SparkSession, data_dir: str, asset: str = "src_payments", threshold_seconds: int = 180) -> DataFrame:
    """Alerts that a pause of all runs, and an outage of the source of ``asset``, would have
    raised at the time of the latest successful run.  The run log itself stays as it is."""
    runs = Inputs(spark, data_dir).table("run_log")
    last = runs.where("status = 'succeeded' and finished_at is not null").orderBy(
        F.desc("finished_at"), F.desc("run_id")).select("batch_id", "finished_at").first()
    empty = "fault string, kind string, asset_id string, run_id bigint, age_seconds bigint"
    if last is None:
        return spark.createDataFrame([], empty)

    def alerts(log: DataFrame) -> DataFrame:
        late = detect.freshness_sweep(log, last.finished_at, threshold_seconds).select(
            F.lit("freshness").alias("kind"), "asset_id", F.lit(None).cast("bigint").alias("run_id"), "age_seconds")
        return late.union(detect.run_failure_findings(log).select(
            "kind", "asset_id", "run_id", F.lit(None).cast("bigint")))

    usual = alerts(runs).select("kind", "asset_id", F.coalesce("run_id", F.lit(-1)).alias("run"))
    hit = (F.col("batch_id") == last.batch_id) & (F.col("status") == "succeeded")
    drills = {"stale": fi.paused_from(runs, last.batch_id), "api_failure": fi.source_outage(runs, hit, asset)}
    raised = [alerts(log).withColumn("fault", F.lit(fault)) for fault, log in drills.items()]
    return raised[0].union(raised[1]).withColumn("run", F.coalesce("run_id", F.lit(-1))).join(
        usual, ["kind", "asset_id", "run"], "left_anti").select("fault", "kind", "asset_id", "run_id", "age_seconds")
