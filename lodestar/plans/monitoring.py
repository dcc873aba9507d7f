"""Jobs that profile batches, build the estate's assets and run the monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import batch_time
from ..operators import detect, profile, transforms as tx
from ..sources.tables import ORDER_COLUMNS, PAYMENT_FIELDS, PAYMENT_TYPES
from ..session import fresh_path
from ..sources import feeds
from .inputs import Inputs

ORDERS = "src_orders"
PAYMENTS = "src_payments"


# ------------------------------------------------------------------ profiles

def batch_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and duplicate-row rate of every order batch."""
    return profile.table_profile(Inputs(spark, data_dir).order_feed.select("batch_id", *ORDER_COLUMNS))


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, distinct and numeric statistics per order batch and column."""
    return profile.column_profile(Inputs(spark, data_dir).order_feed.select("batch_id", *ORDER_COLUMNS))


def batch_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of low-cardinality text columns of orders and payments."""
    inp = Inputs(spark, data_dir)
    orders = profile.value_distribution(inp.order_feed.select("batch_id", "status"), ["status"])
    pays = profile.value_distribution(
        inp.clean_payments().select("batch_id", "country_code", "payment_method"),
        ["country_code", "payment_method"])
    return orders.unionByName(pays)


def batch_numeric_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible sample of up to 512 order amounts per batch."""
    return profile.numeric_sample(Inputs(spark, data_dir).order_feed)


def batch_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order time text and extraction time extremes per batch."""
    return profile.time_range(Inputs(spark, data_dir).order_feed)


def batch_business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country, reconciliation failure rate and total revenue per batch."""
    return Inputs(spark, data_dir).business_metrics()


def approx_batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts and amount quantiles per order batch."""
    return profile.approx_column_profile(Inputs(spark, data_dir).order_feed)


def status_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight most frequent order status values per batch with their share."""
    return profile.top_values(Inputs(spark, data_dir).order_feed)


def batch_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment item fields delivered (non-null somewhere) per batch."""
    return profile.delivered_fields(Inputs(spark, data_dir).payment_items(), PAYMENT_FIELDS,
                                    PAYMENT_TYPES)


# ------------------------------------------------------------------ monitors

def _order_profile(inp: Inputs) -> DataFrame:
    return profile.table_profile(inp.order_feed.select("batch_id", *ORDER_COLUMNS))


def volume_baseline_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust volume bounds of every judged order batch, flagged or not."""
    counts = Inputs(spark, data_dir).order_counts()
    return detect.volume_bounds(counts, dataset=ORDERS).drop(detect.KEY)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order batches whose row count falls outside the robust bounds."""
    return detect.volume_anomalies(Inputs(spark, data_dir).order_counts(),
                                   dataset=ORDERS).drop(detect.KEY)


def duplicate_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order batches whose duplicate-row rate jumps above the baseline median."""
    return detect.duplicate_anomalies(_order_profile(Inputs(spark, data_dir)),
                                      dataset=ORDERS).drop(detect.KEY)


def null_spike_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order columns whose null rate jumps above the baseline median."""
    inp = Inputs(spark, data_dir)
    feed = inp.order_feed.select("batch_id", *ORDER_COLUMNS)
    nulls = feed.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ORDER_COLUMNS])
    tall = nulls.select("batch_id", "row_count", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c) / F.greatest(F.col("row_count"), F.lit(1))).alias("null_rate"))
        for c in ORDER_COLUMNS])).alias("_c")).select("batch_id", "row_count", "_c.*")
    return detect.null_spike_anomalies(tall.drop("row_count"), tall.select("batch_id", "row_count")
                                       .distinct(), dataset=ORDERS).drop(detect.KEY)


def _payment_distribution(inp: Inputs) -> DataFrame:
    return profile.value_distribution(
        inp.clean_payments().select("batch_id", "country_code", "payment_method"),
        ["country_code", "payment_method"])


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment batches whose country or method mix diverges from the baseline mix."""
    inp = Inputs(spark, data_dir)
    rows = inp.clean_payments().groupBy("batch_id").agg(F.count("*").alias("rows"))
    batches = inp.payment_items().select("batch_id").distinct()
    return detect.category_drift(_payment_distribution(inp), batches, rows, dataset=PAYMENTS)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order batches whose amount distribution fails a two-sample KS test."""
    inp = Inputs(spark, data_dir)
    rows = inp.order_feed.groupBy("batch_id").agg(F.count("*").alias("rows"))
    return detect.numeric_drift(inp.order_feed.select("batch_id", "amount"), rows, dataset=ORDERS)


def revenue_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country revenue of a batch outside robust bounds of its baseline."""
    return detect.metric_anomalies(Inputs(spark, data_dir).business_metrics(), dataset="cur_orders")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fields that appear or disappear against the previous batch."""
    fields = profile.delivered_fields(Inputs(spark, data_dir).payment_items(), PAYMENT_FIELDS,
                                      PAYMENT_TYPES)
    return detect.schema_drift(fields.select("batch_id", "column_name"), dataset=PAYMENTS)


def run_failure_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical pipeline-failure findings for failed runs."""
    return detect.run_failure_findings(Inputs(spark, data_dir).table("run_log"))


def freshness_sweep(spark: SparkSession, data_dir: str, as_of=None,
                    threshold_seconds: int = 180) -> DataFrame:
    """Assets not materialised within the threshold at ``as_of`` (default: the
    latest run submission in the log, the log's own "now")."""
    runs = Inputs(spark, data_dir).table("run_log")
    if as_of is None:
        as_of = runs.agg(F.max("created_at")).first()[0]
    return detect.freshness_sweep(runs, as_of, threshold_seconds)


def missing_batch_calendar(spark: SparkSession, data_dir: str, start=None, end=None,
                           step_minutes: int = 60) -> DataFrame:
    """Expected hourly batch slots joined to arrivals (default span: first to
    last batch of the feed)."""
    inp = Inputs(spark, data_dir)
    counts = inp.order_counts()
    if start is None or end is None:
        lo, hi = counts.agg(F.min(batch_time(F.col("batch_id"))),
                            F.max(batch_time(F.col("batch_id")))).first()
        start = lo if start is None else start
        end = (hi + __import__("datetime").timedelta(minutes=step_minutes)) if end is None else end
    return detect.missing_batches(detect.batch_calendar(spark, start, end, step_minutes), counts)


# ------------------------------------------------------------------ assets

def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders per batch with exact duplicate rows removed."""
    return Inputs(spark, data_dir).clean_orders()


def clean_payments(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Typed payments of the batches that satisfy the payment contract; the
    failed batches, with their reason, are written to a report table."""
    inp = Inputs(spark, data_dir)
    inp.failed_payment_batches().write.mode("overwrite").parquet(
        report_path or fresh_path(spark, "payment-batch-failures"))
    return inp.clean_payments()


def clean_stock(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Stock lines cast strictly to whole numbers; failing batches are left
    out and written, with their count of bad lines, to a report table."""
    inp = Inputs(spark, data_dir)
    feeds.stock_batch_failures(inp.table("stock_snapshots")).write.mode("overwrite").parquet(
        report_path or fresh_path(spark, "stock-batch-failures"))
    return inp.clean_stock()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with captured payments, country names and reconciliation delta."""
    return Inputs(spark, data_dir).fact_orders()


def fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments linked to the customer of their order in the same batch."""
    inp = Inputs(spark, data_dir)
    return tx.fact_shipments(inp.table("shipment_feed"), inp.clean_orders())


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product details and line revenue."""
    return Inputs(spark, data_dir).fact_order_lines()


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured revenue and order rows per batch and country."""
    return tx.country_revenue(Inputs(spark, data_dir).fact_orders())


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured revenue and order rows per batch and written order date."""
    return tx.daily_revenue(Inputs(spark, data_dir).fact_orders())


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment count and captured value per batch and method."""
    return tx.payment_method_mix(Inputs(spark, data_dir).clean_payments())


def stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock lines with product details and a low-stock flag."""
    inp = Inputs(spark, data_dir)
    return tx.stock_health(inp.clean_stock(), inp.table("product_catalog"))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue and line count per batch and product category."""
    return tx.category_revenue(Inputs(spark, data_dir).fact_order_lines())


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amounts against line totals, with mismatches beyond one cent."""
    inp = Inputs(spark, data_dir)
    return tx.order_line_reconciliation(inp.clean_orders(), inp.table("order_line_feed"))
