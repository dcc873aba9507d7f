"""The estate's staging, curated and aggregate assets, per batch.

Joins are equi-joins on (batch_id, key); the planner checks reference-table
sizes and broadcasts them when they are small, and AQE splits skewed join
partitions at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_FIELDS = ["batch_id", "order_id", "customer_id", "amount", "status", "ordered_at"]


def money(total) -> F.Column:
    """Round a money total to 2 decimals, half away from zero."""
    return F.round(total, 2)


def clean_orders(order_feed: DataFrame) -> DataFrame:
    """Typed orders per batch with exact duplicate rows removed.  Resent copies
    under new row numbers and exact redeliveries collapse to one row; rows that
    differ in any value (case or spaces included) stay apart."""
    return order_feed.select(*ORDER_FIELDS).distinct()


def fact_orders(orders: DataFrame, payments: DataFrame, countries: DataFrame,
                failed_payment_batches: DataFrame | None = None) -> DataFrame:
    """Clean orders left-joined to the batch's payments on order_id and to the
    country names on the exact country code, with the capture-minus-order
    reconciliation delta.  Batches whose payments failed produce no rows."""
    pay = payments.select("batch_id", "order_id", "payment_id",
                          F.col("amount").alias("captured_amount"), "country_code",
                          "payment_method", "captured_at")
    if failed_payment_batches is not None:
        orders = orders.join(failed_payment_batches.select("batch_id"), "batch_id", "left_anti")
    joined = (orders.join(pay, ["batch_id", "order_id"], "left")
              .join(countries.select("country_code", "country_name"), "country_code", "left"))
    return joined.select(*ORDER_FIELDS, "payment_id", "captured_amount", "country_code",
                         "payment_method", "captured_at", "country_name",
                         (F.col("captured_amount") - F.col("amount")).alias("reconciliation_delta"))


def fact_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments linked to the customer of their order within the same batch."""
    owners = orders.select("batch_id", "order_id", "customer_id").distinct()
    return (shipments.join(owners, ["batch_id", "order_id"], "left")
            .select("batch_id", "row_number", "shipment_id", "order_id", "status",
                    "days_in_transit", "customer_id"))


def fact_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product name, category and list price, and line revenue."""
    return (lines.join(products.select("product_id", "product_name", "category", "list_price"),
                       "product_id", "left")
            .select("batch_id", "line_id", "order_id", "product_id", "quantity", "unit_price",
                    "product_name", "category", "list_price",
                    (F.col("quantity") * F.col("unit_price")).alias("line_revenue")))


def country_revenue(facts: DataFrame) -> DataFrame:
    """Captured revenue and order rows per batch and resolved country; unknown
    codes are grouped as 'Unmatched'.  Revenue is null when no capture exists."""
    return (facts.groupBy("batch_id",
                          F.coalesce("country_name", F.lit("Unmatched")).alias("country_name"))
            .agg(F.count("*").alias("orders"), money(F.sum("captured_amount")).alias("revenue")))


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Captured revenue and order rows per batch and the date written in the
    order time text (its first 10 characters, unparsed)."""
    return (facts.groupBy("batch_id", F.substring("ordered_at", 1, 10).alias("date"))
            .agg(money(F.coalesce(F.sum("captured_amount"), F.lit(0.0))).alias("revenue"),
                 F.count("*").alias("orders")))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payment count and captured value per batch and payment method."""
    return (payments.groupBy("batch_id", "payment_method")
            .agg(F.count("*").alias("payments"),
                 money(F.coalesce(F.sum("amount"), F.lit(0.0))).alias("revenue")))


def stock_health(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Stock lines with product details and a low-stock flag (quantity < 20)."""
    return (stock.join(products.select("product_id", "product_name", "category"),
                       "product_id", "left")
            .select("batch_id", "file_name", "line_no", "product_id", "quantity",
                    "product_name", "category", (F.col("quantity") < 20).alias("low_stock")))


def category_revenue(fact_lines: DataFrame) -> DataFrame:
    """Line revenue and line count per batch and exact product category."""
    return (fact_lines.groupBy("batch_id", "category")
            .agg(money(F.coalesce(F.sum("line_revenue"), F.lit(0.0))).alias("revenue"),
                 F.count("*").alias("lines")))


def order_line_reconciliation(orders: DataFrame, lines: DataFrame,
                              tolerance: float = 0.01) -> DataFrame:
    """Order amount against the total of its lines, per batch and order.

    Lines are summed per (batch, order) before the join, so the join sees one
    row per order on each side."""
    totals = (lines.where(F.col("quantity").isNotNull())
              .groupBy("batch_id", "order_id")
              .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("line_total")))
    heads = orders.select("batch_id", "order_id", "amount").distinct()
    delta = F.col("line_total") - F.col("amount")
    return (heads.join(totals, ["batch_id", "order_id"], "left")
            .select("batch_id", "order_id", "amount", "line_total", delta.alias("delta"),
                    (delta.isNull() | F.isnan(delta) | (F.abs(delta) > tolerance))
                    .alias("mismatched")))


def business_metrics(country_rev: DataFrame, facts: DataFrame, daily_rev: DataFrame,
                     tolerance: float = 0.01) -> DataFrame:
    """Tall business metrics per batch: revenue per country, the reconciliation
    failure rate and total revenue.  Batches without fact rows give no rows."""
    def zero_if_bad(c):
        return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))),
                      F.lit(0.0)).otherwise(c)
    revenue = country_rev.select("batch_id",
                                 F.concat(F.lit("revenue:"), "country_name").alias("metric_key"),
                                 zero_if_bad(F.col("revenue")).alias("value"))
    fail = (facts.groupBy("batch_id")
            .agg((F.count_if(F.abs("reconciliation_delta") > tolerance)
                  / F.greatest(F.count("*"), F.lit(1))).alias("value"))
            .select("batch_id", F.lit("failure_rate").alias("metric_key"), "value"))
    total = (daily_rev.groupBy("batch_id").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("value"))
             .select("batch_id", F.lit("total_revenue").alias("metric_key"), "value"))
    return revenue.unionByName(fail).unionByName(total)


def business_metrics_one_pass(facts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """``business_metrics`` computed from one aggregation of the facts at the
    (batch, country, written date) grain; the three metric families roll that
    small table up, so the facts are scanned and shuffled once."""
    cap = F.col("captured_amount")
    grain = facts.groupBy(
        "batch_id", F.coalesce("country_name", F.lit("Unmatched")).alias("country_name"),
        F.substring("ordered_at", 1, 10).alias("date")).agg(
        F.count("*").alias("n"), F.sum(cap).alias("cap"),
        F.count_if(F.abs("reconciliation_delta") > tolerance).alias("fails"))

    def zero_if_bad(c):
        return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))),
                      F.lit(0.0)).otherwise(c)
    revenue = (grain.groupBy("batch_id", "country_name").agg(money(F.sum("cap")).alias("r"))
               .select("batch_id", F.concat(F.lit("revenue:"), "country_name").alias("metric_key"),
                       zero_if_bad(F.col("r")).alias("value")))
    fail = (grain.groupBy("batch_id").agg((F.sum("fails") / F.greatest(F.sum("n"), F.lit(1))).alias("value"))
            .select("batch_id", F.lit("failure_rate").alias("metric_key"), "value"))
    daily = grain.groupBy("batch_id", "date").agg(money(F.coalesce(F.sum("cap"), F.lit(0.0))).alias("r"))
    total = (daily.groupBy("batch_id").agg(F.coalesce(F.sum("r"), F.lit(0.0)).alias("value"))
             .select("batch_id", F.lit("total_revenue").alias("metric_key"), "value"))
    return revenue.unionByName(fail).unionByName(total)
