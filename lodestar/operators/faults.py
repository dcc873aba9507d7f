"""Deterministic fault injection for testing monitors.

Each operator corrupts one batch of a table with a rule on row keys, so the
corrupted rows can be reproduced anywhere; every other row is copied
unchanged.  Naming a batch that does not exist gives the healthy twin, equal
to the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESEND_OFFSET = 1_000_000_000   # row_number offset of resent copies


def _in(batch: str):
    return F.col("batch_id") == F.lit(batch)


def null_spike(orders: DataFrame, batch: str) -> DataFrame:
    """Null the customer of two orders in five (order_id mod 5 < 2) in ``batch``."""
    hit = _in(batch) & (F.col("order_id") % 5 < 2)
    return orders.withColumn("customer_id",
                             F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col("customer_id")))


def resend(orders: DataFrame, batch: str) -> DataFrame:
    """Add a copy of each row of ``batch`` with order_id mod 4 = 0 under a new row number."""
    extra = (orders.where(_in(batch) & (F.col("order_id") % 4 == 0))
             .withColumn("row_number", F.col("row_number") + F.lit(RESEND_OFFSET)))
    return orders.unionByName(extra)


def partial_batch(payments: DataFrame, batch: str) -> DataFrame:
    """Keep only payments with order_id mod 5 < 2 in ``batch``."""
    return payments.where(~_in(batch) | F.coalesce(F.col("order_id") % 5 < 2, F.lit(False)))


def country_recode(payments: DataFrame, batch: str, old: str = "PK", new: str = "PAK") -> DataFrame:
    hit = _in(batch) & (F.col("country_code") == old)
    return payments.withColumn("country_code", F.when(hit, F.lit(new)).otherwise(F.col("country_code")))


def method_shift(payments: DataFrame, batch: str, method: str = "cod", share: int = 87) -> DataFrame:
    """Set payment_method to ``method`` where payment_id mod 100 < ``share``."""
    hit = _in(batch) & (F.col("payment_id") % 100 < share)
    return payments.withColumn("payment_method",
                               F.when(hit, F.lit(method)).otherwise(F.col("payment_method")))


def negative_amounts(payments: DataFrame, batch: str) -> DataFrame:
    hit = _in(batch) & (F.col("order_id") % 4 == 0)
    return payments.withColumn("amount", F.when(hit, -F.col("amount")).otherwise(F.col("amount")))


def dropped_field(payments: DataFrame, batch: str, field: str = "payment_method") -> DataFrame:
    """Null ``field`` in every row of ``batch``, as if it were absent."""
    return payments.withColumn(field, F.when(_in(batch), F.lit(None).cast("string"))
                               .otherwise(F.col(field)))


def scaled_capture(facts: DataFrame, batch: str, factor: float = 2.0) -> DataFrame:
    """Multiply captured amounts of ``batch`` and recompute the reconciliation delta."""
    cap = F.when(_in(batch), F.col("captured_amount") * factor).otherwise(F.col("captured_amount"))
    return (facts.withColumn("captured_amount", cap)
            .withColumn("reconciliation_delta", F.col("captured_amount") - F.col("amount"))
            .select("batch_id", "order_id", "payment_id", "amount", "captured_amount",
                    "reconciliation_delta"))


def pause(df: DataFrame, batch: str) -> DataFrame:
    """No batch arrives from ``batch`` on: keep only earlier batches."""
    return df.where(F.col("batch_id") < F.lit(batch))


def paused_from(run_log: DataFrame, batch: str) -> DataFrame:
    """Every run from ``batch`` on is paused and has no stages."""
    hit = F.col("batch_id") >= F.lit(batch)
    return run_log.withColumns({"status": F.when(hit, "paused").otherwise(F.col("status")),
                                "stages": F.when(~hit, F.col("stages")).otherwise(F.slice("stages", 1, 0))})


def source_outage(run_log: DataFrame, runs: int | Column, asset: str,
                  error: str = "source unavailable after retries") -> DataFrame:
    """Mark ``runs`` (a run id or a condition) failed at ``asset``: that stage fails with
    ``error`` and no rows, later stages are dropped, as when a source is unreachable."""
    hit = runs if isinstance(runs, Column) else F.col("run_id") == F.lit(runs)
    idx = F.array_position(F.transform("stages", lambda s: s["asset"]), F.lit(asset))
    kept = F.when(idx > 0, F.slice("stages", 1, idx)).otherwise(F.col("stages"))
    failed = F.transform(kept, lambda s: F.when(
        s["asset"] == F.lit(asset),
        F.struct(s["asset"].alias("asset"), F.lit("failed").alias("status"),
                 F.lit(None).cast("bigint").alias("rows"), s["duration_ms"].alias("duration_ms"),
                 F.lit(error).alias("error"))).otherwise(s))
    return (run_log.withColumn("stages", F.when(hit & (idx > 0), failed).otherwise(F.col("stages")))
            .withColumn("status", F.when(hit & (idx > 0), F.lit("failed")).otherwise(F.col("status"))))
