"""Shared derived inputs of the named jobs (clean payments, facts, profiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import transforms as tx
from ..sources import feeds
from ..session import fresh_path, shared_dir
from ..sources.tables import read_table


class Inputs:
    """Lazily built DataFrames over the tables of ``data_dir``.

    Nothing is cached: each job is one plan and Spark reuses exchanges inside
    it.  Callers that run several actions on one input persist it themselves."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._memo: dict = {}
        shared_dir(spark)   # checkpoints need the shared folder; fail early without it

    def lineage(self):
        """(edges, components, closure) of the registry, computed once per job:
        the traversals are iterative and checkpointed, so their results are
        reused rather than recomputed by every step that needs them."""
        if "lineage" not in self._memo:
            from ..operators import lineage as ln
            assets = self.table("assets")
            edges = ln.edges(assets)
            self._memo["lineage"] = (edges, ln.components(assets, edges), ln.closure(edges))
        return self._memo["lineage"]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # raw feeds
    @property
    def order_feed(self) -> DataFrame:
        return self.table("order_feed")

    @property
    def pages(self) -> DataFrame:
        return self.table("payment_pages")

    # staged
    def payment_items(self) -> DataFrame:
        return self._memo.get("payment_items", feeds.payment_items(self.pages))

    def store_payment_items(self) -> None:
        """Take the payment items from the pages once, for jobs with many steps on payments:
        pages are compared whole to find repeated ones, anew in each plan."""
        self._memo["payment_items"] = self.stored(self.payment_items(), "payment_items")

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def failed_payment_batches(self) -> DataFrame:
        return feeds.payment_batch_failures(self.payment_items())

    def clean_payments(self) -> DataFrame:
        return feeds.complete_payments(self.payment_items())

    def clean_orders(self) -> DataFrame:
        return tx.clean_orders(self.order_feed)

    def fact_orders(self) -> DataFrame:
        return tx.fact_orders(self.clean_orders(), self.clean_payments(),
                              self.table("country_codes"), self.failed_payment_batches())

    def fact_order_lines(self) -> DataFrame:
        return tx.fact_order_lines(self.table("order_line_feed"), self.table("product_catalog"))

    def clean_stock(self) -> DataFrame:
        return feeds.clean_stock(self.table("stock_snapshots"))

    def business_metrics(self) -> DataFrame:
        return tx.business_metrics_one_pass(self.fact_orders())

    def order_counts(self) -> DataFrame:
        return self.order_feed.groupBy("batch_id").agg(F.count("*").alias("row_count"))
