"""Feed landing: paged payment responses, supplier stock CSV lines and the raw
order feed, turned into typed rows per batch with quarantine side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_whole, parse_order_time, parse_whole
from .tables import PAYMENT_FIELDS


# ---------------------------------------------------------------- payments

def distinct_pages(pages: DataFrame) -> DataFrame:
    """Identical repeated page rows (a page fetched twice) count once."""
    return pages.dropDuplicates()


def payment_items(pages: DataFrame) -> DataFrame:
    """One row per item of the distinct pages; pages with null items give nothing."""
    return (distinct_pages(pages)
            .select("stream_id", "batch_id", "page_offset",
                    F.posexplode("items").alias("item_index", "item"))
            .select("stream_id", "batch_id", "page_offset",
                    F.col("item_index").cast("int").alias("item_index"),
                    *[F.col(f"item.{f}").alias(f) for f in PAYMENT_FIELDS]))


def payment_batch_failures(items: DataFrame) -> DataFrame:
    """Payment batches whose contract lacks the payment method: the field is null
    in every item of the batch, as if it were absent from the responses."""
    return (items.groupBy("batch_id")
            .agg(F.count("payment_method").alias("_methods"), F.count("*").alias("items"))
            .where(F.col("_methods") == 0)
            .select("batch_id", "items",
                    F.lit("payment_method missing from every item").alias("reason")))


def clean_payments(pages: DataFrame) -> DataFrame:
    """Typed payments per batch; batches that fail the contract yield no rows."""
    return complete_payments(payment_items(pages))


def complete_payments(items: DataFrame) -> DataFrame:
    """The payment items of batches that satisfy the contract."""
    failed = payment_batch_failures(items).select("batch_id")
    return (items.join(failed, "batch_id", "left_anti")
            .select("batch_id", *PAYMENT_FIELDS))


def chain_defects(pages: DataFrame) -> DataFrame:
    """Invalid page chains (stream_id) with a reason.

    A chain is valid when no two different rows share a page_offset, offsets
    start at 0, no page has null items, and the cursors form one path through
    all pages in offset order ending at the only page with a null
    next_offset.  The path condition is checked without ordering the pages:
    every next_offset must exceed its own offset and name a page of the chain,
    and every page but the first must be named exactly once.  An increasing
    path that starts at offset 0 and reaches every page visits them in offset
    order, so this equals "each next_offset is the next page's offset".  Only
    aggregations and equi-joins on (stream, offset) are used, so a chain of
    millions of pages is never ordered inside one task."""
    p = distinct_pages(pages).select("stream_id", "batch_id", "page_offset", "next_offset",
                                     F.col("items").isNull().alias("_null_items"))
    offsets = p.select("stream_id", "page_offset").distinct().withColumn("_exists", F.lit(True))
    links = (p.where(F.col("next_offset").isNotNull())
             .select("stream_id", F.col("page_offset").alias("_from"),
                     F.col("next_offset").alias("page_offset")))
    link_ok = (links.join(offsets, ["stream_id", "page_offset"], "left")
               .groupBy("stream_id").agg(F.count_if(F.col("_exists").isNull()
                                                    | (F.col("page_offset") <= F.col("_from")))
                                         .alias("_bad_links")))
    indegree = links.groupBy("stream_id", "page_offset").agg(F.count("*").alias("_in"))
    in_ok = (p.select("stream_id", "page_offset").join(indegree, ["stream_id", "page_offset"], "left")
             .groupBy("stream_id").agg(
                 F.count_if((F.col("page_offset") != 0) & (F.coalesce("_in", F.lit(0)) != 1))
                 .alias("_bad_in"),
                 F.count_if((F.col("page_offset") == 0) & F.col("_in").isNotNull()).alias("_into_first")))
    per_chain = p.groupBy("stream_id").agg(
        F.min("batch_id").alias("batch_id"),  # a chain extracts one batch
        (F.count("*") - F.count_distinct("page_offset")).alias("_repeated"),
        F.min("page_offset").alias("first_offset"),
        F.max("_null_items").alias("null_items"),
        F.count_if(F.col("next_offset").isNull()).alias("tails"))
    c = per_chain.join(link_ok, "stream_id", "left").join(in_ok, "stream_id", "left")
    reason = (F.when(F.col("_repeated") > 0, F.lit("two different pages share an offset"))
              .when(F.col("first_offset") != 0, F.lit("offsets do not start at 0"))
              .when(F.col("null_items"), F.lit("page without items"))
              .when(F.col("tails") != 1, F.lit("chain has no single tail"))
              .when((F.coalesce("_bad_links", F.lit(0)) > 0) | (F.col("_bad_in") > 0)
                    | (F.col("_into_first") > 0), F.lit("cursor does not advance to the next page")))
    return (c.select("stream_id", "batch_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def land_payment_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed items of valid chains, quarantine of invalid chains).

    A chain's rows are all in or all out: items are anti-joined with the
    defect list on stream_id."""
    quarantine = chain_defects(pages)
    landed = (payment_items(pages)
              .join(quarantine.select("stream_id"), "stream_id", "left_anti")
              .select("stream_id", "batch_id", "page_offset", "item_index", *PAYMENT_FIELDS))
    return landed, quarantine


# ---------------------------------------------------------------- stock CSV

STOCK_KEY = ["file_name", "line_no"]


def stock_lines(snapshots: DataFrame) -> DataFrame:
    """Distinct stock lines (a re-landed file repeats identical rows) without the
    stray header lines found inside files."""
    return without_headers(snapshots.dropDuplicates(STOCK_KEY))


def without_headers(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("product_id").isNull() | (F.col("product_id") != "product_id"))


def ingest_stock_csv(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed stock lines, quarantined raw lines whose numbers do not parse)."""
    lines = stock_lines(snapshots)
    parsed = lines.select("batch_id", "file_name", "line_no",
                          parse_whole(F.col("product_id")).alias("_pid"),
                          parse_whole(F.col("quantity")).alias("_qty"),
                          "product_id", "quantity", "supplier", "updated_at")
    good = F.col("_pid").isNotNull() & F.col("_qty").isNotNull()
    typed = parsed.where(good).select("batch_id", "file_name", "line_no",
                                      F.col("_pid").alias("product_id"),
                                      F.col("_qty").alias("quantity"), "supplier", "updated_at")
    quarantine = parsed.where(~good).select(
        "batch_id", "file_name", "line_no", "product_id", "quantity", "supplier", "updated_at",
        F.when(F.col("_pid").isNull(), F.lit("product_id is not a whole number"))
        .otherwise(F.lit("quantity is not a whole number")).alias("reason"))
    return typed, quarantine


def stock_batch_failures(snapshots: DataFrame) -> DataFrame:
    """Stock batches holding a non-null product_id or quantity that is not a
    whole number after trimming; strict casting fails such a batch."""
    lines = stock_lines(snapshots)
    bad = ((F.col("product_id").isNotNull() & ~is_whole(F.col("product_id")))
           | (F.col("quantity").isNotNull() & ~is_whole(F.col("quantity"))))
    return (lines.groupBy("batch_id").agg(F.count_if(bad).alias("bad_lines"))
            .where(F.col("bad_lines") > 0)
            .select("batch_id", "bad_lines",
                    F.lit("uncastable product_id or quantity").alias("reason")))


def clean_stock(snapshots: DataFrame) -> DataFrame:
    """Stock lines cast strictly to whole numbers; failing batches yield no rows,
    null values stay null."""
    failed = stock_batch_failures(snapshots).select("batch_id")
    return (stock_lines(snapshots).join(failed, "batch_id", "left_anti")
            .select("batch_id", "file_name", "line_no",
                    parse_whole(F.col("product_id")).alias("product_id"),
                    parse_whole(F.col("quantity")).alias("quantity"),
                    "supplier", "updated_at"))


# ---------------------------------------------------------------- orders

def typed_orders(order_feed: DataFrame) -> DataFrame:
    """One row per source row (batch_id, row_number) with the order time parsed.

    Exact redeliveries of a source row collapse; resent copies under new row
    numbers stay, since they are distinct source rows."""
    return (order_feed.dropDuplicates(["batch_id", "row_number"])
            .select("batch_id", "row_number", "order_id", "customer_id", "amount", "status",
                    F.col("ordered_at").alias("ordered_at_text"),
                    parse_order_time(F.col("ordered_at")).alias("ordered_at"),
                    "extracted_at"))
