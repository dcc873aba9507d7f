"""Named corpus jobs over the tables of a data folder: ``job(spark, data_dir)``.

Each job applies one operator to a whole table and reduces its finds to one row
per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from .benchmark_overlap import overlaps
from .centroids import clustered
from .license_scan import find_licenses
from .near_dup import near_duplicates
from .outlier_rules import quality_rules
from .piece_codec import with_tokens
from .quality_model import fit_quality, with_quality
from .rows import table
from .secret_scan import find_secrets, of_kind
from .sharding import sharded
from .toxicity import TOXIC, fit_severity, with_severity
from .url_rules import judged_urls
from .warc import read_archives, write_archives

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judged_urls(table(spark, data_dir, "pages"), table(spark, data_dir, "labels"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality_rules(table(spark, data_dir, "documents"))


def secret_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs).withColumn(
        "fixed", F.filter("secrets", lambda x: ~F.startswith(x, F.lit("guess:"))))
    return found.select(
        "doc_id", *[F.size(of_kind(F.col("secrets"), kind)).cast("long").alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")],
        F.sha2(F.array_join("fixed", ","), 256).alias("base_sha256"),
        F.array_join("secrets", ",").alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word runs of benchmark items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    hit = overlaps(docs, table(spark, data_dir, "benchmark"))
    n_hit = F.expr("aggregate(hit_spans, 0L, (sum, x) -> x - sum)")    # ends less starts
    return hit.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                      (n_hit > 0).alias("contaminated"))


def severity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, from 0 to 2, and whether it is toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, table(spark, data_dir, "labels"))
    return with_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= TOXIC).alias("toxic"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the very text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_tokens(docs).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "exact")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that learns from three quarters of
    the labels; the rest is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_quality(docs, table(spark, data_dir, "labels"), ~held_out)
    return with_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    places = F.transform("phrases", lambda x: F.split_part(x, F.lit(":"), F.lit(2)).cast("long"))
    labels = F.transform("phrases", lambda x: F.split_part(x, F.lit(":"), F.lit(1)))
    more = F.transform("notices", lambda x: F.split_part(x, F.lit(":"), F.lit(1)))
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, more)), ",").alias("labels"),
        F.col("license_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of two words."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document; shards hold near-equal bytes."""
    return sharded(table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives written for all pages."""
    path = fresh_path(spark, "archives")
    read = read_archives(write_archives(table(spark, data_dir, "pages"), path), path)
    return read.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast("bigint").alias("refers_to"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding after three rounds from 16 centroids."""
    return clustered(table(spark, data_dir, "embeddings"))
