"""Stages of the training-corpus pipeline: ``stage(spark, docs, data_dir)``.

Null and empty texts pass every stage unchanged; rows without an id are judged by
their text alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .benchmark_overlap import decontaminated
from .near_dup import near_duplicates
from .piece_codec import with_tokens
from .rows import quoted, table
from .secret_scan import without_secrets
from .toxicity import TOXIC, fit_severity, with_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose expected severity stays below TOXIC, by a model fitted to the
    labels of ``data_dir``."""
    model = fit_severity(docs, table(spark, data_dir, "labels"))
    text = docs.withColumn("__text", F.col("text"))
    judged = with_severity(text.select(F.struct(*map(quoted, docs.columns)).alias("row"), "__text"), model, "__text")
    return judged.filter(F.col("severity") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id; shingles
    have five words.  Of rows with equal id and text one stays."""
    key = ["doc_id", "__text_hash"]
    groups = near_duplicates(docs.select("doc_id", "text")).withColumnRenamed("text_hash", "__text_hash")
    named = docs.filter("doc_id is not null").withColumn("__text_hash", F.xxhash64("text"))
    kept = named.join(groups.filter("not kept").select(key).distinct(), key, "left_anti").dropDuplicates(key)
    return kept.select(*map(quoted, docs.columns)).union(docs.filter("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark of ``data_dir``."""
    return decontaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with every secret masked."""
    return without_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, lang, source, token_ids): the documents as training input."""
    return with_tokens(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", "token_ids")
