"""Idempotent sinks: partition-replacing batch writes, keyed merges and
append-only stores that ignore redelivered rows, plus batch fingerprints.

Writes go to paths given by the caller; replacing a batch uses dynamic
partition overwrite, so a rerun rewrites only the batches present in its input
and leaves the others untouched."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import md5_prefix


def write_batches(df: DataFrame, path: str, partition: str = "batch_id") -> None:
    """Replace the partitions of the batches present in ``df`` (zstd Parquet).

    Rows are rebalanced by batch: each batch lands in few files, and adaptive
    execution splits one too large for a single task.  The input is computed once."""
    (df.hint("rebalance", F.col(partition)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(partition).parquet(path))


def write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the (multi-level) partitions present in ``df``; used for stores
    keyed by (day, micro-batch) so that a replayed micro-batch rewrites only
    its own partitions."""
    (df.repartition(*partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*partitions).parquet(path))


def write_epoch(df: DataFrame, path: str, epoch: int, key: str = "batch_id") -> None:
    """Replace what the micro-batch or build step ``epoch`` stored at ``path``, in a few files
    sorted by ``key``: a partition for each key would cost a file for each key and step.
    Adaptive execution splits a key too large for a single task."""
    (df.hint("rebalance", F.col(key)).withColumn("epoch", F.lit(epoch)).sortWithinPartitions("epoch", key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("epoch").parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table at ``path``, or an empty one with ``schema`` where nothing
    has been stored yet.  Any other failure to read is raised: taking it for an
    empty store would lose the stored rows on the next write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(spark: SparkSession, delivery: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows of ``delivery`` whose key is not yet stored at ``path``;
    returns the rows appended.  Copies inside one delivery collapse first.

    The stored keys grow without end, so they are never broadcast: their small size on disk
    would suggest it."""
    stored = read_or_empty(spark, path, delivery.schema)
    new = delivery.dropDuplicates(key).join(stored.select(*key).hint("merge"), key, "left_anti")
    new.write.mode("append").option("compression", "zstd").parquet(path)
    return new


def latest_per_key(changes: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one greatest by ``order``.  A merge by this rule is
    order-independent and idempotent."""
    return (changes.groupBy(*key)
            .agg(F.max_by(F.struct(*[c for c in changes.columns if c not in key]),
                          F.struct(*order)).alias("_r"))
            .select(*key, "_r.*"))


def merge_latest(spark: SparkSession, changes: DataFrame, path: str, key: list[str],
                 order: list[str]) -> DataFrame:
    """Merge ``changes`` into the keyed table at ``path`` (latest wins) and return
    the result.

    Each merge writes the table's next version beside the current one, which stays
    untouched.  Only versions whose write ended count, so that after a crash the stored
    rows are as they were and the next merge goes on from them."""
    complete = latest_version(spark, path)
    if complete is not None:
        changes = spark.read.schema(changes.schema).parquet(f"{path}/version={complete}").unionByName(changes)
    target = f"{path}/version={next_version(spark, path)}"
    latest_per_key(changes, key, order).write.option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest version of the table at ``path`` whose write ended; None without one."""
    return max(_versions(spark, f"{path}/version=*/_SUCCESS", 1), default=None)


def next_version(spark: SparkSession, path: str) -> int:
    """The first number after all versions at ``path``, interrupted ones included."""
    return max(_versions(spark, f"{path}/version=*", 0), default=0) + 1


def _versions(spark: SparkSession, pattern: str, above: int) -> list[int]:
    """Numbers in the folder names ``above`` levels over the files that match ``pattern``."""
    files = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files) or []
    return [int(str(f.getPath()).split("/")[-1 - above].removeprefix("version=")) for f in found]


def fingerprint(order_feed: DataFrame) -> DataFrame:
    """Order-insensitive checksum per batch: row count and the sum over rows of
    the first 8 hex digits of the MD5 of the row text."""
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    amount = F.when(F.col("amount").isNull(), F.lit("")).when(F.isnan("amount"), F.lit("NaN")) \
              .otherwise(F.format_string("%.2f", F.col("amount")))
    row = F.concat_ws("|", txt("batch_id"), txt("row_number"), txt("order_id"), txt("customer_id"),
                      amount, txt("status"), txt("ordered_at"))
    return order_feed.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.sum(md5_prefix(row).cast("decimal(38,0)")).cast("decimal(38,0)").alias("hash_sum"))
