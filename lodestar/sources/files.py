"""File sources: supplier stock CSV files and file checksums.

CSV files are read with a declared all-text schema (no inference pass), in
permissive mode with malformed lines kept in a corrupt-record column; the
header's required columns are checked before the read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STOCK_COLUMNS = ["product_id", "quantity", "supplier", "updated_at"]
CORRUPT = "_corrupt_record"


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of the CSV files at ``path`` (first line of the first file)."""
    return spark.read.option("header", True).csv(path).columns


def read_stock_csv(spark: SparkSession, path: str, required: list[str] = STOCK_COLUMNS) -> DataFrame:
    """Stock lines of the CSV files at ``path`` as text, with the file name.

    Columns go by the names in the header, whatever their order.  Raises when the
    header lacks a required column, and on reading when a file's header differs
    from that of the others, as a contract failure."""
    header = csv_header(spark, path)
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"stock CSV lacks required columns {missing}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header]
                          + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").option("enforceSchema", False)
          .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    return df.select(*required, CORRUPT).withColumn("file_name", F.element_at(F.split(F.input_file_name(), "/"), -1))


def file_checksums(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(path, length, sha256) of every file under ``path``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", F.sha2("content", 256).alias("sha256"))
