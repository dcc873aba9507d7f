"""Declared schemas of the raw feeds, registries and logs, and a reader that
applies them.  Reading with a declared schema skips inference (no extra job,
no per-file footer merge) and makes a drifting file fail loudly rather than
silently change types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENT_ITEM = _struct(("payment_id", L), ("order_id", L), ("amount", D),
                       ("country_code", S), ("payment_method", S), ("captured_at", S))

STAGE = _struct(("asset", S), ("status", S), ("rows", L), ("duration_ms", L), ("error", S))

RULE_PARAMS = _struct(("min", D), ("max", D), ("accepted", T.ArrayType(S)), ("pattern", S),
                      ("ref_dataset", S), ("ref_column", S), ("required", T.ArrayType(S)),
                      ("min_rows", L), ("max_rows", L))

SCHEMAS: dict[str, T.StructType] = {
    "order_feed": _struct(("batch_id", S), ("row_number", L), ("order_id", L), ("customer_id", L),
                          ("amount", D), ("status", S), ("ordered_at", S), ("extracted_at", TS)),
    "order_line_feed": _struct(("batch_id", S), ("row_number", L), ("line_id", L), ("order_id", L),
                               ("line_position", I), ("product_id", L), ("quantity", L),
                               ("unit_price", D)),
    "payment_pages": _struct(("stream_id", L), ("batch_id", S), ("page_offset", L),
                             ("next_offset", L), ("fetched_at", TS),
                             ("items", T.ArrayType(PAYMENT_ITEM))),
    "shipment_feed": _struct(("batch_id", S), ("row_number", L), ("shipment_id", L), ("order_id", L),
                             ("status", S), ("days_in_transit", L)),
    "stock_snapshots": _struct(("batch_id", S), ("file_name", S), ("line_no", L), ("product_id", S),
                               ("quantity", S), ("supplier", S), ("updated_at", S)),
    "product_catalog": _struct(("product_id", L), ("product_name", S), ("category", S),
                               ("list_price", D)),
    "country_codes": _struct(("country_code", S), ("country_name", S)),
    "customer_directory": _struct(("customer_id", L), ("email", S), ("segment", S),
                                  ("updated_at", TS)),
    "assets": _struct(("asset_id", S), ("layer", S), ("source", S), ("parents", T.ArrayType(S)),
                      ("owner", S), ("critical", B), ("description", S)),
    "rule_log": _struct(("rule_id", L), ("version", I), ("dataset_id", S), ("name", S), ("kind", S),
                        ("column_name", S), ("params", RULE_PARAMS), ("severity", S),
                        ("enabled", B), ("changed_at", TS)),
    "run_log": _struct(("run_id", L), ("idempotency_key", S), ("batch_id", S), ("trigger", S),
                       ("status", S), ("created_at", TS), ("started_at", TS), ("finished_at", TS),
                       ("stages", T.ArrayType(STAGE))),
    "findings": _struct(("finding_id", L), ("dataset_id", S), ("run_id", L), ("kind", S),
                        ("column_name", S), ("severity", S), ("observed", D),
                        ("details", T.MapType(S, S)), ("created_at", TS)),
}

# The five contract columns of an order and their declared types.
ORDER_COLUMNS = ["order_id", "customer_id", "amount", "status", "ordered_at"]
ORDER_TYPES = {"order_id": "bigint", "customer_id": "bigint", "amount": "double",
               "status": "string", "ordered_at": "string"}
ORDER_NUMERIC = ["order_id", "customer_id", "amount"]

# Fields of a payment item and their declared types, in contract order.
PAYMENT_FIELDS = ["payment_id", "order_id", "amount", "country_code", "payment_method",
                  "captured_at"]
PAYMENT_TYPES = {"payment_id": "bigint", "order_id": "bigint", "amount": "double",
                 "country_code": "string", "payment_method": "string", "captured_at": "string"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` (one Parquet file or folder per table).

    Known tables are read with their declared schema; others are read as they
    are."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
