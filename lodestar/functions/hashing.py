"""Hash-based expressions: fingerprints and deterministic seeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_prefix_value(hex_text: Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of a digest read as an unsigned integer."""
    return F.conv(F.substring(hex_text, 1, digits), 16, 10).cast("bigint")


def md5_prefix(text: Column) -> Column:
    return hex_prefix_value(F.md5(text))


def sha256_seed(key: Column, modulus: int = 100000) -> Column:
    """Seed derived from a key: first 8 hex digits of SHA-256 mod ``modulus``."""
    return F.pmod(hex_prefix_value(F.sha2(key, 256)), F.lit(modulus)).cast("bigint")
