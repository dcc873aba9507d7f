"""Helpers shared by the corpus operators: reading a table, writing an
intermediate table to the shared folder, and running a Python worker over
bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_path, table_path

ARROW = {
    "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: later steps read
    files that survive a lost executor instead of computing ``df`` again."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(df: DataFrame, name: str):
    """``df`` written and read back like ``stored``, for the time of a with statement;
    its files are removed afterwards."""
    spark, path = df.sparkSession, fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def derive(df: DataFrame, inputs: Sequence[Column], added: dict[str, str],
           make: Callable[[], Callable], rows: int = 256) -> DataFrame:
    """Append the columns ``added`` ({name: type}) to ``df``.

    ``make()`` runs once per task and returns the worker: a function from lists
    of the ``inputs`` values to one list per added column.  It sees at most
    ``rows`` rows at a time, so memory is bounded by the slice, not by the
    partition.  An existing column with an added name is replaced."""
    taken = {name.lower() for name in added}
    kept = [name for name in df.columns if name.lower() not in taken]
    n = len(kept)
    flat = df.select(*[quoted(c) for c in kept],
                     *[c.alias(f"__input_{i}") for i, c in enumerate(inputs)])
    types = [ARROW[kind] for kind in added.values()]
    names = [*kept, *added]

    def run(batches):
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                made = work(*[c.to_pylist() for c in part.columns[n:]])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:n], *(pa.array(v, t) for v, t in zip(made, types))],
                    names=names)

    fields = T.StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in added.items()))
    return flat.mapInArrow(run, T.StructType([*flat.schema.fields[:n], *fields]))


# Byte by byte: A-Z in lower case, digits, a-z and everything outside ASCII as they
# are, all else a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def word_list(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters (lower-cased), digits and
    non-ASCII characters.  A null text has none."""
    return text.translate(WORD_BYTES).split() if text else []
