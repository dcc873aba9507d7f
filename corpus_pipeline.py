"""Training-corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes every
stage's result as Parquet in the shared folder and hands the files to the next one,
so a lost executor costs at most one stage.  All stages but the last return the
columns of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import stages
from lodestar.llm.rows import stored, table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_benchmark_passages),
    ("secrets", stages.mask_secrets),
    ("tokens", stages.encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
