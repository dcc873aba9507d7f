"""The command-line runner writes a job's whole result."""

import os
import tempfile

from lodestar.__main__ import main


def test_cli_writes_the_job_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="lodestar-cli-"), "result")
    assert main(["layer_counts", sf0001, "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["layer", "assets", "critical_assets"]
    assert got.agg({"assets": "sum"}).first()[0] == spark.read.parquet(os.path.join(sf0001, "assets.parquet")).count()
