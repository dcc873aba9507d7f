"""End-to-end jobs: the batch run and the backfill replay."""

import os

from pyspark.sql import functions as F

from lodestar.operators import replay
from lodestar.plans import materialize, monitoring, quality
from lodestar.session import fresh_path
from lodestar.sources.tables import ORDER_COLUMNS, read_table


def test_batch_run_builds_the_core_in_lineage_order_and_commits_once(spark, sf0001):
    path = fresh_path(spark, "run-test")
    out = materialize.run_batch_materialization(spark, sf0001, path=path).collect()
    assert len(out) == 19
    level = {r.asset_id: r.level for r in out}
    assets = {r.asset_id: r.parents for r in read_table(spark, sf0001, "assets").collect() if r.asset_id in level}
    for a, parents in assets.items():
        assert all(level[a] > level[p] for p in parents if p in level)
    batch = out[0].batch_id
    feed = read_table(spark, sf0001, "order_feed")
    rows = {r.asset_id: r.rows for r in out}
    assert rows["src_orders"] == feed.where(F.col("batch_id") == batch).count()
    materialize.run_batch_materialization(spark, sf0001, path=path)
    stored = spark.read.parquet(os.path.join(path, "profiles"))
    assert stored.count() == 19


def test_replay_profiles_match_the_batch_profile(spark, sf0001):
    feed = read_table(spark, sf0001, "order_feed").select("batch_id", *ORDER_COLUMNS)
    prof = {r.batch_id: (r.row_count, round(r.duplicate_rate, 12))
            for r in replay.batch_profiles("src_orders", feed, ORDER_COLUMNS, None).collect()}
    want = {r.batch_id: (r.row_count, round(r.duplicate_rate, 12))
            for r in monitoring.batch_table_profile(spark, sf0001).collect()}
    assert prof == want
    out = quality.baseline_replay(spark, sf0001).collect()
    assert {r.dataset_id for r in out} == {"src_orders", "src_payments"}
    assert all(r.joins_baseline == (r.health >= 90) for r in out)
    assert all(r.baseline_size <= 12 for r in out)


def test_reference_assets_are_part_of_every_logged_run(spark):
    log = spark.createDataFrame([
        ("batch-20260105T0000", "src_orders", "succeeded"), ("batch-20260105T0100", "src_orders", "succeeded"),
        ("batch-20260105T0100", "stg_orders", "failed"), ("current", "ref_customers", "succeeded")],
        "batch_id string, asset_id string, status string")
    got = {r.created_at.hour: sorted(s.asset for s in r.stages) for r in materialize.logged_runs(log).collect()}
    assert got == {0: ["ref_customers", "src_orders"], 1: ["ref_customers", "src_orders"]}
