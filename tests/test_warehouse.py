"""The warehouse: complete accounts, restarts and reruns."""

import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lodestar.operators import warehouse as wh
from lodestar.plans import materialize as mt, monitoring
from lodestar.plans.inputs import Inputs
from lodestar.session import fresh_path

from .compare import rows_of_spark

QUERY_OF = {"stg_orders": "clean_orders", "stg_payments": "clean_payments", "stg_stock": "clean_stock",
            "cur_shipments": "fact_shipments", "cur_order_lines": "fact_order_lines", "agg_payment_mix": "payment_method_mix",
            "agg_stock_health": "stock_health", "agg_category_revenue": "category_revenue", "cur_orders": "fact_orders",
            "agg_country_revenue": "country_revenue", "agg_daily_revenue": "daily_revenue"}


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet") and "/log/" not in d + "/"}


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    """The history of the odd rows, whose build was stopped once at the order facts."""
    path = fresh_path(spark, "warehouse-test")
    inp = Inputs(spark, odd_dir)
    plan = mt.core_assets(inp)

    def stop(read):
        raise RuntimeError("stopped")

    broken = plan | {"cur_orders": replace(plan["cur_orders"], failures=stop)}
    assets, batches = inp.table("assets"), inp.order_feed.select("batch_id")
    with pytest.raises(RuntimeError, match="stopped"):
        wh.build(spark, path, broken, assets, mt.core_ancestors(assets), batches)
    return path, files(path), {(r.batch_id, r.asset_id): r for r in mt.warehouse_backfill(spark, odd_dir, path).collect()}


def test_restart_keeps_complete_pairs(spark, built):
    path, before, log = built
    after = files(path)
    assert any("/stg_orders/" in f for f in before) and not any("/cur_orders/" in f for f in before)
    assert {f: t for f, t in after.items() if f in before} == before
    assert any("/cur_orders/" in f for f in after)


def test_rerun_adds_nothing(spark, built, odd_dir):
    path, _, log = built
    before = files(path)
    again = {(r.batch_id, r.asset_id): r for r in mt.warehouse_backfill(spark, odd_dir, path).collect()}
    assert again == log and files(path) == before


def test_every_batch_and_asset_is_accounted_for(spark, built, odd_dir):
    path, _, log = built
    inp = Inputs(spark, odd_dir)
    batches = {r.batch_id for name in mt.FEEDS for r in inp.table(name).select("batch_id").distinct().collect()}
    plan = mt.core_assets(inp)
    assert set(log) == {(wh.CURRENT if how.reference else b, a) for a, how in plan.items() for b in batches}
    bad = {"stg_payments": {r.batch_id for r in inp.failed_payment_batches().collect()},
           "stg_stock": {b for (b, a), r in log.items() if a == "stg_stock" and r.status == "failed"}}
    ancestors = mt.core_ancestors(inp.table("assets"))
    for (batch, asset), r in log.items():
        want = "failed" if batch in bad.get(asset, ()) else "blocked" if any(
            batch in bad.get(a, ()) for a in ancestors.get(asset, ())) else "succeeded"
        assert r.status == want and (r.row_count is None) == (want != "succeeded")
    reasons = wh.build_log(spark, path).where("status != 'succeeded'")
    assert reasons.where("reason is null").count() == 0 and reasons.count() > 0


@pytest.mark.parametrize("asset", ["stg_orders", "stg_stock", "cur_orders", "cur_order_lines", "agg_daily_revenue"])
def test_tables_hold_the_rows_of_their_jobs(spark, built, odd_dir, asset):
    path, _, log = built
    rows = getattr(monitoring, QUERY_OF[asset])(spark, odd_dir)
    stored = spark.read.schema(rows.schema).parquet(f"{path}/{asset}").select(*rows.columns)
    assert Counter(rows_of_spark(stored)) == Counter(rows_of_spark(rows))
    counts = {r.batch_id: r["count"] for r in stored.groupBy("batch_id").count().collect()}
    assert counts == {b: r.row_count for (b, a), r in log.items() if a == asset and r.row_count}


def test_groups_of_batches_give_the_same_log(spark, sf0001):
    inp = Inputs(spark, sf0001)
    some = inp.order_feed.where(F.col("batch_id") < "batch-20260112").select("batch_id")
    logs = [{tuple(r)[:4] for r in mt.build_warehouse(inp, fresh_path(spark, "warehouse-test"), some, group).select(
        "batch_id", "asset_id", "status", "row_count").collect()} for group in (2, 500)]
    assert logs[0] == logs[1] and len(logs[0]) > 3


def test_tables_take_few_files_whatever_the_batches(spark, sf0001):
    path = fresh_path(spark, "warehouse-test")
    log = mt.warehouse_backfill(spark, sf0001, path)
    batches = log.where("asset_id = 'src_orders'").count()
    assert sum("/src_orders/" in f for f in files(path)) <= 8 < batches


def test_rows_of_a_step_that_never_ended_do_not_count(spark):
    """Made-up tables: step 2 wrote its rows and stopped before it was logged."""
    from lodestar.operators import sinks
    path, how = fresh_path(spark, "warehouse-test"), wh.Asset(None)
    rows = spark.createDataFrame([("b1", 1), ("b2", 2)], "batch_id string, n long")
    sinks.write_epoch(rows.where("n = 1"), f"{path}/a", 1)
    sinks.write_epoch(rows, f"{path}/a", 2)
    spark.createDataFrame([("b1", "a", "succeeded", 1, None, 1)], wh.LOG).write.parquet(f"{path}/log")
    steps = wh.logged_steps(wh.build_log(spark, path))
    assert [tuple(r) for r in wh.asset_rows(spark, path, "a", how, rows.schema, ["b1", "b2"], steps).collect()] == [("b1", 1)]
