"""Plan-shape checks: the physical plans keep the properties the design relies
on (pruned scans, no row expansion for distinct counts, per-group top-k limits,
no single-partition windows over raw rows)."""

import re

import pytest

from lodestar.operators import lineage as ln, sinks
from lodestar.plans import catalog, quality


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_profile_has_no_expand_over_rows(spark, sf0001):
    plan = plan_of(catalog.JOBS["batch_column_profile"](spark, sf0001))
    assert "Expand" not in plan


@pytest.mark.parametrize("name", ["status_top_values", "batch_numeric_sample", "recent_findings_per_dataset"])
def test_top_k_is_limited_per_group_before_the_shuffle(spark, sf0001, name):
    assert "WindowGroupLimit" in plan_of(catalog.JOBS[name](spark, sf0001))


@pytest.mark.parametrize("name", ["batch_time_range", "volume_anomalies", "customer_reference_check",
                                  "batch_table_profile"])
def test_scans_read_only_needed_columns(spark, sf0001, name):
    plan = plan_of(catalog.JOBS[name](spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>\n]*)", plan)
    assert schemas
    for s in schemas:
        assert "extracted_at" not in s or name == "batch_time_range"
        assert "row_number" not in s


@pytest.mark.parametrize("name", ["batch_column_profile", "batch_table_profile", "customer_reference_check",
                                  "fact_orders", "rule_evaluation", "null_spike_anomalies"])
def test_no_single_partition_exchange(spark, sf0001, name):
    # baseline ordinals of one dataset's batch ids are the only single-group
    # windows by design (one row per batch); raw-row jobs must have none
    assert "SinglePartition" not in plan_of(catalog.JOBS[name](spark, sf0001))


def test_reachable_pairs_are_one_stored_table(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "source_id string, target_id string")
    reach = ln.closure(edges)
    assert "Union" not in plan_of(reach)
    assert sorted(map(tuple, reach.collect())) == [("a", "b", 1), ("a", "c", 2), ("a", "d", 3), ("b", "c", 1), ("b", "d", 2), ("c", "d", 1)]


def test_runs_on_one_dataset_are_dealt_over_tasks(spark):
    """Twenty runs observe the source of all other datasets."""
    reach = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "start_id string, node_id string")
    found = spark.createDataFrame([(r, "a") for r in range(20)] + [(3, "c"), (20, "c")], "run_id long, dataset_id string")
    impact = ln.impact(found, reach)
    assert re.search(r"Join \[dataset_id#\d+, share#", plan_of(impact))
    got = {r.run_id: (r.observed, r.potential) for r in impact.collect()}
    assert got == {r: (["a"], ["b", "c"]) for r in range(20)} | {3: (["a", "c"], ["b"]), 20: (["c"], [])}


def test_stored_keys_are_not_broadcast(spark, tmp_path):
    sinks.append_new(spark, spark.range(100), f"{tmp_path}/store", ["id"])
    added = sinks.append_new(spark, spark.range(50, 150), f"{tmp_path}/store", ["id"])
    assert "Broadcast" not in plan_of(added)
    assert spark.read.parquet(f"{tmp_path}/store").count() == 150


def test_failure_samples_read_payments_from_stored_items(spark, sf0001):
    files = quality.rule_failure_samples(spark, sf0001).inputFiles()
    assert any("/order_facts-" in f for f in files)
    assert not any("payment_pages" in f for f in files)
