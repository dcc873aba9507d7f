"""Detail pages, incident packets and reports, and outage drills."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodestar.plans import audit, estate, pages, quality
from lodestar.session import fresh_path
from lodestar.sources.tables import read_table


def test_dataset_pages(spark, sf0001):
    path = fresh_path(spark, "pages-test")
    got = {r.asset_id: r for r in pages.dataset_detail(spark, sf0001, path).collect()}
    assert set(got) == {r.asset_id for r in read_table(spark, sf0001, "assets").collect()}
    reach = {(r.start_id, r.node_id): r.distance for r in estate.lineage_closure(spark, sf0001).collect()}
    for asset, r in got.items():
        assert r.upstream == {a: n for (a, b), n in reach.items() if b == asset}
        assert r.downstream == {b: n for (a, b), n in reach.items() if a == asset}

    rows = [r for r in read_table(spark, sf0001, "order_feed").drop("row_number", "extracted_at").toPandas().astype(str)
            .itertuples(index=False, name=None)]
    want = []
    for batch in sorted({r[0] for r in rows}, reverse=True)[:24]:
        mine = [r for r in rows if r[0] == batch]
        want.append((batch, len(mine), (len(mine) - len(set(mine))) / len(mine)))
    assert [tuple(p) for p in got["src_orders"].profiles] == want
    assert [p.batch_id for p in got["ref_products"].profiles] == ["current"]

    results = [(r.batch_id, r.rule_id, r.status, r.failed_count) for r in quality.rule_evaluation(spark, sf0001).collect()]
    rules = {r.rule_id for r in read_table(spark, sf0001, "rule_log").where("dataset_id = 'src_orders'").collect()}
    newest = sorted((r for r in results if r[1] in rules), key=lambda r: r[1])
    assert [tuple(r) for r in got["src_orders"].results] == sorted(newest, key=lambda r: r[0], reverse=True)[:40]
    findings = sorted({(r.created_at, r.finding_id) for r in read_table(spark, sf0001, "findings").where(
        "dataset_id = 'src_payments'").collect()}, reverse=True)
    assert got["src_payments"].findings == [i for _, i in findings[:15]]
    bare = next(r for a, r in got.items() if not r.findings and a not in ("src_orders",) and "_0" in a)
    assert bare.profiles == [] and bare.results == [] and bare.findings == []


def test_drill_lists_only_the_alerts_of_the_fault(spark, sf0001, tmp_path):
    """Made-up runs: assets a and c are built in two batches, x only in the later one."""
    schema = pq.read_schema(os.path.join(sf0001, "run_log.parquet"))

    def run(i, batch, status, *stages):
        at = dt.datetime(2026, 1, 5, i, tzinfo=dt.timezone.utc)
        return {"run_id": i, "idempotency_key": str(i), "batch_id": batch, "trigger": "t", "status": status, "created_at": at,
                "finished_at": at, "stages": [{"asset": a, "status": s, "rows": 1} for a, s in stages]}

    import pyarrow as pa
    pq.write_table(pa.Table.from_pylist([
        run(1, "b1", "succeeded", ("a", "succeeded"), ("c", "succeeded")), run(2, "b1", "failed", ("a", "failed")),
        run(3, "b2", "succeeded", ("a", "succeeded"), ("x", "succeeded"), ("c", "succeeded"))], schema), tmp_path / "run_log.parquet")
    got = {tuple(r) for r in audit.availability_drill(spark, str(tmp_path), "x").collect()}
    late = {("freshness", a, None, 7200) for a in "ac"}
    assert got == {(fault, *alert) for fault in ("stale", "api_failure") for alert in late} | {
        ("api_failure", "pipeline_failure", "x", 3, None)}


def test_rejected_owners_are_reported(spark, odd_dir):
    path = fresh_path(spark, "owners-test")
    log = audit.estate_change_log(spark, odd_dir, path).where("kind = 'ownership'").count()
    rejected = spark.read.parquet(path)
    assert log + rejected.count() == read_table(spark, odd_dir, "owner_assignments").count()
    assert rejected.where(F.col("reason").isNull()).count() == 0 < rejected.count()
