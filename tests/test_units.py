"""Unit tests on small frames built here, including odd rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lodestar.functions.stats import ks_pvalue, robust_bounds
from lodestar.functions.text import significant4
from lodestar.operators import detect, lineage, rules as rl


def test_robust_bounds_flag_a_volume_drop(spark):
    rows = [(f"batch-202601{d:02d}T0000", 100) for d in range(1, 11)] + [("batch-20260111T0000", 35)]
    counts = spark.createDataFrame(rows, "batch_id string, row_count bigint")
    out = detect.volume_anomalies(counts).collect()
    assert [r.batch_id for r in out] == ["batch-20260111T0000"]
    assert out[0].center == 100.0 and out[0].lower == 75.0 and out[0].upper == 125.0


def test_cold_start_is_silent(spark):
    counts = spark.createDataFrame([("batch-20260101T0000", 100)], "batch_id string, row_count bigint")
    assert detect.volume_anomalies(counts).count() == 0


def test_median_of_even_and_empty_arrays(spark):
    df = spark.createDataFrame([([1.0, 2.0, 10.0, 4.0],), ([],)], "v array<double>")
    got = df.select(robust_bounds(F.col("v"), 0.25, 1.0).alias("b")).collect()
    assert got[0].b.center == 3.0
    assert got[1].b.center is None


def _run_rule(spark, kind, values, dtype="string", **params):
    df = spark.createDataFrame([("b", v) for v in values], f"batch_id string, x {dtype}")
    rule = rl.Rule(1, "d", kind, "x", "critical", params)
    return rl.evaluate_rules([rule], {"d": df}, {}).collect()[0]


def test_rule_semantics(spark):
    assert _run_rule(spark, "not_null", [1, None, 3], "bigint").failed_count == 1
    r = _run_rule(spark, "unique", [1, 1, 1, 2], "bigint")
    assert (r.failed_count, r.observed) == (2, 0.5)
    assert _run_rule(spark, "unique", [None, None, 1], "bigint").failed_count == 1
    assert _run_rule(spark, "range", [-1, 3, 14, None], "bigint", min=0.0, max=10.0).failed_count == 3
    assert _run_rule(spark, "accepted", ["PK", "PAK", None], accepted=["PK", "US"]).failed_count == 2
    # a value with a trailing line break must not match a pattern anchored with '$'
    assert _run_rule(spark, "pattern", ["PK", "PAK", "1", "PK\n"], pattern="^[A-Z]{2}$").failed_count == 3
    # text quantities as they arrive in supplier files
    assert _run_rule(spark, "range", [" 15", "1,200", "3.5", "-4", "n/a", "", None], min=0.0).failed_count == 5


def test_missing_column_is_an_error_and_others_still_run(spark):
    df = spark.createDataFrame([("b", 1)], "batch_id string, other bigint")
    rules = [rl.Rule(1, "d", "not_null", "x", "critical"), rl.Rule(2, "d", "not_null", "other", "warning")]
    got = {r.rule_id: r for r in rl.evaluate_rules(rules, {"d": df}, {}).collect()}
    assert got[1].status == "error" and got[1].observed == 1.0 and got[1].failed_count == 1
    assert got[2].status == "passed"


def test_reference_rule_counts_null_and_absent(spark):
    df = spark.createDataFrame([("b", 1), ("b", 2), ("b", None)], "batch_id string, x bigint")
    ref = spark.createDataFrame([(1,)], "k bigint")
    rule = rl.Rule(1, "d", "reference", "x", "critical", {"ref_dataset": "r", "ref_column": "k"})
    assert rl.evaluate_rules([rule], {"d": df}, {"r": ref}).collect()[0].failed_count == 2


def test_rule_definitions_match_a_direct_check(spark):
    # made-up rule definitions, including broken ones
    rows = [(1, 1, "d", "n", "python", "x", None), (2, 1, "d", "n", "range", "x", (None, None)),
            (3, 1, "d", "n", "range", "x", (5.0, 2.0)), (4, 1, "d", "n", "not_null", None, None),
            (5, 1, "d", "n", "pattern", "x", "["), (6, 1, "d", "n", "pattern", "x", "^a$"),
            (7, 1, "d", "n", "accepted", "x", []), (8, 1, "d", "n", "range", "x", (0.0, None))]
    data = []
    for rid, ver, ds, name, kind, col, p in rows:
        params = {"min": None, "max": None, "accepted": None, "pattern": None, "ref_dataset": None,
                  "ref_column": None, "required": None, "min_rows": None, "max_rows": None}
        if kind == "range" and p:
            params["min"], params["max"] = p
        if kind == "pattern":
            params["pattern"] = p
        if kind == "accepted":
            params["accepted"] = p
        data.append((rid, ver, ds, name, kind, col, params, "critical", True, None))
    from lodestar.sources.tables import SCHEMAS
    log = spark.createDataFrame(data, SCHEMAS["rule_log"])
    got = {r.rule_id: r.valid for r in rl.validate_rules(log).collect()}
    assert got == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False, 8: True}


def test_closure_is_safe_on_cycles(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "source_id string, target_id string")
    got = {(r.start_id, r.node_id): r.distance for r in lineage.closure(e).collect()}
    assert got[("a", "b")] == 1 and got[("a", "c")] == 2 and got[("a", "d")] == 3
    assert ("a", "a") not in got
    # brute force breadth-first search
    adj = {"a": ["b"], "b": ["c"], "c": ["a", "d"], "d": []}
    for s in adj:
        seen, frontier, d = {}, [s], 0
        while frontier:
            d += 1
            nxt = [t for u in frontier for t in adj[u] if t != s and t not in seen]
            for t in nxt:
                seen.setdefault(t, d)
            frontier = list(dict.fromkeys(nxt))
        assert {k[1]: v for k, v in got.items() if k[0] == s} == seen


def test_ks_pvalue_is_close_to_known_values(spark):
    df = spark.createDataFrame([(0.3084, 240, 30), (0.301, 512, 30)], "d double, n long, m long")
    got = [r.p for r in df.select(ks_pvalue(F.col("d"), F.col("n"), F.col("m")).alias("p")).collect()]
    assert abs(got[0] - 0.0087) < 0.005 and abs(got[1] - 0.0090) < 0.005


@pytest.mark.parametrize("x", [0.7154, 1234.5678, 12345.678, 0.000123456, 98765432.1, -42.0, 0.5])
def test_significant_digits_text(spark, x):
    got = spark.range(1).select(significant4(F.lit(x)).alias("t")).first().t
    want = f"{x:,.4g}"
    assert got == want or float(got.replace(",", "")) == pytest.approx(float(want.replace(",", "")), rel=1e-3)
    assert not math.isnan(float(got.replace(",", "")))


def test_replay_keeps_unhealthy_batches_out_of_later_baselines(spark):
    from lodestar.operators import replay
    rows = [("d", f"batch-202601{i:02d}T0000", 100, 0.0, {"x": 0.0}, []) for i in range(1, 11)]
    rows.append(("d", "batch-20260111T0000", 35, 0.0, {"x": 0.0}, []))     # volume drop
    rows.append(("d", "batch-20260112T0000", 100, 0.0, {"x": 0.5}, []))    # null spike
    rows.append(("d", "batch-20260113T0000", 100, 0.0, {"x": 0.0}, ["warning"]))
    prof = spark.createDataFrame(rows, replay.PROFILE_FIELDS)
    got = {r.batch_id: r for r in replay.replay(prof).collect()}
    assert got["batch-20260111T0000"].findings == ["volume"] and not got["batch-20260111T0000"].joins_baseline
    assert got["batch-20260111T0000"].health == 49.0
    assert got["batch-20260112T0000"].findings == ["null_spike"]
    # the two unhealthy batches never entered the baseline: it still holds 10 batches
    assert got["batch-20260113T0000"].baseline_size == 10
    assert got["batch-20260113T0000"].findings == ["quality_failure"]
    assert got["batch-20260113T0000"].health == 79.0


def test_replay_keeps_drifted_batches_out_of_later_baselines(spark):
    from lodestar.operators import replay
    usual, shifted = ["card"] * 30 + ["cash"] * 10, ["card"] * 10 + ["cash"] * 30
    rows = [(f"batch-202601{i:02d}T0000", usual[k], float(k + i % 3)) for i in range(1, 11) for k in range(40)]
    rows += [("batch-20260111T0000", shifted[k], float(k)) for k in range(40)]              # another mix
    rows += [("batch-20260112T0000", usual[k], 25.0 + k) for k in range(40)]                # other amounts
    rows += [("batch-20260113T0000", usual[k], float("nan") if k else None) for k in range(40)]
    rows += [("batch-20260114T0000", None, float(k)) for k in range(40)]
    df = spark.createDataFrame(rows, "batch_id string, method string, amount double")
    prof = replay.batch_profiles("d", df, ["amount"], None).withColumn("null_rates", F.lit(None).cast("map<string,double>"))
    got = {r.batch_id[12:14]: r for r in replay.replay(replay.with_distributions(prof, df, ["method"], "amount"))
           .withColumn("findings", F.array_remove("findings", "duplicates")).collect()}
    assert {day: r.findings for day, r in got.items() if r.findings} == {"11": ["distribution_drift"], "12": ["numeric_drift"]}
    assert got["11"].health == got["12"].health == 79.0 and got["13"].baseline_size == 10


def test_drift_measures_of_the_replay():
    import numpy as np
    from lodestar.operators.replay import grid_distance, mix_divergence
    assert mix_divergence({"a": 5}, {"b": 2}) == pytest.approx(1) and mix_divergence({"a": 5}, {"a": 2}) == 0
    dice = np.random.default_rng(3)
    samples = [np.sort(dice.normal(shift, 1, n)) for shift, n in ((0, 900), (0.4, 5000), (1.5, 300))]
    at = np.concatenate(samples)
    pooled = np.sort(np.concatenate(samples[1:]))
    exact = np.max(np.abs(np.searchsorted(samples[0], at, "right") / 900 - np.searchsorted(pooled, at, "right") / 5300))
    grids = [np.quantile(s, (np.arange(200) + 0.5) / 200) for s in samples]
    assert grid_distance(grids[0], [(grids[1], 5000), (grids[2], 300)]) == pytest.approx(exact, abs=0.01)


def test_utc_dates_and_batch_ids_in_another_time_zone(spark):
    from lodestar.functions.text import batch_id_of, batch_time, utc_date
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = batch_time(F.lit("batch-20260308T0230"))      # no such local time in New York
        row = spark.range(1).select(F.unix_seconds(at), utc_date(at).cast("string"), batch_id_of(at)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (1772937000, "2026-03-08", "batch-20260308T0230")


def test_build_order_follows_the_longest_path(spark):
    from lodestar.plans.materialize import lineage_levels
    assets = spark.createDataFrame([("a", []), ("b", ["a"]), ("c", ["a", "b"])], "asset_id string, parents array<string>")
    assert {r.asset_id: r.level for r in lineage_levels(assets).collect()} == {"a": 0, "b": 1, "c": 2}


def test_running_sums_and_quantiles(spark):
    from lodestar.operators.ranks import exact_quantiles, running_sums
    import random
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        vals = sorted({round(rnd.uniform(-50, 50), 2) for _ in range(300)})
        rows += [(g, v, rnd.randint(1, 4)) for v in vals]
    rows.append(("b", float("nan"), 2))   # NaN sorts above every number
    df = spark.createDataFrame(rows, "g string, value double, cnt long")
    got = {(r.g, r.value if r.value == r.value else "nan"): r.run_cnt
           for r in running_sums(df, ["g"], "value", ["cnt"], partitions=5).collect()}
    for g in ("a", "b", "c"):
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1] != r[1], r[1]))
        acc = 0
        for _, v, c in mine:
            acc += c
            assert got[(g, v if v == v else "nan")] == acc
    q = {r.g: (r.q0, r.q1) for r in exact_quantiles(df, ["g"], [0.05, 0.5]).collect()}
    import numpy as np
    for g in ("a", "c"):
        expanded = np.repeat([r[1] for r in rows if r[0] == g], [r[2] for r in rows if r[0] == g])
        assert q[g][0] == pytest.approx(np.quantile(expanded, 0.05))
        assert q[g][1] == pytest.approx(np.quantile(expanded, 0.5))


def test_rule_health_components_and_caps(spark):
    from lodestar.operators.health import health_from_results
    res = spark.createDataFrame(
        [("d", "b1", "not_null", "failed", False, 0.001, "critical"),
         ("d", "b2", "volume", "passed", True, 0.0, "critical"),
         ("d", "b3", "range", "error", False, 1.0, "warning")],
        "dataset_id string, batch_id string, kind string, status string, passed boolean, "
        "observed double, severity string")
    plain = {r.batch_id: r for r in health_from_results(res, None, ["dataset_id", "batch_id"],
                                                         failing_rules_as_findings=False).collect()}
    # a critical failing rule caps health at 59 when rules are scored alone
    assert plain["b1"].health == 59.0 and plain["b1"].completeness == pytest.approx(99.9)
    assert plain["b3"].validity == 0.0 and plain["b3"].health == 85.0
    compat = {r.batch_id: r for r in health_from_results(res, None, ["dataset_id", "batch_id"]).collect()}
    # reported as findings too, the same rule caps at 49 and pulls validity to 30
    assert compat["b1"].health == 49.0 and compat["b1"].validity == 30.0
    assert "b2" not in compat


def test_pause_and_source_outage_feed_the_monitors(spark, sf0001):
    from lodestar.operators import faults
    from lodestar.operators.detect import run_failure_findings
    from lodestar.sources.tables import read_table
    feed = read_table(spark, sf0001, "order_feed")
    last = feed.agg(F.max("batch_id")).first()[0]
    assert faults.pause(feed, last).where(F.col("batch_id") >= last).count() == 0
    runs = read_table(spark, sf0001, "run_log")
    rid = runs.where(F.col("status") == "succeeded").agg(F.min("run_id")).first()[0]
    out = run_failure_findings(faults.source_outage(runs, rid, "src_payments")).where(F.col("run_id") == rid).collect()
    assert len(out) == 1 and out[0].asset_id == "src_payments"
    assert faults.source_outage(runs, rid, "src_payments").where(F.col("run_id") != rid).exceptAll(
        runs.where(F.col("run_id") != rid)).count() == 0


def test_observed_text_for_every_finding(spark, sf0001):
    from lodestar.plans import estate
    import pandas as pd
    f = pd.read_parquet(os.path.join(sf0001, "findings.parquet")).drop_duplicates("finding_id")
    got = {r.finding_id: r.observed_text for r in estate.observed_value_text(spark, sf0001).collect()}
    for r in f.itertuples():
        if r.observed is None or r.observed != r.observed:
            assert got[r.finding_id] == "unavailable"
        elif r.kind in ("null_spike", "duplicates", "quality_failure"):
            assert got[r.finding_id] == f"{r.observed * 100:.2f}%"
        else:
            want = f"{r.observed:,.4g}"
            assert float(got[r.finding_id].replace(",", "")) == pytest.approx(float(want.replace(",", "")), rel=1e-3)


def test_retry_resolution_drops_only_the_last_retry_suffix(spark):
    from lodestar.operators.runs import retry_resolution
    # made-up run submissions
    rows = [(1, "k1", "failed"), (2, "k1:retry:1", "failed"), (3, "k1:retry:1:retry:2", "succeeded"),
            (4, "k2", "failed"), (5, "k2:retry:1", "queued")]
    df = spark.createDataFrame(rows, "run_id long, idempotency_key string, status string")
    got = {r.base_key: (r.attempts, r.done, r.needs_retry) for r in retry_resolution(df).collect()}
    assert got == {"k1": (2, False, True), "k1:retry:1": (1, True, False), "k2": (2, False, False)}


def test_lineage_view_and_components_on_a_small_registry(spark):
    from lodestar.operators import lineage
    from lodestar.sources.tables import SCHEMAS
    # made-up registry: a -> b -> c -> b (cycle), c -> d, 'ghost' is a parent that is no asset
    rows = [("a", "raw", "sql", [], None, True, "x"), ("b", "staging", "transform", ["a", "c", "a"], "o", False, "x"),
            ("c", "curated", "transform", ["b"], "o", False, "x"), ("d", "analytics", "transform", ["c", "ghost"], "o", False, "x"),
            ("e", "raw", "csv", [], "o", False, "x")]
    assets = spark.createDataFrame(rows, SCHEMAS["assets"])
    edges = lineage.edges(assets)
    assert edges.count() == 5
    assert {r.source_id for r in edges.where("NOT parent_known").collect()} == {"ghost"}
    view = {(r.node_id, r.direction): (r.distance, r.layer)
            for r in lineage.neighbourhood(edges, assets, "c").collect()}
    assert view == {("c", "self"): (0, "curated"), ("b", "down"): (1, "staging"), ("d", "down"): (1, "analytics"),
                    ("b", "up"): (1, "staging"), ("a", "up"): (2, "raw")}
    comps = {r.node_id: r.component_id for r in lineage.components(assets, edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "ghost": "a", "e": "e"}


def test_general_notation_keeps_long_exponents(spark):
    from lodestar.functions.text import parse_whole, significant4
    from pyspark.sql import functions as F
    values = [1e100, 1.5e-120, 12346.0, 0.7154, float("inf"), float("-inf"), float("nan")]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(significant4(F.col("x"))).collect()
    assert [r[0] for r in rows] == [f"{v:,.4g}" for v in values]
    tabbed = spark.createDataFrame([("\t15 \n",)], "x string").select(parse_whole(F.col("x")))
    assert tabbed.first()[0] == 15
