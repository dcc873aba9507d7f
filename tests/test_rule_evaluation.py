"""Rule evaluation against a direct pandas evaluation of the same rule log."""

import math
import os
import re

import pandas as pd
import pytest

from lodestar.operators import rules as rl
from lodestar.plans import quality

KINDS = {"not_null", "unique", "accepted", "range", "pattern", "reference", "schema", "volume"}
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _valid(r):
    k, c, p = r["kind"], r["column_name"], r["params"] or {}
    if k not in KINDS:
        return False
    if k not in ("schema", "volume") and (c is None or str(c).strip() == ""):
        return False
    if k == "accepted" and (p.get("accepted") is None or not 1 <= len(p["accepted"]) <= 100):
        return False
    if k == "range":
        lo, hi = p.get("min"), p.get("max")
        if lo is None and hi is None or (lo is not None and hi is not None and lo > hi):
            return False
    if k == "pattern":
        pat = p.get("pattern")
        if not pat or len(pat) > 200:
            return False
        try:
            re.compile(pat)
        except re.error:
            return False
    if k == "reference" and (not p.get("ref_dataset") or not p.get("ref_column")):
        return False
    if k == "schema" and (p.get("required") is None or len(p["required"]) == 0):
        return False
    if k == "volume" and p.get("min_rows") is not None and p.get("max_rows") is not None \
            and p["min_rows"] > p["max_rows"]:
        return False
    return True


def _tables(d):
    def t(name):
        return pd.read_parquet(os.path.join(d, f"{name}.parquet"))
    orders, pages = t("order_feed"), t("payment_pages")
    pages = pages.loc[~pages.astype(str).duplicated()]
    items = [dict(it, batch_id=b) for b, its in zip(pages.batch_id, pages["items"]) if its is not None
             for it in its]
    pay = pd.DataFrame(items, columns=["payment_id", "order_id", "amount", "country_code",
                                       "payment_method", "captured_at", "batch_id"])
    failed = set(pay.groupby("batch_id")["payment_method"].count().loc[lambda s: s == 0].index)
    pay = pay[~pay.batch_id.isin(failed)]
    clean = orders[["batch_id", "order_id", "customer_id", "amount", "status", "ordered_at"]].drop_duplicates()
    clean = clean[~clean.batch_id.isin(failed)]
    fact = clean.merge(pay.rename(columns={"amount": "captured_amount"}), on=["batch_id", "order_id"], how="left")
    fact = fact.merge(t("country_codes"), on="country_code", how="left")
    fact["reconciliation_delta"] = fact.captured_amount - fact.amount
    stock = t("stock_snapshots")
    stock = stock[stock.product_id.isna() | (stock.product_id != "product_id")]
    cust = t("customer_directory")
    datasets = {"src_orders": orders, "src_order_lines": t("order_line_feed"), "src_payments": pay,
                "src_shipments": t("shipment_feed"), "src_stock": stock, "cur_orders": fact,
                "ref_customers": cust.assign(batch_id="current")}
    refs = {"ref_customers": cust, "ref_products": t("product_catalog"), "ref_countries": t("country_codes")}
    return t("rule_log"), datasets, refs


def _num(v, text):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if text:
        s = str(v).strip()
        return float(s) if PLAIN.match(s) else None
    f = float(v)
    return f if math.isfinite(f) else None


def brute_force(d):
    log, datasets, refs = _tables(d)
    cur = log.sort_values("version").groupby("rule_id").tail(1)
    out = {}
    for _, r in cur.iterrows():
        if not r.enabled or not _valid(r) or r.dataset_id not in datasets:
            continue
        p, col, data = r.params or {}, r.column_name, datasets[r.dataset_id]
        for b, g in data.groupby("batch_id", dropna=False):
            n = len(g)
            if r.kind == "volume":
                lo = p.get("min_rows") if p.get("min_rows") is not None else 1
                hi = p.get("max_rows") if p.get("max_rows") is not None else 10 ** 12
                ok = lo <= n <= hi
                out[(r.rule_id, b)] = ("passed" if ok else "failed", float(n), 0 if ok else n)
                continue
            if r.kind == "schema":
                miss = sum(1 for f in p["required"] if f not in g.columns or g[f].notna().sum() == 0)
                out[(r.rule_id, b)] = ("passed" if miss == 0 else "failed", float(miss), miss)
                continue
            if col not in g.columns:
                out[(r.rule_id, b)] = ("error", 1.0, n)
                continue
            s = g[col]
            text = s.dtype == object
            if r.kind == "not_null":
                bad = int(s.isna().sum())
            elif r.kind == "unique":
                bad = n - s.nunique(dropna=True) - (1 if s.isna().any() else 0)
            elif r.kind == "accepted":
                bad = int(sum(1 for v in s if v is None or (isinstance(v, float) and math.isnan(v))
                              or str(v) not in p["accepted"]))
            elif r.kind == "range":
                def fails(v):
                    x = _num(v, text)
                    return x is None or (p.get("min") is not None and x < p["min"]) or \
                        (p.get("max") is not None and x > p["max"])
                bad = int(sum(fails(v) for v in s))
            elif r.kind == "pattern":
                bad = int(sum(1 for v in s if v is None or re.search(p["pattern"], str(v)) is None))
            else:
                keys = set(refs[p["ref_dataset"]][p["ref_column"]].dropna())
                bad = int(sum(1 for v in s if pd.isna(v) or v not in keys))
            out[(r.rule_id, b)] = ("passed" if bad == 0 else "failed", bad / max(n, 1), bad)
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_rule_evaluation_matches_direct_evaluation(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {(r.rule_id, r.batch_id): (r.status, round(r.observed, 9), r.failed_count)
           for r in quality.rule_evaluation(spark, d).collect()}
    want = {k: (v[0], round(v[1], 9), v[2]) for k, v in brute_force(d).items()}
    assert got.keys() == want.keys()
    diff = {k: (got[k], want[k]) for k in got if got[k] != want[k]}
    assert not diff, list(diff.items())[:5]


def _failing_values(r, g, refs):
    p, col = r.params or {}, r.column_name
    s = g[col]
    text = s.dtype == object
    vals = [v for v in s if not (v is None or (isinstance(v, float) and math.isnan(v)))]
    if r.kind == "unique":
        counts = pd.Series(vals, dtype=object).value_counts()
        return set(counts[counts > 1].index)
    if r.kind == "accepted":
        return {v for v in vals if str(v) not in p["accepted"]}
    if r.kind == "range":
        def bad(v):
            x = _num(v, text)
            return x is None or (p.get("min") is not None and x < p["min"]) or \
                (p.get("max") is not None and x > p["max"])
        return {v for v in vals if bad(v)}
    if r.kind == "pattern":
        return {v for v in vals if re.search(p["pattern"], str(v)) is None}
    if r.kind == "reference":
        keys = set(refs[p["ref_dataset"]][p["ref_column"]].dropna())
        return {v for v in vals if v not in keys}
    return set()


def _as_key(v):
    try:
        return ("n", float(v))
    except (TypeError, ValueError):
        return ("s", str(v))


@pytest.mark.parametrize("which", ["odd"])
def test_failure_samples_match_direct_evaluation(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    log, datasets, refs = _tables(d)
    cur = log.sort_values("version").groupby("rule_id").tail(1)
    results = brute_force(d)
    got = {(r.rule_id, r.batch_id): r.sample for r in quality.rule_failure_samples(spark, d).collect()}
    checked = 0
    for _, r in cur.iterrows():
        if not r.enabled or not _valid(r) or r.kind not in ("not_null", "unique", "accepted", "range",
                                                             "pattern", "reference"):
            continue
        data = datasets.get(r.dataset_id)
        if data is None or r.column_name not in data.columns:
            continue
        for b, g in data.groupby("batch_id"):
            if results.get((r.rule_id, b), ("passed",))[0] != "failed":
                continue
            sample = got[(r.rule_id, b)]
            if re.search("(?i)email|customer", r.column_name):
                assert sample == []
                continue
            want = _failing_values(r, g, refs)
            assert len(sample) == min(5, len(want))
            assert {_as_key(v) for v in sample} <= {_as_key(v) for v in want}
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("which", ["sf0.001"])
def test_suite_summary_and_findings_follow_results(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    log, datasets, _ = _tables(d)
    cur = log.sort_values("version").groupby("rule_id").tail(1).set_index("rule_id")
    results = brute_force(d)
    want = {}
    for (rid, b), (status, observed, failed) in results.items():
        ds, sev = cur.loc[rid, "dataset_id"], cur.loc[rid, "severity"]
        w = want.setdefault((ds, b), [0, 0, 0, 0])
        w[{"passed": 0, "failed": 1, "error": 2}[status]] += 1
        w[3] += status != "passed" and sev == "critical"
    got = {(r.dataset_id, r.batch_id): [r.rules_passed, r.rules_failed, r.rules_error, r.critical_failed]
           for r in quality.rule_suite_batch_summary(spark, d).collect()}
    assert got == want
    findings = {(r.column_name, r.batch_id): (r.dataset_id, r.severity, r.failed_rows, r.total_rows)
                for r in quality.quality_failure_findings(spark, d).collect()}
    expect = {(f"rule:{rid}", b): (cur.loc[rid, "dataset_id"], cur.loc[rid, "severity"], failed,
                                   len(datasets[cur.loc[rid, "dataset_id"]].query("batch_id == @b")))
              for (rid, b), (status, _, failed) in results.items() if status != "passed"}
    assert findings == expect


@pytest.mark.parametrize("which", ["sf0.001"])
def test_rule_definition_validation_matches_direct_check(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    log = pd.read_parquet(os.path.join(d, "rule_log.parquet"))
    want = {(r.rule_id, r.version): _valid(r) for _, r in log.iterrows()}
    got = {(r.rule_id, r.version): r.valid for r in quality.rule_definition_validation(spark, d).collect()}
    assert got == want and not all(want.values())


def test_one_bad_rule_gives_one_error_row(spark):
    """Rules that cannot run, and keys of another type, leave the other rules alone."""
    data = spark.createDataFrame([("b", "17"), ("b", "x"), ("b", None)], "batch_id string, code string")
    keys = spark.createDataFrame([(17,), (18,)], "product_id long")
    rules = [rl.Rule(1, "d", "pattern", "code", "warning", {"pattern": "(?P<x>1)7(?(x)|z)"}),
             rl.Rule(2, "d", "pattern", "code", "warning", {"pattern": "(?P<x>x)$"}),
             rl.Rule(3, "d", "reference", "code", "warning", {"ref_dataset": "p", "ref_column": "product_id"}),
             rl.Rule(4, "d", "not_null", "code", "warning", {})]
    got = rl.evaluate_rules(rules, {"d": data}, {"p": keys})
    assert {r.rule_id: (r.status, r.failed_count) for r in got.collect()} == {
        1: ("error", 3), 2: ("failed", 2), 3: ("failed", 2), 4: ("failed", 1)}
    samples = rl.failure_samples(rules, got, {"d": data}, {"p": keys})
    assert {r.rule_id: r["sample"] for r in samples.collect()} == {2: ["17"], 3: ["x"], 4: []}
