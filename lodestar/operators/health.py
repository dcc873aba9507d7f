"""Explainable health scores from findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Component each finding kind lowers; other kinds lower validity.
KIND_COMPONENT = {
    "schema_drift": "schema", "volume": "volume", "duplicates": "uniqueness",
    "null_spike": "completeness", "distribution_drift": "distribution",
    "numeric_drift": "distribution", "freshness": "freshness", "pipeline_failure": "freshness",
}
# Component weights of the health score.
WEIGHTS = {"freshness": 0.20, "completeness": 0.15, "validity": 0.15, "uniqueness": 0.10,
           "schema": 0.15, "volume": 0.10, "distribution": 0.15}
COMPONENTS = list(WEIGHTS)
FINDING_FLOOR = 30.0      # a finding lowers its component to at most this
CRITICAL_CAP = 49.0       # health cap with any critical finding
WARNING_CAP = 79.0        # health cap otherwise


def component_of(kind) -> F.Column:
    expr = None
    for k, comp in KIND_COMPONENT.items():
        expr = (F.when(kind == k, F.lit(comp)) if expr is None
                else expr.when(kind == k, F.lit(comp)))
    return expr.otherwise(F.lit("validity"))


def status_of(health) -> F.Column:
    return (F.when(health < 60, F.lit("critical")).when(health < 90, F.lit("warning"))
            .otherwise(F.lit("healthy")))


def finding_health(findings: DataFrame) -> DataFrame:
    """Health per (dataset_id, run_id) with findings: one aggregation with a
    conditional minimum per component."""
    f = findings.dropDuplicates(["finding_id"]).withColumn("_comp", component_of(F.col("kind")))
    comps = [F.coalesce(F.min(F.when(F.col("_comp") == c, F.lit(FINDING_FLOOR))), F.lit(100.0)).alias(c)
             for c in COMPONENTS]
    agg = f.groupBy("dataset_id", "run_id").agg(
        *comps, F.max((F.col("severity") == "critical").cast("int")).alias("_crit"))
    weighted = sum((F.lit(w) * F.col(c) for c, w in WEIGHTS.items()), F.lit(0.0))
    cap = F.when(F.col("_crit") == 1, F.lit(CRITICAL_CAP)).otherwise(F.lit(WARNING_CAP))
    health = F.bround(F.least(cap, weighted), 1)
    return agg.select("dataset_id", "run_id", *COMPONENTS, health.alias("health"),
                      status_of(health).alias("status"))


def latest_health(assets: DataFrame, findings: DataFrame) -> DataFrame:
    """Per asset, the health of its most recent run with findings (by the
    run's latest finding time, then run_id), else 100 and healthy."""
    f = findings.dropDuplicates(["finding_id"])
    last = (f.groupBy("dataset_id", "run_id").agg(F.max("created_at").alias("_t"))
            .groupBy("dataset_id").agg(F.max_by("run_id", F.struct("_t", "run_id")).alias("last_run_id")))
    scores = finding_health(f)
    latest = last.join(scores, (last.dataset_id == scores.dataset_id)
                       & (last.last_run_id == scores.run_id)).select(
        last.dataset_id, "last_run_id", "health", "status")
    return (assets.select("asset_id").join(latest, F.col("asset_id") == F.col("dataset_id"), "left")
            .select("asset_id", "last_run_id", F.coalesce("health", F.lit(100.0)).alias("health"),
                    F.coalesce("status", F.lit("healthy")).alias("status")))


# Component each rule kind scores; other kinds score validity.
RULE_COMPONENT = {"not_null": "completeness", "unique": "uniqueness", "schema": "schema", "volume": "volume"}
CRITICAL_RULE_CAP = 59.0


def _rule_component(kind) -> F.Column:
    expr = None
    for k, comp in RULE_COMPONENT.items():
        expr = F.when(kind == k, F.lit(comp)) if expr is None else expr.when(kind == k, F.lit(comp))
    return expr.otherwise(F.lit("validity"))


def health_from_results(results: DataFrame, findings: DataFrame | None, keys: list[str],
                        failing_rules_as_findings: bool = True) -> DataFrame:
    """Health per ``keys`` from rule results and findings.

    A failed rule lowers its component to 0 when it errored, else to
    100 * (1 - min(1, observed)), and a critical failed rule caps health at 59.
    A finding lowers its component to 30 and caps health at 49 (critical) or
    79.  With ``failing_rules_as_findings`` every failed rule also counts as a
    quality-failure finding of its severity, as when results are reported as
    findings before scoring; an empty batch leaves the volume component at 100
    because a volume rule observes the row count.

    ``results``: keys + kind, status, passed, observed, severity;
    ``findings``: keys + kind, severity."""
    failed = results.where(~F.col("passed"))
    rule_rows = failed.select(
        *keys, _rule_component(F.col("kind")).alias("_comp"),
        F.when(F.col("status") == "error", F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), 100.0 * (1 - F.least(F.lit(1.0), F.col("observed")))))
        .alias("_score"),
        F.when(F.col("severity") == "critical", F.lit(CRITICAL_RULE_CAP)).alias("_cap"))
    parts = [rule_rows]
    anomalies = findings.select(*keys, "kind", "severity") if findings is not None else None
    if failing_rules_as_findings:
        as_findings = failed.select(*keys, F.lit("quality_failure").alias("kind"), "severity")
        anomalies = as_findings if anomalies is None else anomalies.unionByName(as_findings)
    if anomalies is not None:
        parts.append(anomalies.select(
            *keys, component_of(F.col("kind")).alias("_comp"), F.lit(FINDING_FLOOR).alias("_score"),
            F.when(F.col("severity") == "critical", F.lit(CRITICAL_CAP)).otherwise(F.lit(WARNING_CAP))
            .alias("_cap")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    comps = [F.coalesce(F.min(F.when(F.col("_comp") == c, F.col("_score"))), F.lit(100.0)).alias(c)
             for c in COMPONENTS]
    agg = rows.groupBy(*keys).agg(*comps, F.coalesce(F.min("_cap"), F.lit(100.0)).alias("_cap"))
    weighted = sum((F.lit(w) * F.col(c) for c, w in WEIGHTS.items()), F.lit(0.0))
    health = F.bround(F.least(F.col("_cap"), weighted), 1)
    return agg.select(*keys, *COMPONENTS, health.alias("health"), status_of(health).alias("status"))
