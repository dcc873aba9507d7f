"""Read models over findings and the asset registry: evidence, texts, top-k
lists and catalog search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import significant4

# Detail keys that may leave the team as evidence (finite numbers only).
EVIDENCE_KEYS = ["baseline_runs", "lower", "upper", "baseline", "delta_pct", "p_value", "effect_size",
                 "baseline_n", "current_n", "rule_id", "rule_version", "failed_rows", "total_rows"]
RATE_KINDS = ("null_spike", "duplicates", "quality_failure")
FINITE_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def distinct_findings(findings: DataFrame) -> DataFrame:
    """Re-sent findings are exact copies: one row per finding_id."""
    return findings.dropDuplicates(["finding_id"])


def evidence(findings: DataFrame) -> DataFrame:
    """Findings with details reduced to allow-listed keys whose trimmed value
    reads as a finite decimal number."""
    keep = F.map_filter("details", lambda k, v: k.isin(*EVIDENCE_KEYS)
                        & F.trim(v).rlike(FINITE_DECIMAL))
    facts = F.transform_values(keep, lambda k, v: F.trim(v).cast("double"))
    facts = F.map_filter(facts, lambda k, v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return distinct_findings(findings).select("finding_id", "dataset_id", "run_id", "kind", "observed",
                                              "created_at", facts.alias("facts"))


def observed_text(findings: DataFrame) -> DataFrame:
    o = F.col("observed")
    txt = (F.when(o.isNull(), F.lit("unavailable"))
           .when(F.col("kind").isin(*RATE_KINDS), F.format_string("%.2f%%", o * 100))
           .otherwise(significant4(o)))
    return distinct_findings(findings).select("finding_id", "kind", txt.alias("observed_text"))


def recent_per_dataset(findings: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most recent findings per dataset (per-group limit applied
    before the shuffle)."""
    w = Window.partitionBy("dataset_id").orderBy(F.col("created_at").desc(), F.col("finding_id").desc())
    return (distinct_findings(findings).withColumn("finding_rank", F.row_number().over(w).cast("int"))
            .where(F.col("finding_rank") <= k)
            .select("dataset_id", "finding_rank", "finding_id", "kind", "severity", "created_at"))


def latest_business(findings: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(F.col("created_at").desc(), F.col("finding_id").desc())
    return (distinct_findings(findings).where(F.col("kind") == "business_metric")
            .withColumn("evidence_rank", F.row_number().over(w).cast("int"))
            .where(F.col("evidence_rank") <= k)
            .select("run_id", "evidence_rank", "finding_id", "dataset_id", "column_name", "observed"))


def search_assets(assets: DataFrame, layer: str | None, term: str) -> DataFrame:
    hay = F.lower(F.concat_ws(" ", F.col("asset_id"), F.coalesce("owner", F.lit("")), F.col("source")))
    cond = hay.contains((term or "").lower())
    if layer is not None:
        cond = cond & (F.col("layer") == layer)
    return assets.where(cond).select("asset_id", "layer", "owner", "source")


def layer_counts(assets: DataFrame) -> DataFrame:
    return assets.groupBy("layer").agg(F.count("*").alias("assets"),
                                       F.count_if(F.col("critical")).alias("critical_assets"))


def finding_titles(findings: DataFrame) -> DataFrame:
    """Display title of every finding: the kind with underscores as spaces and
    only its first letter upper case, then ' · ' and the column when there is one."""
    words = F.regexp_replace("kind", "_", " ")
    kind = F.concat(F.upper(F.substring(words, 1, 1)), F.lower(F.substring(words, 2, 2**31 - 1)))
    col = F.col("column_name")
    title = F.when(col.isNotNull() & (col != ""), F.concat(kind, F.lit(" · "), col)).otherwise(kind)
    return distinct_findings(findings).select("finding_id", "dataset_id", title.alias("title"))
