"""Jobs over the estate: health, lineage, runs and read models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import health as hl, lineage as ln, reports as rp, rules as rl, runs as rn
from .inputs import Inputs

DEFAULT_VIEW_ASSET = "stg_payments"
DEFAULT_SEARCH = (None, "PAY")


def _findings(inp: Inputs) -> DataFrame:
    return rp.distinct_findings(inp.table("findings"))


# ------------------------------------------------------------------ health

def finding_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component scores and health per dataset and run from its findings."""
    return hl.finding_health(_findings(Inputs(spark, data_dir)))


def dataset_latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current health of every asset from its most recent run with findings."""
    inp = Inputs(spark, data_dir)
    return hl.latest_health(inp.table("assets"), _findings(inp))


def estate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview: assets by status, mean health and rule counts."""
    inp = Inputs(spark, data_dir)
    latest = hl.latest_health(inp.table("assets"), _findings(inp))
    a = latest.agg(F.count("*").alias("datasets"),
                   F.count_if(F.col("status") == "healthy").alias("healthy"),
                   F.count_if(F.col("status") == "warning").alias("warning"),
                   F.count_if(F.col("status") == "critical").alias("critical"),
                   F.avg("health").alias("mean_health"))
    cur = rl.current_versions(inp.table("rule_log"))
    # rule counts are two numbers over the rule registry: computed first and
    # added to the estate row as constants
    enabled, critical = cur.agg(F.count_if(F.col("enabled")),
                                F.count_if(F.col("severity") == "critical")).first()
    return a.select("*", F.lit(enabled).cast("bigint").alias("enabled_rules"),
                    F.lit(critical).cast("bigint").alias("critical_rules"))


# ------------------------------------------------------------------ lineage

def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lineage edges from the registry's parent lists."""
    return ln.edges(Inputs(spark, data_dir).table("assets"))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """All downstream reachability pairs with shortest hop distance."""
    return ln.closure(ln.edges(Inputs(spark, data_dir).table("assets")))


def asset_lineage_view(spark: SparkSession, data_dir: str,
                       asset_id: str = DEFAULT_VIEW_ASSET) -> DataFrame:
    """Upstream and downstream neighbourhood of one asset."""
    assets = Inputs(spark, data_dir).table("assets")
    return ln.neighbourhood(ln.edges(assets), assets, asset_id)


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the lineage graph."""
    assets = Inputs(spark, data_dir).table("assets")
    return ln.components(assets, ln.edges(assets))


def run_root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets flagged in each run ranked as likely origins."""
    inp = Inputs(spark, data_dir)
    return ln.rank_root_causes(_findings(inp), ln.closure(ln.edges(inp.table("assets"))))


def run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and potentially affected datasets per run."""
    inp = Inputs(spark, data_dir)
    return ln.impact(_findings(inp), ln.closure(ln.edges(inp.table("assets"))))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets and critical assets per registry layer."""
    return rp.layer_counts(Inputs(spark, data_dir).table("assets"))


def asset_search(spark: SparkSession, data_dir: str, layer: str | None = DEFAULT_SEARCH[0],
                 term: str = DEFAULT_SEARCH[1]) -> DataFrame:
    """Catalog search by layer and case-insensitive text."""
    return rp.search_assets(Inputs(spark, data_dir).table("assets"), layer, term)


# ------------------------------------------------------------------ findings

def incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings with details reduced to shareable finite numbers."""
    return rp.evidence(Inputs(spark, data_dir).table("findings"))


def observed_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable observed value of every finding."""
    return rp.observed_text(Inputs(spark, data_dir).table("findings"))


def finding_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display title of every finding."""
    return rp.finding_titles(Inputs(spark, data_dir).table("findings"))


def recent_findings_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen most recent findings per dataset."""
    return rp.recent_per_dataset(Inputs(spark, data_dir).table("findings"))


def latest_business_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last three business-metric findings per run."""
    return rp.latest_business(Inputs(spark, data_dir).table("findings"))


# ------------------------------------------------------------------ runs

def idempotent_run_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """One admitted run per idempotency key, with refused duplicates counted."""
    return rn.admission(Inputs(spark, data_dir).table("run_log"))


def run_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic seed per run from its idempotency key."""
    return rn.seeds(Inputs(spark, data_dir).table("run_log"))


def run_stage_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts, duration and root-asset records per run."""
    inp = Inputs(spark, data_dir)
    return rn.stage_accounting(inp.table("run_log"), inp.table("assets"))


def retry_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each base key's work is done or needs a new attempt."""
    return rn.retry_resolution(Inputs(spark, data_dir).table("run_log"))


def run_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of completed runs that succeeded, and the queued backlog."""
    return rn.success_rate(Inputs(spark, data_dir).table("run_log"))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recent runs that were not rejected."""
    return rn.latest_runs(Inputs(spark, data_dir).table("run_log"))


def stage_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage failures and median duration per asset."""
    return rn.stage_failures(Inputs(spark, data_dir).table("run_log"))


def resume_pending_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core assets not yet committed per batch, for a restarted run."""
    inp = Inputs(spark, data_dir)
    return rn.pending_stages(inp.table("run_log"), inp.table("assets"))


def estate_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean health, start and records of the newest 24 completed runs."""
    inp = Inputs(spark, data_dir)
    runs = inp.table("run_log")
    return rn.health_trend(runs, hl.finding_health(_findings(inp)),
                           rn.stage_accounting(runs, inp.table("assets")))
