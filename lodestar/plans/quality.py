"""Jobs over the rule registry: validation, versions, evaluation and findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rules as rl
from ..sources import feeds
from .inputs import Inputs

RESULT_COLUMNS = ["rule_id", "batch_id", "status", "passed", "observed", "failed_count"]


def rule_datasets(inp: Inputs) -> dict[str, DataFrame]:
    """The per-batch frame each dataset id's rules run on."""
    stock = inp.table("stock_snapshots")
    return {
        "src_orders": inp.order_feed,
        "src_order_lines": inp.table("order_line_feed"),
        "src_payments": inp.clean_payments(),
        "src_shipments": inp.table("shipment_feed"),
        "src_stock": stock.where(F.col("product_id").isNull() | (F.col("product_id") != "product_id")),
        "cur_orders": inp.fact_orders(),
        "ref_customers": inp.table("customer_directory").withColumn("batch_id", F.lit("current")),
    }


def reference_tables(inp: Inputs) -> dict[str, DataFrame]:
    """Whole tables that reference rules look values up in, by dataset id."""
    return {
        "ref_customers": inp.table("customer_directory"),
        "ref_products": inp.table("product_catalog"),
        "ref_countries": inp.table("country_codes"),
        "src_orders": inp.order_feed,
        "src_order_lines": inp.table("order_line_feed"),
        "src_payments": inp.clean_payments(),
        "src_shipments": inp.table("shipment_feed"),
    }


def _results(inp: Inputs, dataset: str | None = None):
    rules = rl.active_rules(inp.table("rule_log"))
    if dataset is not None:
        rules = [r for r in rules if r.dataset_id == dataset]
    return rules, rl.evaluate_rules(rules, rule_datasets(inp), reference_tables(inp))


def _empty_results(spark) -> DataFrame:
    return spark.createDataFrame([], "rule_id bigint, dataset_id string, batch_id string, kind string, "
                                     "status string, passed boolean, observed double, "
                                     "failed_count bigint, rows bigint")


def rule_definition_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule version checked against the definition rules, with a reason."""
    return rl.validate_rules(Inputs(spark, data_dir).table("rule_log"))


def current_rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (highest) version of each rule."""
    cur = rl.current_versions(Inputs(spark, data_dir).table("rule_log"))
    return cur.select("rule_id", "version", "dataset_id", "name", "kind", "column_name", "severity",
                      "enabled")


def rules_as_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule versions in force at each order batch's scheduled minute."""
    inp = Inputs(spark, data_dir)
    return rl.rules_as_of(inp.table("rule_log"), inp.order_feed.select("batch_id").distinct())


def rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled valid rule evaluated on every batch of its dataset."""
    inp = Inputs(spark, data_dir)
    _, res = _results(inp)
    res = res if res is not None else _empty_results(spark)
    return res.select(*RESULT_COLUMNS)


def rule_failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five smallest failing values per failed per-row rule result.

    Each rule reads its dataset on its own to find the values.  Order facts are stored
    first, with the columns that rules name: they would be joined anew for every rule."""
    inp = Inputs(spark, data_dir)
    inp.store_payment_items()
    rules, datasets, refs = rl.active_rules(inp.table("rule_log")), rule_datasets(inp), reference_tables(inp)
    named = {c for r in rules if r.dataset_id == "cur_orders" for c in (r.column, *(r.params.get("required") or []))}
    if named:
        facts = datasets["cur_orders"]
        datasets["cur_orders"] = inp.stored(facts.select(
            "batch_id", *[c for c in facts.columns if c in named and c != "batch_id"]), "order_facts")
    res = rl.evaluate_rules(rules, datasets, refs)
    return rl.failure_samples(rules, res if res is not None else _empty_results(spark), datasets, refs)


def quality_failure_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-failure findings for failed or errored rule results."""
    inp = Inputs(spark, data_dir)
    rules, res = _results(inp)
    res = res if res is not None else _empty_results(spark)
    sev = spark.createDataFrame([(r.rule_id, r.severity) for r in rules],
                                "rule_id bigint, severity string") if rules else None
    out = res.where(~F.col("passed"))
    out = out.join(sev, "rule_id", "left") if sev is not None else out.withColumn(
        "severity", F.lit(None).cast("string"))
    return out.select("dataset_id", "batch_id", F.lit("quality_failure").alias("kind"),
                      F.concat(F.lit("rule:"), F.col("rule_id").cast("string")).alias("column_name"),
                      "severity", "observed", F.col("failed_count").alias("failed_rows"),
                      F.col("rows").alias("total_rows"))


def rule_suite_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, failed and errored rule counts per dataset and batch."""
    inp = Inputs(spark, data_dir)
    rules, res = _results(inp)
    res = res if res is not None else _empty_results(spark)
    critical = [r.rule_id for r in rules if r.severity == "critical"]
    is_crit = F.col("rule_id").isin(*critical) if critical else F.lit(False)
    return res.groupBy("dataset_id", "batch_id").agg(
        F.count_if(F.col("status") == "passed").alias("rules_passed"),
        F.count_if(F.col("status") == "failed").alias("rules_failed"),
        F.count_if(F.col("status") == "error").alias("rules_error"),
        F.count_if(~F.col("passed") & is_crit).alias("critical_failed"))


def customer_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per batch naming a customer absent from the directory.

    Orders are counted per (batch, customer) before the lookup, so the guest
    account's many rows become one row per batch before the join."""
    inp = Inputs(spark, data_dir)
    per = inp.order_feed.groupBy("batch_id", "customer_id").agg(F.count("*").alias("n"))
    known = (inp.table("customer_directory").select("customer_id").distinct()
             .withColumn("_known", F.lit(True)))
    j = per.join(known, "customer_id", "left")
    return j.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("missing_customer")
    ).select("batch_id", "rows", "missing_customer",
             (F.col("missing_customer") / F.greatest(F.col("rows"), F.lit(1))).alias("missing_rate"))


REQUIRED_PAYMENT_FIELDS = ["payment_id", "order_id", "amount", "country_code", "payment_method"]


def payment_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required payment fields never delivered (null in every item) per batch."""
    items = feeds.payment_items(Inputs(spark, data_dir).pages)
    counts = items.groupBy("batch_id").agg(*[F.count(f).alias(f) for f in REQUIRED_PAYMENT_FIELDS])
    missing = F.filter(F.array(*[F.when(F.col(f) == 0, F.lit(f)) for f in REQUIRED_PAYMENT_FIELDS]),
                       lambda x: x.isNotNull())
    return counts.select("batch_id", missing.alias("missing_fields")).select(
        "batch_id", "missing_fields", F.size("missing_fields").cast("int").alias("problems"),
        (F.size("missing_fields") == 0).alias("passed"))


def rule_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule creations and toggles in time order."""
    log = Inputs(spark, data_dir).table("rule_log")
    change = (F.when(F.col("version") == 1, F.lit("created"))
              .when(F.col("enabled"), F.lit("enabled")).otherwise(F.lit("disabled")))
    return (log.select("rule_id", "version", change.alias("change"), "changed_at")
            .orderBy("changed_at", "rule_id", "version"))


def baseline_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill order and payment batches in order with the self-selecting
    baseline: per batch, its findings, health and whether it joined the
    baseline of later batches."""
    from ..operators import replay as rp
    from ..sources.tables import ORDER_COLUMNS
    inp = Inputs(spark, data_dir)
    rules, res = _results(inp)
    sev = spark.createDataFrame([(r.rule_id, r.severity) for r in rules], "rule_id bigint, severity string")
    res = res.join(sev, "rule_id") if res is not None else None

    def for_ds(ds):
        return res.where(F.col("dataset_id") == ds) if res is not None else None
    orders = rp.with_distributions(
        rp.batch_profiles("src_orders", inp.order_feed.select("batch_id", *ORDER_COLUMNS), ORDER_COLUMNS, for_ds("src_orders")),
        inp.order_feed, ["status"], "amount")
    pay_cols = REQUIRED_PAYMENT_FIELDS
    clean = inp.clean_payments()
    pays = rp.with_distributions(
        rp.batch_profiles("src_payments", clean.select("batch_id", *pay_cols), pay_cols, for_ds("src_payments")),
        clean, ["country_code", "payment_method"])
    return rp.replay(orders.unionByName(pays))
