"""Fault-injection jobs and the fault detection matrix.

The default target of each injection is the latest batch of the table it
corrupts, which has a full baseline behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import detect, faults as fi, profile, rules as rl, transforms as tx
from ..sources.tables import ORDER_COLUMNS, PAYMENT_FIELDS, PAYMENT_TYPES
from .inputs import Inputs
from .quality import reference_tables

NO_BATCH = "batch-none"   # names no batch: the healthy twin


def latest_batch(df: DataFrame) -> str | None:
    return df.agg(F.max("batch_id")).first()[0]


def inject_null_spike(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Order feed with two customers in five nulled in the target batch."""
    feed = Inputs(spark, data_dir).order_feed
    return fi.null_spike(feed, batch or latest_batch(feed))


def inject_resend(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Order feed with a quarter of the target batch resent under new row numbers."""
    feed = Inputs(spark, data_dir).order_feed
    return fi.resend(feed, batch or latest_batch(feed))


def _payments(spark, data_dir, batch):
    pays = Inputs(spark, data_dir).clean_payments()
    return pays, batch or latest_batch(pays)


def inject_partial_batch(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Clean payments with only two in five kept in the target batch."""
    return fi.partial_batch(*_payments(spark, data_dir, batch))


def inject_country_recode(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Clean payments with PK recoded to PAK in the target batch."""
    return fi.country_recode(*_payments(spark, data_dir, batch))


def inject_method_shift(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Clean payments shifted mostly to cash on delivery in the target batch."""
    return fi.method_shift(*_payments(spark, data_dir, batch))


def inject_negative_amounts(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Clean payments with a quarter of amounts negated in the target batch."""
    return fi.negative_amounts(*_payments(spark, data_dir, batch))


def inject_dropped_field(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Clean payments without payment method in the target batch."""
    return fi.dropped_field(*_payments(spark, data_dir, batch))


def inject_scaled_capture(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Order facts with captured amounts doubled in the target batch."""
    facts = Inputs(spark, data_dir).fact_orders()
    return fi.scaled_capture(facts, batch or latest_batch(facts))


# ------------------------------------------------------------------ matrix
#
# A fault changes the target batch alone.  All variants of one fault family (each fault
# applied to the target batch, plus the untouched twin) are therefore stacked on one copy
# of the earlier batches.  Profiles of this stack are then repeated for every variant: the
# variant name prefixes batch_id and is the dataset key of the baseline windows, so every
# monitor runs once per family over all variants, each against the whole history.

SEP = "|"
HISTORY = "history"     # prefix of the batches that all variants share


def _part(i: int):
    """The variant (0) or the batch (1) in a stacked batch_id."""
    return F.split(F.col("batch_id"), r"\|", 2).getItem(i)


def _stack(variants: dict[str, DataFrame], earlier: DataFrame | None = None) -> DataFrame:
    """The variants of the target batch, after one copy of the ``earlier`` batches if given."""
    out = None
    for name, df in (variants if earlier is None else {HISTORY: earlier} | variants).items():
        tagged = df.withColumn("batch_id", F.concat(F.lit(name + SEP), F.col("batch_id")))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _spread(stacked: DataFrame, variants: list[str]) -> DataFrame:
    """``stacked`` with the shared history repeated for, and keyed by, each variant."""
    own = F.when(_part(0) == HISTORY, F.array(*map(F.lit, variants))).otherwise(F.array(_part(0)))
    return stacked.withColumn(detect.KEY, F.explode(own)).withColumn(
        "batch_id", F.concat(F.col(detect.KEY), F.lit(SEP), _part(1)))


def _fired(name: str, flagged: DataFrame, batch: str) -> DataFrame:
    """Findings of a monitor on the target batch, per variant."""
    return (flagged.where(_part(1) == batch).groupBy(_part(0).alias("variant"))
            .agg(F.count("*").alias("findings")).withColumn("monitor", F.lit(name)))


def _order_monitors(feed: DataFrame, current: DataFrame, names: list[str], rules: list, refs: dict,
                    batch: str) -> list[DataFrame]:
    contract = feed.select("batch_id", *ORDER_COLUMNS)
    tp = _spread(profile.table_profile(contract), names)
    nulls = _spread(contract.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ORDER_COLUMNS]), names).checkpoint()  # a row per batch, read often
    counts = nulls.select(detect.KEY, "batch_id", "row_count")
    tall = nulls.select(detect.KEY, "batch_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c) / F.greatest(F.col("row_count"), F.lit(1))).alias("null_rate"))
        for c in ORDER_COLUMNS])).alias("_c")).select(detect.KEY, "batch_id", "_c.*")
    res = rl.evaluate_rules([r for r in rules if r.dataset_id == "src_orders"], {"src_orders": current}, refs)
    out = [_fired("volume", detect.volume_anomalies(counts), batch),
           _fired("duplicates", detect.duplicate_anomalies(tp), batch),
           _fired("null_spike", detect.null_spike_anomalies(tall, counts), batch),
           _fired("numeric_drift", detect.numeric_drift(
               _spread(feed.select("batch_id", "amount"), names).drop(detect.KEY),
               counts.withColumnRenamed("row_count", "rows"), judged=[v + SEP + batch for v in names]), batch)]
    if res is not None:
        out.append(_fired("quality_rules", res.where(~F.col("passed")), batch))
    return out


def _payment_monitors(pays: DataFrame, current: DataFrame, names: list[str], rules: list, refs: dict,
                      batch: str) -> list[DataFrame]:
    counts = _spread(pays.groupBy("batch_id").agg(F.count("*").alias("row_count")), names).checkpoint()
    dist = _spread(profile.value_distribution(pays.select("batch_id", "country_code", "payment_method"),
                                              ["country_code", "payment_method"]), names).drop(detect.KEY)
    fields = _spread(profile.delivered_fields(pays, PAYMENT_FIELDS, PAYMENT_TYPES)
                     .select("batch_id", "column_name"), names)
    res = rl.evaluate_rules([r for r in rules if r.dataset_id == "src_payments"], {"src_payments": current}, refs)
    out = [_fired("volume", detect.volume_anomalies(counts), batch),
           _fired("category_drift", detect.category_drift(
               dist, counts.select(detect.KEY, "batch_id"),
               counts.withColumnRenamed("row_count", "rows")), batch),
           _fired("schema_drift", detect.schema_drift(fields), batch)]
    if res is not None:
        out.append(_fired("quality_rules", res.where(~F.col("passed")), batch))
    return out


def _fact_monitors(facts: DataFrame, current: DataFrame, names: list[str], rules: list, refs: dict,
                   batch: str) -> list[DataFrame]:
    metrics = _spread(tx.business_metrics_one_pass(facts), names)
    recon = current.where(F.abs("reconciliation_delta") > 0.01)
    return [_fired("revenue_metric", detect.metric_anomalies(metrics), batch),
            _fired("reconciliation", recon, batch)]


def fault_detection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fault, which monitors fire on the corrupted target batch and on
    its healthy twin (the same batch, uncorrupted)."""
    inp = Inputs(spark, data_dir)
    inp.store_payment_items()
    feed, pays, facts = inp.order_feed, inp.clean_payments(), inp.fact_orders()
    rules = rl.active_rules(inp.table("rule_log"))
    refs = reference_tables(inp)
    ob, pb, fb = latest_batch(feed), latest_batch(pays), latest_batch(facts)
    feed_now, pays_now, facts_now = (df.where(F.col("batch_id") == b) for df, b in ((feed, ob), (pays, pb), (facts, fb)))
    fact_columns = ["batch_id", "order_id", "payment_id", "amount", "captured_amount", "reconciliation_delta",
                    "customer_id", "country_name", "ordered_at"]
    families = [
        ("orders", ob, _order_monitors, feed, {
            "null_spike": fi.null_spike(feed_now, ob), "resend": fi.resend(feed_now, ob), "healthy_twin": feed_now}),
        ("payments", pb, _payment_monitors, pays, {
            "partial_batch": fi.partial_batch(pays_now, pb), "country_recode": fi.country_recode(pays_now, pb),
            "method_shift": fi.method_shift(pays_now, pb), "negative_amounts": fi.negative_amounts(pays_now, pb),
            "dropped_field": fi.dropped_field(pays_now, pb), "healthy_twin": pays_now}),
        ("facts", fb, _fact_monitors, facts.select(*fact_columns), {
            "scaled_capture": fi.scaled_capture(facts_now, fb).join(
                facts_now.select("batch_id", "order_id", "payment_id", "customer_id", "country_name",
                                 "ordered_at").dropDuplicates(["batch_id", "order_id", "payment_id"]),
                ["batch_id", "order_id", "payment_id"], "left"),
            "healthy_twin": facts_now.select(*fact_columns)}),
    ]
    parts = []
    for family, target, monitors, table, variants in families:
        stacked = _stack(variants, table.where(F.col("batch_id") < target))   # monitors look back only
        found = None
        for m in monitors(stacked, _stack(variants), list(variants), rules, refs, target):
            found = m if found is None else found.unionByName(m)
        names = spark.createDataFrame([(v, m) for v in variants for m in MONITORS[family]],
                                      "variant string, monitor string")
        grid = (names.join(found, ["variant", "monitor"], "left")
                .select(F.lit(family).alias("family"), "variant", F.lit(target).alias("batch_id"),
                        "monitor", F.coalesce("findings", F.lit(0)).alias("findings")))
        parts.append(grid.checkpoint())   # one job per family; a few result rows
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    twins = out.where(F.col("variant") == "healthy_twin").select(
        "family", "monitor", F.col("findings").alias("twin_findings"))
    faults = out.where(F.col("variant") != "healthy_twin")
    return (faults.join(twins, ["family", "monitor"])
            .select(F.col("variant").alias("fault"), "batch_id", "monitor", "findings",
                    (F.col("findings") > 0).alias("fired"), "twin_findings",
                    (F.col("twin_findings") > 0).alias("twin_fired")))


MONITORS = {
    "orders": ["volume", "duplicates", "null_spike", "numeric_drift", "quality_rules"],
    "payments": ["volume", "category_drift", "schema_drift", "quality_rules"],
    "facts": ["revenue_metric", "reconciliation"],
}
