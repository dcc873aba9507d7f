"""Declarative quality rules: validation, versions, and one-pass evaluation.

Rule definitions are metadata (one row per rule version), so the set of rules
to run is collected to the driver and compiled into column expressions.  All
row-level rules of a dataset then run as a single aggregation grouped by
batch; uniqueness and reference rules pre-aggregate per (batch, value) first,
so a hot value (one guest customer holding a tenth of all rows) is combined
map-side before any shuffle or join."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.text import PLAIN_DECIMAL, batch_time

ROW_KINDS = ("not_null", "unique", "accepted", "range", "pattern", "reference")
KINDS = ROW_KINDS + ("schema", "volume")
REDACTED = r"(?i)(email|customer)"   # personal-data columns: no value samples
SAMPLE_LIMIT = 5


# ------------------------------------------------------------------ definitions

@pandas_udf(T.StringType())
def regex_error(patterns: pd.Series) -> pd.Series:
    """Compile error of each regular expression, or null when it compiles."""
    def check(p):
        if p is None:
            return None
        try:
            re.compile(p)
            return None
        except re.error as exc:
            return str(exc)
    return patterns.map(check)


def validate_rules(rule_log: DataFrame) -> DataFrame:
    """(rule_id, version, valid, error) for every rule version."""
    p = F.col("params")
    kind, col = F.col("kind"), F.col("column_name")
    needs_col = ~kind.isin("schema", "volume")
    pat = p["pattern"]
    err = (F.when(~kind.isin(*KINDS) | kind.isNull(), F.concat(F.lit("unknown kind "), F.coalesce(kind, F.lit("null"))))
           .when(needs_col & (col.isNull() | (F.trim(col) == "")), F.lit("rule needs a column"))
           .when((kind == "accepted") & (p["accepted"].isNull() | (F.size(p["accepted"]) < 1)
                                         | (F.size(p["accepted"]) > 100)),
                 F.lit("accepted needs 1 to 100 values"))
           .when((kind == "range") & p["min"].isNull() & p["max"].isNull(),
                 F.lit("range needs a bound"))
           .when((kind == "range") & (p["min"] > p["max"]), F.lit("range min exceeds max"))
           .when((kind == "pattern") & (pat.isNull() | (pat == "")), F.lit("pattern is empty"))
           .when((kind == "pattern") & (F.length(pat) > 200), F.lit("pattern longer than 200"))
           .when((kind == "pattern") & regex_error(pat).isNotNull(),
                 F.concat(F.lit("invalid pattern: "), regex_error(pat)))
           .when((kind == "reference") & (p["ref_dataset"].isNull() | p["ref_column"].isNull()),
                 F.lit("reference needs dataset and column"))
           .when((kind == "schema") & (p["required"].isNull() | (F.size(p["required"]) < 1)),
                 F.lit("schema needs required fields"))
           .when((kind == "volume") & (p["min_rows"] > p["max_rows"]),
                 F.lit("volume min exceeds max")))
    return rule_log.select("rule_id", "version", err.isNull().alias("valid"), err.alias("error"))


def current_versions(rule_log: DataFrame) -> DataFrame:
    """The highest version of each rule, columns copied."""
    cols = [c for c in rule_log.columns if c != "rule_id"]
    latest = rule_log.groupBy("rule_id").agg(F.max_by(F.struct(*cols), "version").alias("_r"))
    return latest.select("rule_id", "_r.*")


def rules_as_of(rule_log: DataFrame, batches: DataFrame) -> DataFrame:
    """(batch_id, rule_id, version, enabled): the greatest version of each rule
    whose changed_at is at or before the batch's scheduled minute.

    The answer for a rule is a step function of time.  Its steps are turned
    into validity intervals, the intervals are spread over the days they cover
    and batches meet them on (day) with an equi-join plus a range filter, an
    as-of join without a cartesian product."""
    steps = (rule_log.groupBy("rule_id", "changed_at").agg(F.max("version").alias("v"))
             .withColumn("version", F.max("v").over(
                 Window.partitionBy("rule_id").orderBy("changed_at")
                 .rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("valid_to", F.lead("changed_at").over(
                 Window.partitionBy("rule_id").orderBy("changed_at"))))
    steps = steps.join(rule_log.select("rule_id", "version", "enabled"), ["rule_id", "version"])
    b = batches.select("batch_id", batch_time(F.col("batch_id")).alias("t")).distinct()
    last_day = b.agg(F.max(F.to_date("t"))).first()[0]
    if last_day is None:
        return b.select("batch_id", F.lit(None).cast("bigint").alias("rule_id"),
                        F.lit(None).cast("int").alias("version"),
                        F.lit(None).cast("boolean").alias("enabled")).limit(0)
    end = F.least(F.coalesce(F.to_date("valid_to"), F.lit(last_day)), F.lit(last_day))
    spread = steps.where(F.to_date("changed_at") <= F.lit(last_day)).withColumn(
        "day", F.explode(F.sequence(F.to_date("changed_at"), end)))
    return (b.withColumn("day", F.to_date("t")).join(spread, "day")
            .where((F.col("changed_at") <= F.col("t"))
                   & (F.col("valid_to").isNull() | (F.col("t") < F.col("valid_to"))))
            .select("batch_id", "rule_id", F.col("version").cast("int"), "enabled"))


# ------------------------------------------------------------------ evaluation

@dataclass
class Rule:
    rule_id: int
    dataset_id: str
    kind: str
    column: str | None
    severity: str
    params: dict = field(default_factory=dict)


def active_rules(rule_log: DataFrame) -> list[Rule]:
    """Current versions that are enabled and valid, collected as definitions."""
    cur = current_versions(rule_log)
    ok = validate_rules(rule_log).where("valid").select("rule_id", "version")
    rows = cur.join(ok, ["rule_id", "version"], "left_semi").where("enabled").collect()
    return [Rule(r["rule_id"], r["dataset_id"], r["kind"], r["column_name"], r["severity"],
                 r["params"].asDict() if r["params"] is not None else {}) for r in rows]


def java_pattern(p: str) -> str:
    """``p`` as Spark's regular expressions spell it: named groups without the 'P', and
    '$' only at the very end of the text, not also before a final line break."""
    named = re.sub(r"(?<!\\)\(\?P=(\w+)\)", r"\\k<\1>", re.sub(r"(?<!\\)\(\?P<", "(?<", p))
    return re.sub(r"(?<!\\)\$(?=$|\||\))", r"\\z", named)


def runs_here(p: str) -> bool:
    """Whether Spark can run the pattern ``p``; others would stop the whole job."""
    jvm = SparkSession.active()._jvm
    try:
        jvm.java.util.regex.Pattern.compile(java_pattern(p))
        return True
    except IllegalArgumentException:
        return False


def _alike(value: Column, column_type: str, key: Column, key_type: str) -> tuple[Column, Column]:
    """A value and a reference key in a common type: as text if one of them is text."""
    if "string" in (column_type, key_type) and column_type != key_type:
        return value.cast("string"), key.cast("string")
    return value, key


def _fails(rule: Rule, c: Column, dtype: str) -> Column:
    """Predicate true for a failing value of a per-row rule."""
    p = rule.params
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "accepted":
        return F.coalesce(~c.cast("string").isin(*p["accepted"]), F.lit(True))
    if rule.kind == "range":
        if dtype == "string":
            t = F.trim(c)
            num = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
        else:
            num = c.cast("double")
        bad = num.isNull() | F.isnan(num) | (F.abs(num) == F.lit(float("inf")))
        if p.get("min") is not None:
            bad = bad | (num < F.lit(float(p["min"])))
        if p.get("max") is not None:
            bad = bad | (num > F.lit(float(p["max"])))
        return F.coalesce(bad, F.lit(True))
    if rule.kind == "pattern":
        return F.coalesce(~c.cast("string").rlike(java_pattern(p["pattern"])), F.lit(True))
    raise ValueError(rule.kind)


def value_counts(rule: Rule, data: DataFrame) -> DataFrame:
    """(batch_id, _v, _n): how often each value of the rule's column occurs in a batch."""
    return data.groupBy("batch_id", F.col(rule.column).alias("_v")).agg(F.count("*").alias("_n"))


def repeats(per_value: DataFrame) -> DataFrame:
    """(batch_id, failed): rows of a batch beyond the first of their value."""
    return per_value.groupBy("batch_id").agg((F.sum("_n") - F.count("*")).alias("failed"))


def _count_rows(rule: Rule, data: DataFrame, refs: dict) -> DataFrame | None:
    """(batch_id, failed) of a uniqueness or reference rule, pre-aggregated per
    (batch, value).  None when the reference target is unavailable."""
    value = F.col(rule.column)
    ref, rc = refs.get(rule.params.get("ref_dataset")), rule.params.get("ref_column")
    if rule.kind == "reference":
        if ref is None or rc not in ref.columns:
            return None
        value, key = _alike(value, dict(data.dtypes)[rule.column], F.col(rc), dict(ref.dtypes)[rc])
    if rule.kind == "unique":
        return repeats(value_counts(rule, data))
    per_value = data.groupBy("batch_id", value.alias("_v")).agg(F.count("*").alias("_n"))
    keys = ref.select(key.alias("_v")).where(F.col("_v").isNotNull()).distinct() \
              .withColumn("_known", F.lit(True))
    return (per_value.join(keys, "_v", "left").groupBy("batch_id")
            .agg(F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).alias("failed")))


def _finish(tall: DataFrame) -> DataFrame:
    """Turn (rule_id, dataset_id, batch_id, kind, n, failed, missing, lo, hi,
    error) into result columns."""
    k, n, failed = F.col("kind"), F.col("n"), F.col("failed")
    outside = (n < F.col("lo")) | (n > F.col("hi"))
    status = (F.when(F.col("error"), F.lit("error"))
              .when(k == "volume", F.when(outside, F.lit("failed")).otherwise(F.lit("passed")))
              .when(failed > 0, F.lit("failed")).otherwise(F.lit("passed")))
    observed = (F.when(F.col("error"), F.lit(1.0))
                .when(k == "volume", n.cast("double"))
                .when(k == "schema", failed.cast("double"))
                .otherwise(failed / F.greatest(n, F.lit(1))))
    failed_count = (F.when(F.col("error"), n)
                    .when(k == "volume", F.when(outside, n).otherwise(F.lit(0)))
                    .otherwise(failed))
    return tall.select("rule_id", "dataset_id", "batch_id", "kind", status.alias("status"),
                       (status == "passed").alias("passed"), observed.cast("double").alias("observed"),
                       failed_count.cast("bigint").alias("failed_count"), n.alias("rows"))


def tallies(mine: list[Rule], data: DataFrame, refs: dict[str, DataFrame]) -> tuple[DataFrame, list[Column], list[tuple[Rule, DataFrame]]]:
    """What the rules of one dataset are judged by: counts per batch, which can be summed
    over parts of the data; the entries that ``judged`` makes of them; and the failures of
    uniqueness and reference rules."""
    dtypes = dict(data.dtypes)
    aggs = [F.count("*").alias("n")]
    tall_cols = []

    def entry(rule, failed, error=False, lo=None, hi=None):
        return F.struct(F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                        F.lit(rule.kind).alias("kind"),
                        failed.cast("bigint").alias("failed"),
                        F.lit(error).alias("error"),
                        F.lit(lo).cast("bigint").alias("lo"), F.lit(hi).cast("bigint").alias("hi"))
    extra = []
    for r in mine:
        if r.kind == "volume":
            lo = r.params.get("min_rows")
            hi = r.params.get("max_rows")
            tall_cols.append(entry(r, F.lit(0), lo=1 if lo is None else lo,
                                   hi=10 ** 12 if hi is None else hi))
        elif r.kind == "schema":
            req = r.params.get("required") or []
            present = []
            for i, fld in enumerate(req):
                if fld in dtypes:
                    aggs.append(F.count(fld).alias(f"_s{r.rule_id}_{i}"))
                    present.append(F.col(f"_s{r.rule_id}_{i}") > 0)
                else:
                    present.append(F.lit(False))
            missing = sum((F.when(pc, 0).otherwise(1) for pc in present), F.lit(0))
            tall_cols.append(entry(r, missing))
        elif r.column not in dtypes or r.kind == "pattern" and not runs_here(r.params["pattern"]):
            tall_cols.append(entry(r, F.lit(0), error=True))
        elif r.kind in ("unique", "reference"):
            counted = _count_rows(r, data, refs)
            if counted is None:
                tall_cols.append(entry(r, F.lit(0), error=True))
            else:
                extra.append((r, counted))
        else:
            aggs.append(F.count_if(_fails(r, F.col(r.column), dtypes[r.column]))
                        .alias(f"_r{r.rule_id}"))
            tall_cols.append(entry(r, F.col(f"_r{r.rule_id}")))
    return data.groupBy("batch_id").agg(*aggs), tall_cols, extra


def judged(dataset: str, wide: DataFrame, tall_cols: list[Column], extra: list[tuple[Rule, DataFrame]]) -> DataFrame | None:
    """The results of one dataset's rules from its ``tallies``."""
    frames = []
    if tall_cols:
        frames.append(wide.select("batch_id", "n", F.explode(F.array(*tall_cols)).alias("_e"))
                      .select("batch_id", "n", "_e.*"))
    for r, counted in extra:
        frames.append(wide.select("batch_id", "n").join(counted, "batch_id", "left").select(
            "batch_id", "n", F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            F.lit(r.kind).alias("kind"), F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
            F.lit(False).alias("error"), F.lit(None).cast("bigint").alias("lo"),
            F.lit(None).cast("bigint").alias("hi")))
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out if out is None else _finish(out.withColumn("dataset_id", F.lit(dataset)))


def evaluate_rules(rules: list[Rule], datasets: dict[str, DataFrame],
                   refs: dict[str, DataFrame]) -> DataFrame | None:
    """Evaluate ``rules`` on every batch of their datasets.

    ``datasets`` maps a dataset id to a DataFrame with a batch_id column;
    ``refs`` maps dataset ids to whole tables for reference rules.  A rule
    whose column is absent, whose reference is unavailable or whose pattern Spark
    cannot run becomes an 'error' result without stopping the others.  Returns (rule_id,
    dataset_id, batch_id, kind, status, passed, observed, failed_count, rows)."""
    out = None
    for ds in sorted({r.dataset_id for r in rules}):
        if datasets.get(ds) is None:
            continue
        part = judged(ds, *tallies([r for r in rules if r.dataset_id == ds], datasets[ds], refs))
        out = part if out is None else out.unionByName(part)
    return out


def failing_values(rules: list[Rule], datasets: dict[str, DataFrame],
                   refs: dict[str, DataFrame]) -> DataFrame | None:
    """(rule_id, batch_id, value) distinct non-null failing values of per-row
    rules, as text (for unique: values that occur more than once)."""
    parts = []
    for r in rules:
        data = datasets.get(r.dataset_id)
        if data is None or r.kind not in ROW_KINDS or r.column not in data.columns:
            continue
        if r.kind == "pattern" and not runs_here(r.params["pattern"]):
            continue
        dtypes = dict(data.dtypes)
        c = F.col(r.column)
        if r.kind == "unique":
            vals = (data.where(c.isNotNull()).groupBy("batch_id", c.alias("_v")).count()
                    .where(F.col("count") > 1).select("batch_id", "_v"))
        elif r.kind == "reference":
            ref = refs.get(r.params.get("ref_dataset"))
            rc = r.params.get("ref_column")
            if ref is None or rc not in ref.columns:
                continue
            value, key = _alike(c, dtypes[r.column], F.col(rc), dict(ref.dtypes)[rc])
            keys = ref.select(key.alias("_v")).where(F.col("_v").isNotNull()).distinct()
            vals = (data.where(c.isNotNull()).select("batch_id", value.alias("_v")).distinct()
                    .join(keys, "_v", "left_anti"))
        else:
            vals = (data.where(c.isNotNull() & _fails(r, c, dtypes[r.column]))
                    .select("batch_id", c.alias("_v")).distinct())
        parts.append(vals.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "batch_id",
                                 F.col("_v").cast("string").alias("value")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def failure_samples(rules: list[Rule], results: DataFrame, datasets: dict[str, DataFrame],
                    refs: dict[str, DataFrame], limit: int = SAMPLE_LIMIT) -> DataFrame:
    """(rule_id, batch_id, sample): the ``limit`` smallest failing values of each
    failed per-row result in binary text order; empty for personal-data columns.

    The per-(rule, batch) limit runs before the shuffle (WindowGroupLimit), so
    a batch with millions of failing values ships only ``limit`` per task."""
    failed = results.where((F.col("status") == "failed") & F.col("kind").isin(*ROW_KINDS)) \
                    .select("rule_id", "batch_id")
    vals = failing_values(rules, datasets, refs)
    redacted = [r.rule_id for r in rules if r.column and re.search(REDACTED, r.column)]
    if vals is None:
        return failed.select("rule_id", "batch_id", F.array().cast("array<string>").alias("sample"))
    w = Window.partitionBy("rule_id", "batch_id").orderBy(F.col("value").cast("binary"))
    top = (vals.where(~F.col("rule_id").isin(*redacted) if redacted else F.lit(True))
           .withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= limit)
           .groupBy("rule_id", "batch_id")
           .agg(F.sort_array(F.collect_list(F.struct(F.col("value").cast("binary").alias("b"),
                                                     F.col("value").alias("v"))))
                .alias("_s")))
    return (failed.join(top, ["rule_id", "batch_id"], "left")
            .select("rule_id", "batch_id",
                    F.coalesce(F.transform("_s", lambda s: s["v"]),
                               F.array().cast("array<string>")).alias("sample")))
