"""Backfill with the self-selecting baseline.

A batch enters later baselines only when its health is at least 90, and its
health depends on detection against the baseline built from earlier batches,
so a backfill is an ordered fold.  The fold runs over per-batch profile rows
(one row per batch, with its null rates, rule failures, value mixes and a grid of
quantiles), grouped by dataset: datasets replay in parallel, and each group holds the
batch history of one dataset, which the schedule bounds.

The pooled distribution of a baseline is not known before the fold, as each batch may or
may not belong to it.  Value counts add up, and quantile grids pool by their number of
values, so the fold compares distributions without going back to the rows."""

from __future__ import annotations

from collections import Counter, deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .baseline import DEPTH, MIN_BASELINE
from .health import COMPONENTS, CRITICAL_CAP, FINDING_FLOOR, KIND_COMPONENT, WARNING_CAP, WEIGHTS
from .profile import value_distribution

HEALTHY = 90.0
MIN_VALUES = 30         # values on each side that a distribution is judged by
MIX_DIVERGENCE = 0.12
KS_DISTANCE, KS_P_VALUE = 0.30, 0.01
GRID = 200              # quantiles kept per batch: distances are off by 1 / GRID at most

PROFILE_FIELDS = "dataset_id string, batch_id string, row_count bigint, duplicate_rate double, " \
                 "null_rates map<string,double>, failed_rules array<string>"
# What the drift monitors need besides; profiles without these columns are not judged for drift.
DRIFT_FIELDS = "mixes map<string,map<string,bigint>>, grid array<double>, measured bigint"
REPLAY = T.StructType([
    T.StructField("dataset_id", T.StringType()), T.StructField("batch_id", T.StringType()),
    T.StructField("baseline_size", T.IntegerType()), T.StructField("findings", T.ArrayType(T.StringType())),
    T.StructField("health", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("joins_baseline", T.BooleanType()),
])


def _median(v):
    return float(np.median(v)) if len(v) else None


def _health(findings: list[tuple[str, str]]) -> float:
    if not findings:
        return 100.0
    comp = {c: 100.0 for c in COMPONENTS}
    for kind, _ in findings:
        c = KIND_COMPONENT.get(kind, "validity")
        comp[c] = min(comp[c], FINDING_FLOOR)
    cap = CRITICAL_CAP if any(s == "critical" for _, s in findings) else WARNING_CAP
    score = min(cap, sum(WEIGHTS[c] * comp[c] for c in COMPONENTS))
    return float(round(score, 1))   # Python rounds ties to even


def mix_divergence(now: dict, past: dict) -> float:
    """Jensen-Shannon divergence, base 2, of two tables of value counts."""
    keys = [*{**now, **past}]
    p, q = (np.array([counts.get(k, 0) for k in keys], float) for counts in (past, now))
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    return 0.5 * sum(float(np.sum(x[x > 0] * np.log2(x[x > 0] / m[x > 0]))) for x in (p, q))


def grid_distance(now: np.ndarray, past: list[tuple[np.ndarray, int]]) -> float:
    """Kolmogorov-Smirnov distance between the values behind the quantile grid ``now`` and
    the pooled values behind ``past``, pairs of a grid and its number of values."""
    points = np.concatenate([now, *(grid for grid, _ in past)])

    def below(grid):
        return np.searchsorted(grid, points, side="right") / len(grid)
    pooled = sum(below(grid) * n for grid, n in past) / sum(n for _, n in past)
    return float(np.max(np.abs(below(now) - pooled)))


def ks_p_value(distance: float, n: int, m: int) -> float:
    """The p-value of ``functions.stats.ks_pvalue`` for plain numbers."""
    root = np.sqrt(n * m / (n + m))
    x = (root + 0.12 + 0.11 / root) * distance
    k = np.arange(1, 101)
    return 1.0 if x < 1e-3 else float(np.clip(2 * np.sum((-1.0) ** (k - 1) * np.exp(-2 * k * k * x * x)), 0, 1))


def _drift(batch, base) -> list[tuple[str, str]]:
    """Drift findings of a batch against the batches of its baseline."""
    found = []
    for column, now in (batch.mixes or {}).items():
        past = Counter()
        for b in base:
            past.update(dict((b.mixes or {}).get(column, ())))
        if past and now and mix_divergence(dict(now), past) > MIX_DIVERGENCE:
            found.append(("distribution_drift", "warning"))
    past = [(b.grid, int(b.measured)) for b in base if b.grid is not None]
    m = sum(n for _, n in past)
    if batch.grid is not None and batch.measured >= MIN_VALUES and m >= MIN_VALUES:
        distance = grid_distance(batch.grid, past)
        if distance > KS_DISTANCE and ks_p_value(distance, int(batch.measured), m) < KS_P_VALUE:
            found.append(("numeric_drift", "warning"))
    return found


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    base = deque(maxlen=DEPTH)
    out = []
    for r in pdf.sort_values("batch_id").itertuples(index=False):
        found = []
        if len(base) >= MIN_BASELINE:
            counts = [b.row_count for b in base]
            c = _median(counts)
            mad = _median([abs(x - c) for x in counts])
            tol = max(6 * 1.4826 * mad, abs(c) * 0.25, 1.0)
            if r.row_count < max(0.0, c - tol) or r.row_count > c + tol:
                found.append(("volume", "critical"))
            if r.duplicate_rate > _median([b.duplicate_rate for b in base]) + 0.05:
                found.append(("duplicates", "critical"))
            if r.row_count >= 30:
                for col, rate in (r.null_rates or {}).items():
                    hist = [b.null_rates[col] for b in base if b.null_rates and col in b.null_rates]
                    if len(hist) >= MIN_BASELINE and rate > _median(hist) + 0.08:
                        found.append(("null_spike", "critical"))
                if "mixes" in pdf:
                    found += _drift(r, base)
        for sev in (r.failed_rules if r.failed_rules is not None else []):
            found.append(("quality_failure", sev))
        h = _health(found)
        status = "critical" if h < 60 else "warning" if h < 90 else "healthy"
        out.append((r.dataset_id, r.batch_id, len(base), sorted({k for k, _ in found}), h, status,
                    h >= HEALTHY))
        if h >= HEALTHY:
            base.append(r)
    return pd.DataFrame(out, columns=[f.name for f in REPLAY.fields])


def replay(profiles: DataFrame) -> DataFrame:
    """Fold ``profiles`` (PROFILE_FIELDS, and DRIFT_FIELDS for the drift monitors) per
    dataset in batch order."""
    return profiles.groupBy("dataset_id").applyInPandas(_fold, schema=REPLAY)


def batch_profiles(dataset_id: str, df: DataFrame, columns: list[str],
                   rule_results: DataFrame | None) -> DataFrame:
    """One profile row per batch: rows, duplicate rate over ``columns``, null
    rates per column and the severities of the rules that did not pass."""
    per_row = df.groupBy("batch_id", *columns).agg(F.count("*").alias("_c"))
    prof = per_row.groupBy("batch_id").agg(
        F.sum("_c").alias("row_count"),
        ((F.sum("_c") - F.count("*")) / F.greatest(F.sum("_c"), F.lit(1))).alias("duplicate_rate"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("_c")).otherwise(0)).alias(f"_n_{c}") for c in columns])
    nulls = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]),
                              F.array(*[F.col(f"_n_{c}") / F.greatest(F.col("row_count"), F.lit(1))
                                        for c in columns]))
    prof = prof.select(F.lit(dataset_id).alias("dataset_id"), "batch_id",
                       F.col("row_count").cast("bigint"), F.col("duplicate_rate").cast("double"),
                       nulls.alias("null_rates"))
    if rule_results is None:
        return prof.withColumn("failed_rules", F.array().cast("array<string>"))
    fails = (rule_results.where(~F.col("passed"))
             .groupBy("batch_id").agg(F.collect_list("severity").alias("failed_rules")))
    return (prof.join(fails, "batch_id", "left")
            .withColumn("failed_rules", F.coalesce("failed_rules", F.array().cast("array<string>"))))


def with_distributions(profiles: DataFrame, df: DataFrame, categories: list[str], measure: str | None = None) -> DataFrame:
    """``profiles`` with DRIFT_FIELDS: the value counts of the text columns ``categories``, and
    GRID quantiles and the number of the values of ``measure``.  Nulls and NaN count as no
    value; a column with too many different values in a batch has no mix there."""
    mixes = value_distribution(df.select("batch_id", *categories), categories).groupBy("batch_id", "column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "value_count"))).alias("mix")).groupBy("batch_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "mix"))).alias("mixes"))
    joined = profiles.join(mixes, "batch_id", "left")
    if measure is None:
        return joined.withColumns({"grid": F.lit(None).cast("array<double>"), "measured": F.lit(0).cast("bigint")})
    value = F.when(~F.isnan(measure), F.col(measure).cast("double"))
    grids = df.groupBy("batch_id").agg(
        F.percentile_approx(value, [(i + 0.5) / GRID for i in range(GRID)], 10 * GRID).alias("grid"),
        F.count(value).alias("measured"))
    return joined.join(grids, "batch_id", "left")
