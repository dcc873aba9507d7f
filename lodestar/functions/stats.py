"""Statistics over small arrays and scalar helpers.

Baselines are at most a dozen values per batch, so their medians are computed
with array expressions on the collected window instead of another aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Robust-bound constants: 6 scaled median absolute deviations, where 1.4826
# scales the MAD to a normal standard deviation.
MAD_WIDTH = 6.0
MAD_SCALE = 1.4826


def array_median(arr: Column) -> Column:
    """Median of a numeric array (mean of the two middle values); null if empty.

    Uses ``get`` (null past the end) so an empty array never raises under ANSI
    mode even when the optimizer merges a size filter into the projection."""
    s = F.array_sort(arr)
    n = F.size(s)
    lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(s, (n / 2).cast("int"))
    return F.when(n > 0, (lo.cast("double") + hi.cast("double")) / 2.0)


def robust_bounds(arr: Column, rel: float, floor_abs: float) -> Column:
    """Struct (center, lower, upper) of the robust bounds of ``arr``.

    center = median, mad = median(|v - center|), tol = max(6 * 1.4826 * mad,
    |center| * rel, floor_abs); lower is clipped at 0."""
    center = array_median(arr)
    mad = array_median(F.transform(arr, lambda x: F.abs(x - center)))
    tol = F.greatest(F.lit(MAD_WIDTH * MAD_SCALE) * mad, F.abs(center) * F.lit(rel),
                     F.lit(float(floor_abs)))
    return F.struct(center.alias("center"),
                    F.greatest(F.lit(0.0), center - tol).alias("lower"),
                    (center + tol).alias("upper"))


def with_robust_bounds(df, arr: str, rel: float, floor_abs: float):
    """Add center, lower and upper (see ``robust_bounds``) as columns, one step
    per column so the sorted arrays are computed once per row rather than
    once per reference."""
    df = df.withColumn("_sorted", F.array_sort(F.col(arr)))
    df = df.withColumn("center", _median_of_sorted(F.col("_sorted")))
    df = df.withColumn("_dev", F.array_sort(F.transform(F.col(arr), lambda x: F.abs(x - F.col("center")))))
    df = df.withColumn("_tol", F.greatest(F.lit(MAD_WIDTH * MAD_SCALE) * _median_of_sorted(F.col("_dev")),
                                          F.abs(F.col("center")) * F.lit(rel), F.lit(float(floor_abs))))
    df = (df.withColumn("lower", F.greatest(F.lit(0.0), F.col("center") - F.col("_tol")))
          .withColumn("upper", F.col("center") + F.col("_tol")))
    return df.drop("_sorted", "_dev", "_tol")


def _median_of_sorted(s: Column) -> Column:
    n = F.size(s)
    lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(s, (n / 2).cast("int"))
    return F.when(n > 0, (lo.cast("double") + hi.cast("double")) / 2.0)


def finite_or_null(c: Column) -> Column:
    """Null for NaN and +-Infinity, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round6(c: Column) -> Column:
    return F.round(finite_or_null(c.cast("double")), 6)


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Two-sided two-sample Kolmogorov-Smirnov p-value, asymptotic.

    Kolmogorov series 2 * sum_k (-1)^(k-1) exp(-2 k^2 lambda^2) with Stephens'
    small-sample correction lambda = (sqrt(en) + 0.12 + 0.11 / sqrt(en)) * D,
    en = n m / (n + m).  Its absolute error against the exact distribution is
    a few thousandths at the sizes this library judges (both sides >= 30)."""
    en = (n.cast("double") * m.cast("double")) / (n + m).cast("double")
    lam = (F.sqrt(en) + F.lit(0.12) + F.lit(0.11) / F.sqrt(en)) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam))
    p = F.lit(2.0) * series
    return F.when(lam < F.lit(1e-3), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))


def xlog2_ratio(x: Column, y: Column) -> Column:
    """x * log2(x / y), with 0 * log(0) counted as 0."""
    return F.when(x > 0, x * F.log2(x / y)).otherwise(F.lit(0.0))
