"""Profiles without a single stated answer, checked against direct computation."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodestar.plans import monitoring


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_numeric_sample_is_bounded_reproducible_and_drawn_from_the_batch(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    # NaN is a value, not a null: keep the two apart by reading with Arrow
    feed = pq.read_table(os.path.join(d, "order_feed.parquet")).to_pandas(
        types_mapper={pa.float64(): pd.Float64Dtype()}.get)
    got = monitoring.batch_numeric_sample(spark, d).toPandas()
    again = monitoring.batch_numeric_sample(spark, d).toPandas()
    def key(df):
        return sorted(zip(df.batch_id, df.value.astype(str)))
    assert key(got) == key(again)
    for b, g in feed.groupby("batch_id"):
        vals = g.amount[g.amount.notna()]
        s = got[got.batch_id == b].value
        assert len(s) == min(512, len(vals))
        have = Counter(vals.astype(str))
        take = Counter(s.astype(str))
        assert all(take[v] <= have[v] for v in take)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approximate_profile_is_close_to_exact(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    approx = monitoring.approx_batch_column_profile(spark, d).toPandas()
    exact = monitoring.batch_column_profile(spark, d).select(
        "batch_id", "column_name", "distinct_count").toPandas()
    m = approx.merge(exact, on=["batch_id", "column_name"])
    small = m[m.distinct_count <= 100]
    assert (small.approx_distinct == small.distinct_count).all()
    large = m[m.distinct_count > 100]
    if len(large):
        rel = (large.approx_distinct - large.distinct_count).abs() / large.distinct_count
        assert (rel <= 0.05).mean() >= 0.95
    feed = pq.read_table(os.path.join(d, "order_feed.parquet")).to_pandas(
        types_mapper={pa.float64(): pd.Float64Dtype()}.get)
    for r in approx[approx.column_name == "amount"].itertuples():
        col = feed.loc[feed.batch_id == r.batch_id, "amount"]
        vals = np.sort(col[col.notna()].astype(float).to_numpy())
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        if n == 0:
            continue
        for p, got in ((0.05, r.approx_p05), (0.5, r.approx_median), (0.95, r.approx_p95)):
            assert got in set(vals)
            lo = np.searchsorted(vals, got, side="left")
            hi = np.searchsorted(vals, got, side="right") - 1
            want = p * (n - 1)
            assert lo - 0.01 * n - 1 <= want <= hi + 0.01 * n + 1
