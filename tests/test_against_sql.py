"""Every job that has an expected-result SQL file must match it, on the small
scale tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from lodestar.operators import expected_sql, has_expected_sql
from lodestar.plans import catalog

from .compare import assert_same, duck

JOBS = sorted(n for n in catalog.JOBS if has_expected_sql(n))


@pytest.fixture(scope="module")
def cons(sf0001, odd_dir):
    return {"sf0.001": (sf0001, duck(sf0001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, cons, name, where):
    data_dir, con = cons[where]
    df = catalog.JOBS[name](spark, data_dir)
    assert_same(df, con, expected_sql(name))
