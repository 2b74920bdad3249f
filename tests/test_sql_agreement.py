"""Every job with a SQL statement of its result returns the same rows as that SQL."""

import os

import pytest

from fundscope import queries as q
from fundscope.plans import expected_sql

from compare import assert_same, duck

SQL = expected_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, dataset):
    base = os.path.join(data_root, dataset)
    if not os.path.isdir(base):
        pytest.skip(f"{dataset} not present")
    got = getattr(q, name)(spark, base).toPandas()
    want = duck(base).execute(SQL[name]).fetchdf()
    assert_same(got, want)
