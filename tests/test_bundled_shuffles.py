"""What the recommendation jobs shuffle: long lists of words and whole records travel in bundles."""

import re

import pytest

from fundscope.plans import recommend
from fundscope.sources.tables import Tables


@pytest.mark.parametrize(
    "job, long",
    [
        (recommend.hybrid_top10, "s_terms"),
        (recommend.recommendation_reasons, "s_terms"),
    ],
)
def test_long_rows_meet_in_bundles(spark, sf0001, job, long):
    plan = job(Tables(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    inputs = re.findall(r"FlatMapCoGroupsInArrow .*", plan)
    assert inputs and not any(re.search(rf"\b{long}#", line.split(")#", 1)[0]) for line in inputs)
