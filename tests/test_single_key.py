"""Running a job for one user or one product gives that key's rows of the full run."""

import os

from fundscope.plans import recommend, summaries
from fundscope.sources.tables import Tables


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_one_user_equals_full_run(spark, sf0001):
    t = Tables(spark, sf0001)
    cols = ["userId", "rank", "fundingId", "score"]
    full = recommend.recommendations(t)
    users = [r.userId for r in full.select("userId").distinct().orderBy("userId").limit(3).collect()]
    for uid in users:
        one = recommend.recommendations(t, user_ids=[uid])
        want = [r for r in _rows(full, cols) if r[0] == uid]
        got = _rows(one, cols)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(abs(g[3] - w[3]) < 1e-9 for g, w in zip(got, want))


def test_one_product_equals_full_run(spark, sf0001):
    t = Tables(spark, sf0001)
    full = {r.product_id: (r.positive, r.negative) for r in summaries.review_summaries(t).collect()}
    for pid in sorted(full)[:5]:
        one = summaries.review_summaries(t, product_ids=[pid]).collect()
        assert len(one) == 1
        assert (one[0].positive, one[0].negative) == full[pid]


def test_coverage_agrees_with_recommendation_rows(spark, sf0001):
    t = Tables(spark, sf0001)
    recs = recommend.recommendations(t).select("userId", "rank", "fundingId").toPandas()
    cold = {r.funding_id for r in recommend.cold_start_top10(t).collect()}
    want = {
        fid: (g["userId"].nunique(), int(g["rank"].min()), fid in cold)
        for fid, g in recs.groupby("fundingId")
    }
    got = {r.fundingId: (r.users, r.best_rank, r.in_cold_list) for r in recommend.recommendation_coverage(t).collect()}
    assert got == want
