"""Streaming jobs that stop after the first rows and go on later end with the tables of the batch jobs."""

import pytest
from pyspark.sql import functions as F

from fundscope.plans import catalog, checks, recommend, summaries
from fundscope.session import scratch_path
from fundscope.sources.tables import Tables
from fundscope.streaming import jobs

from compare import assert_same


def _hourly(t):
    hour = F.date_trunc("hour", "ordered_at").cast("timestamp_ntz")
    units = F.sum(F.coalesce("qty", F.lit(0))).alias("units")
    return checks.purchase_dedup(t).groupBy("funding_id", hour.alias("window_start")).agg(F.count("*").alias("orders"), units)


# name: (stream of, start(stream, tables, folder), read(spark, folder), the same by a batch job)
JOBS = {
    "purchase_dedup": (
        "purchases",
        lambda s, t, d: jobs.purchase_dedup(s, f"{d}/out", f"{d}/progress"),
        lambda spark, d: spark.read.parquet(f"{d}/out"),
        checks.purchase_dedup,
    ),
    "user_tag_weights": (
        "purchases",
        lambda s, t, d: jobs.user_tag_weights(s, t, f"{d}/out", f"{d}/progress"),
        lambda spark, d: jobs.read_user_tag_weights(spark, f"{d}/out"),
        catalog.user_tag_weights,
    ),
    "hourly_funding_orders": (
        "purchases",
        lambda s, t, d: jobs.hourly_funding_orders(s, f"{d}/out", f"{d}/progress"),
        lambda spark, d: jobs.read_hourly_funding_orders(spark, f"{d}/out"),
        _hourly,
    ),
    "recommendation_refresh": (
        "purchases",
        lambda s, t, d: jobs.recommendation_refresh(s, t, f"{d}/out", f"{d}/history", f"{d}/progress"),
        lambda spark, d: jobs.read_recommendations(spark, f"{d}/out").select("userId", "rank", "fundingId", "score"),
        recommend.recommendations,
    ),
    "rating_stats": (
        "reviews",
        lambda s, t, d: jobs.rating_stats(s, t, f"{d}/out", f"{d}/progress"),
        lambda spark, d: jobs.read_rating_stats(spark, f"{d}/out"),
        catalog.rating_stats,
    ),
    "latest_reviews": (
        "reviews",
        lambda s, t, d: jobs.latest_reviews(s, f"{d}/out", f"{d}/progress"),
        lambda spark, d: jobs.read_latest_reviews(spark, f"{d}/out"),
        summaries.latest_reviews,
    ),
    "review_quarantine": (
        "reviews",
        lambda s, t, d: jobs.review_quarantine(s, t, f"{d}/clean", f"{d}/bad", f"{d}/progress"),
        lambda spark, d: jobs.read_quarantine_problems(spark, f"{d}/bad"),
        checks.review_validation,
    ),
    "review_summary_refresh": (
        "reviews",
        lambda s, t, d: jobs.review_summary_refresh(s, f"{d}/out", f"{d}/history", f"{d}/progress"),
        lambda spark, d: jobs.read_review_summaries(spark, f"{d}/out"),
        summaries.review_summaries,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_equals_batch(spark, sf0001, name):
    source, start, read, batch = JOBS[name]
    t = Tables(spark, sf0001)
    folder = scratch_path(spark, name)
    rows = t.table(source)
    key = rows.columns[0]
    middle = int(rows.approxQuantile(key, [0.5], 0.0)[0])
    # The second arrival holds copies of orders or reviews that the first one brought.
    for arrival in (rows.where(F.col(key) <= middle), rows.where((F.col(key) > middle) | (F.col(key) % 10 == 0))):
        arrival.repartition(3).write.mode("append").parquet(f"{folder}/in")
        start(jobs.read_stream(spark, f"{folder}/in", source), t, folder).awaitTermination()
    got = read(spark, folder)
    assert_same(got.toPandas(), batch(t).select(*got.columns).toPandas())


def test_a_first_batch_without_rows_leaves_an_empty_table(spark, sf0001):
    folder = scratch_path(spark, "no-reviews")
    Tables(spark, sf0001).reviews.limit(0).write.parquet(f"{folder}/in")
    stream = jobs.read_stream(spark, f"{folder}/in", "reviews")
    jobs.review_summary_refresh(stream, f"{folder}/out", f"{folder}/history", f"{folder}/progress").awaitTermination()
    assert jobs.read_review_summaries(spark, f"{folder}/out").count() == 0


def test_merging_a_window_makes_no_data_frame_but_the_result(monkeypatch):
    """Frames for a few rows per product took most of the job's time."""
    import pandas as pd

    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    new = lambda *rows: iter([pd.DataFrame(rows, columns=["review_id", "rating", "content", "created_us"])])
    monkeypatch.setattr(pd, "concat", None)
    merge, state = jobs._window_merge(3), State()
    (first,) = merge((7,), new((1, 5.0, "a", 10), (2, None, None, 30), (1, 5.0, "a", 10)), state)
    assert first["review_id"].tolist() == [2, 1] and first["product_id"].tolist() == [7, 7]
    (then,) = merge((7,), new((3, 1.0, "c", None), (4, 2.0, "d", 30), (2, None, None, 30)), state)
    assert then["review_id"].tolist() == [3, 4, 2] and then["rank"].tolist() == [1, 2, 3]
    assert state.get == ([3, 4, 2], [1.0, 2.0, None], ["c", "d", None], [None, 30, 30])


def test_a_batch_stores_only_the_changes_of_its_state(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        jobs._prepare(spark)
        assert spark.conf.get(key) == "true"
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)
