"""Joins and profiles when one funding or one user holds most rows."""

import os

from pyspark.sql import functions as F

from fundscope.operators.skew import split_join
from fundscope.plans import catalog, recommend
from fundscope.sources.tables import Tables

from build import tables


def test_split_join_equals_a_plain_join(spark):
    many = spark.range(5000).select(
        F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 50 == 0, None).otherwise(F.col("id") % 40).alias("key"), F.col("id").alias("row")
    )
    few = spark.createDataFrame([(k, n) for k in range(30) for n in range(k % 4)], "key long, value long")
    for how in ("inner", "left"):
        got = split_join(many, few, "key", "row", how).select("key", "row", "value")
        want = many.join(few, "key", how).select("key", "row", "value")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_the_buyers_of_a_popular_funding_are_joined_in_several_tasks(spark):
    orders = [{"order_id": i, "user_id": i, "funding_id": 1 if i % 5 else i, "qty": 1} for i in range(1, 4001)]
    t = tables(
        spark,
        fundings=[{"funding_id": i, "funding_name": "f"} for i in (1, 5, 10)],
        tags=[{"tag_id": 1, "tag_name": "t"}],
        funding_tags=[{"funding_id": i, "tag_id": 1} for i in (1, 5, 10)],
        purchases=orders,
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        history = catalog.purchase_history(t).where("funding_id = 1")
        sizes = [r["count"] for r in history.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 3200 and len(sizes) == 8 and max(sizes) < 2 * 3200 / 8


def test_large_histories_get_the_same_recommendations(spark, data_root, monkeypatch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    rows = lambda: {(r.user_id, r.rank): (r.funding_id, round(r.score, 9)) for r in recommend.hybrid_top10(t).collect()}
    want = rows()
    monkeypatch.setattr(recommend, "LARGE_HISTORY", 3)
    assert rows() == want
