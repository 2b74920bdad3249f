"""Declared schemas are enforced, and plans keep their intended physical shape."""

import pytest

from fundscope.plans import catalog, reports, summaries
from fundscope.sources.tables import SchemaMismatch, Tables, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([(1,)], "user_id long").write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "users")


def test_wrong_type_fails(spark, tmp_path):
    spark.createDataFrame([("a", None)], "user_id string, joined_at timestamp_ntz").write.parquet(
        str(tmp_path / "users.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "users")


def test_active_filter_reaches_the_scan(spark, sf001):
    plan = catalog.active_candidates(Tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,진행중)" in plan


def test_latest_reviews_limits_groups_before_the_shuffle(spark, sf001):
    df = summaries.latest_reviews(Tables(spark, sf001))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_row_at_a_time_python(spark, sf001):
    t = Tables(spark, sf001)
    for df in (reports.funding_buyer_counts(t), summaries.review_summaries(t), catalog.purchase_history(t)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "BatchEvalPython" not in plan
