"""Loading exports whose columns are in upper case and hold times as text."""

import datetime as dt

import pytest

from fundscope.session import scratch_path
from fundscope.sources.exports import load_export, typed
from fundscope.sources.tables import SchemaMismatch


def test_unreadable_times_become_null(spark):
    texts = {
        "2025-03-01 10:20:30.123456": dt.datetime(2025, 3, 1, 10, 20, 30, 123456),
        "2025-03-01 10:20:30": dt.datetime(2025, 3, 1, 10, 20, 30),
        "2025-02-30 10:00:00.000000": None, "2025-13-01 00:00:00": None, "2025": None, "미정": None, "": None, None: None,
    }
    export = spark.createDataFrame(list(enumerate(texts)), "USER_ID int, Joined_At string")
    got = load_export(spark, {"users": export}, scratch_path(spark, "export")).users
    assert [(r.user_id, r.joined_at) for r in got.orderBy("user_id").collect()] == list(enumerate(texts.values()))


def test_text_is_kept_as_it_is(spark):
    names = [None, "", "  x \n", "é", "é", "2025-02-30 10:00:00"]
    export = spark.createDataFrame([(n, name, "more") for n, name in enumerate(names)], "STORE_ID long, STORE_NAME string, OTHER string")
    assert [r.store_name for r in typed(export, "stores").orderBy("store_id").collect()] == names


def test_missing_columns_are_reported(spark):
    with pytest.raises(SchemaMismatch, match="store_name"):
        typed(spark.createDataFrame([(1,)], "STORE_ID long"), "stores")
