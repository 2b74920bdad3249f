import os
import re
import shutil

import pytest

from build import frame
from fundscope.functions.times import lenient_timestamp
from fundscope.session import scratch_path
from fundscope.sources.tables import read_table


def _local(folder):
    return folder.removeprefix("file:")


def test_upper_case_columns_load(spark):
    base = scratch_path(spark, "export")
    stores = frame(spark, "stores", [{"store_id": 1, "store_name": "x"}])
    stores.toDF(*map(str.upper, stores.columns)).write.parquet(f"{base}/stores.parquet")
    assert read_table(spark, base, "stores").collect() == stores.collect()


@pytest.mark.parametrize("text,ok", [("2024-02-29 10:00:00", True), ("2023-02-29", False), ("soon", False), (None, False)])
def test_unreadable_times_become_null(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_timestamp("t")).first()[0]
    assert (got is not None) == ok
