"""Small hand-built tables with the declared schemas (missing columns are NULL).

All rows built with these helpers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fundscope.sources.tables import SCHEMAS, SHOP_TABLES, Tables


def frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SHOP_TABLES}
    if "documents" in rows:
        frames["documents"] = frame(spark, "documents", rows["documents"])
    return Tables.from_frames(spark, **frames)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
