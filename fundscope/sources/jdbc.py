"""Reading the shop's tables from a relational database over JDBC.

Each table is read in parallel slices of a numeric key column, then cast to
the declared schema, so the jobs see the same columns and types as from
Parquet.  Column names are lower-cased first, as databases often return
them upper-case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS, SHOP_TABLES, Tables, check_schema

# Key column used to slice each table into parallel reads.
SLICE_COLUMNS = {
    "users": "user_id",
    "stores": "store_id",
    "products": "product_id",
    "fundings": "funding_id",
    "tags": "tag_id",
    "funding_tags": "funding_id",
    "funding_images": "image_id",
    "purchases": "order_id",
    "reviews": "review_id",
}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    db_table: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """One table over JDBC, sliced on its key column between the key's current bounds."""
    source = db_table or name
    key = SLICE_COLUMNS[name]
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) b", properties=properties)
        .collect()[0]
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = spark.read.jdbc(url, source, properties=properties)
    else:
        df = spark.read.jdbc(
            url,
            source,
            column=key,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=num_partitions,
            properties=properties,
        )
    df = df.toDF(*[c.lower() for c in df.columns])
    declared = SCHEMAS[name]
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        check_schema(name, df.schema, declared)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str], prefix: str = "",
                num_partitions: int = 64) -> Tables:
    """All shop tables from one database; ``prefix`` is prepended to the database table names."""
    frames = {
        name: read_jdbc_table(spark, url, name, properties, prefix + name, num_partitions) for name in SHOP_TABLES
    }
    return Tables.from_frames(spark, **frames)
