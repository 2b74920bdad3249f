"""Data checks run before loads: validation rules, dangling references and table profiles."""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.text import DESC_PREFIX_CHARS, is_blank
from ..operators.dedup import dedup_purchases, dedup_reviews
from ..sources.tables import SCHEMAS, SHOP_TABLES, Tables

# Statuses a funding may carry, compared exactly: in progress, ended, upcoming, cancelled.
KNOWN_STATUSES = ["진행중", "종료", "오픈예정", "취소"]


def _problems(df: DataFrame, key: str, rules: list[tuple[str, object]]) -> DataFrame:
    """One row per (key, problem) for every rule whose condition holds."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.select(key, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("problem"))


def _exists(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(col)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def review_problems(reviews: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews (one per review_id) with a ``problems`` array; empty when the review is clean."""
    r = dedup_reviews(reviews)
    r = _exists(r, "product_id", products, "product_id", "_known_product")
    r = _exists(r, "user_id", users, "user_id", "_known_user")
    rules = [
        ("rating_missing", F.col("rating").isNull()),
        ("rating_invalid", F.col("rating").isNotNull() & ~F.col("rating").between(1.0, 5.0)),
        ("content_missing", is_blank("content")),
        ("created_missing", F.col("created_at").isNull()),
        ("unknown_product", ~F.col("_known_product")),
        ("unknown_user", ~F.col("_known_user")),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return r.withColumn("problems", F.filter(flags, lambda x: x.isNotNull())).drop(
        "_known_product", "_known_user"
    )


def review_validation(t: Tables) -> DataFrame:
    """One row per (review_id, problem) for each rule a review breaks."""
    p = review_problems(t.reviews, t.products, t.users)
    return p.select("review_id", F.explode("problems").alias("problem"))


def split_reviews(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(clean reviews, quarantined reviews with their problem list)."""
    p = review_problems(t.reviews, t.products, t.users)
    cols = [f.name for f in SCHEMAS["reviews"].fields]
    clean = p.where(F.size("problems") == 0).select(*cols)
    quarantined = p.where(F.size("problems") > 0).select(*cols, "problems")
    return clean, quarantined


def funding_validation(t: Tables) -> DataFrame:
    """One row per (funding_id, problem) for each rule a funding breaks."""
    f = t.fundings
    f = _exists(f, "store_id", t.stores, "store_id", "_known_store")
    f = _exists(f, "product_id", t.products, "product_id", "_known_product")
    rules = [
        ("unknown_store", ~F.col("_known_store")),
        ("unknown_product", ~F.col("_known_product")),
        ("end_missing", F.col("end_date").isNull()),
        ("end_before_start", F.col("end_date") < F.col("start_date")),
        ("status_unknown", F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES)),
        ("name_missing", is_blank("funding_name")),
        ("price_missing", F.col("sale_price").isNull()),
        ("desc_too_long", F.length("funding_desc") > DESC_PREFIX_CHARS),
    ]
    return _problems(f, "funding_id", [(n, F.coalesce(c, F.lit(False))) for n, c in rules])


# child table, child column, parent table, parent column
REFERENCES = [
    ("purchases", "user_id", "users", "user_id"),
    ("purchases", "funding_id", "fundings", "funding_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("fundings", "product_id", "products", "product_id"),
    ("fundings", "store_id", "stores", "store_id"),
    ("products", "store_id", "stores", "store_id"),
    ("funding_tags", "funding_id", "fundings", "funding_id"),
    ("funding_tags", "tag_id", "tags", "tag_id"),
    ("funding_images", "funding_id", "fundings", "funding_id"),
]


def dangling_references(t: Tables) -> DataFrame:
    """Per reference child -> parent: stored child rows with a value, and those with no parent.

    Child values are first counted per distinct value (partial aggregation), so
    only one row per value meets the parent keys in the join.
    """
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        per_value = (
            t.table(child)
            .where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("v"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        keys = t.table(parent).select(F.col(pcol).alias("v")).distinct().withColumn("hit", F.lit(True))
        j = per_value.join(keys, "v", "left")
        parts.append(
            j.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("hit").isNull(), F.col("n"))), F.lit(0))
                .cast("bigint")
                .alias("dangling"),
            ).select(
                F.lit(f"{child}.{ccol}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                "rows",
                "dangling",
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct non-NULL first-column values and NULL first-column rows.

    One grouping by every column yields the distinct rows with their copy
    counts (NULLs group together); the four figures are sums over it.
    """
    key = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(key).alias("key_values"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("key_nulls"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        "distinct_rows",
        "key_values",
        F.coalesce("key_nulls", F.lit(0).cast("bigint")).alias("key_nulls"),
    )


def table_profile(t: Tables, names=SHOP_TABLES) -> DataFrame:
    """Profile of each shop table, read with its declared schema."""
    return functools.reduce(DataFrame.unionByName, [profile_table(n, t.table(n)) for n in names])


def _normalise_name(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@pandas_udf(T.StringType())
def normalised_tag_name(names: pd.Series) -> pd.Series:
    """NFC, outer white space removed, lower-cased (Python's Unicode rules)."""
    return names.map(_normalise_name)


def tag_name_conflicts(t: Tables) -> DataFrame:
    """Tags whose names collide after NFC, stripping and lower-casing."""
    tags = t.tags.where(F.col("tag_name").isNotNull()).select(
        "tag_id", "tag_name", normalised_tag_name("tag_name").alias("norm_name")
    )
    grouped = tags.groupBy("norm_name").agg(
        F.array_sort(F.collect_list(F.struct("tag_id", "tag_name"))).alias("s"),
        F.countDistinct("tag_id").alias("ids"),
    )
    return grouped.where(F.col("ids") >= 2).select(
        "norm_name",
        F.transform("s", lambda x: x["tag_id"]).alias("tag_ids"),
        F.transform("s", lambda x: x["tag_name"]).alias("names"),
    )


def purchase_dedup(t: Tables) -> DataFrame:
    """One row per order_id; nothing else changes."""
    return dedup_purchases(t.purchases)


def review_dedup(t: Tables) -> DataFrame:
    """One row per review_id; nothing else changes."""
    return dedup_reviews(t.reviews)
