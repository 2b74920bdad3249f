"""Sales and review reports over the deduplicated order and review tables.

Every report counts an order once per ``order_id`` and a review once per
``review_id``.  Deduplication shuffles on that unique key; the reports then
aggregate with map-side partial aggregation, so the hot funding, the hot
product and the heavy buyer each shrink to one row per task before their
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import ACTIVE_STATUS, sentiment
from ..functions.text import is_blank
from ..operators.dedup import dedup_purchases, dedup_reviews
from ..operators.topk import top_k_per_group
from ..sources.tables import Tables
from .catalog import tag_links



def _zero():
    return F.lit(0).cast("bigint")


def _units(c: str = "qty"):
    return F.sum(F.coalesce(F.col(c), _zero())).cast("bigint")


def funding_buyer_counts(t: Tables) -> DataFrame:
    """Per funding in purchases: distinct buyers, orders, units and first and last order time."""
    return (
        dedup_purchases(t.purchases)
        .groupBy("funding_id")
        .agg(
            F.countDistinct("user_id").alias("buyers"),
            F.count(F.lit(1)).alias("orders"),
            _units().alias("units"),
            F.min("ordered_at").alias("first_order"),
            F.max("ordered_at").alias("last_order"),
        )
    )


def daily_funding_sales(t: Tables) -> DataFrame:
    """Orders, buyers and units per funding and calendar day of ordering."""
    return (
        dedup_purchases(t.purchases)
        .withColumn("day", F.to_date("ordered_at"))
        .groupBy("funding_id", "day")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("user_id").alias("buyers"),
            _units().alias("units"),
        )
    )


def user_purchase_summary(t: Tables) -> DataFrame:
    """Per buying user: known or not, orders, distinct fundings, units, first and last order."""
    per_user = (
        dedup_purchases(t.purchases)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("funding_id").alias("fundings"),
            _units().alias("units"),
            F.min("ordered_at").alias("first_order"),
            F.max("ordered_at").alias("last_order"),
        )
    )
    users = t.users.select("user_id").distinct().withColumn("known", F.lit(True))
    return per_user.join(users, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "orders",
        "fundings",
        "units",
        "first_order",
        "last_order",
    )


def store_sales_summary(t: Tables) -> DataFrame:
    """Per store: its fundings, active fundings, distinct buyers and units sold."""
    fundings = t.fundings.select("funding_id", "store_id", "status").dropDuplicates(["funding_id"])
    stores = t.stores.select("store_id").distinct()
    own = fundings.join(stores, "store_id", "left_semi")
    counts = own.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("fundings"),
        F.sum(F.when(F.col("status") == F.lit(ACTIVE_STATUS), 1).otherwise(0)).cast("bigint").alias(
            "active_fundings"
        ),
    )
    # Units and buyers: pre-aggregate orders per (funding, user) before the join
    # to the store, so the hot funding crosses the join as one row per buyer.
    per_pair = (
        dedup_purchases(t.purchases.select("order_id", "user_id", "funding_id", "qty"))
        .groupBy("funding_id", "user_id")
        .agg(_units().alias("units"))
    )
    sales = (
        per_pair.join(own.select("funding_id", "store_id"), "funding_id", "inner")
        .groupBy("store_id")
        .agg(F.countDistinct("user_id").alias("buyers"), F.sum("units").cast("bigint").alias("units"))
    )
    return (
        stores.join(counts, "store_id", "left")
        .join(sales, "store_id", "left")
        .select(
            "store_id",
            F.coalesce("fundings", _zero()).alias("fundings"),
            F.coalesce("active_fundings", _zero()).alias("active_fundings"),
            F.coalesce("buyers", _zero()).alias("buyers"),
            F.coalesce("units", _zero()).alias("units"),
        )
    )


def top_fundings_by_quantity(t: Tables, k: int = 10) -> DataFrame:
    """Per funding type, the ``k`` fundings with the most units ordered, ties by id."""
    per_funding = (
        dedup_purchases(t.purchases.select("order_id", "funding_id", "qty"))
        .groupBy("funding_id")
        .agg(_units().alias("units"), F.count(F.lit(1)).alias("orders"))
    )
    types = t.fundings.select("funding_id", "funding_type").dropDuplicates(["funding_id"])
    joined = per_funding.join(types, "funding_id", "inner")
    top = top_k_per_group(joined, ["funding_type"], [F.col("units").desc(), F.col("funding_id").asc()], k)
    return top.select("funding_type", F.col("rank").cast("int").alias("rank"), "funding_id", "units", "orders")


def tag_popularity(t: Tables) -> DataFrame:
    """Per exact tag name, unused ones too: fundings carrying it, distinct buyers and units of their orders."""
    fundings = t.fundings.select("funding_id").distinct()
    name_links = (
        tag_links(t)
        .where(F.col("tag_name").isNotNull())
        .join(fundings, "funding_id", "left_semi")
        .select("funding_id", "tag_name")
        .distinct()
    )
    carried = name_links.groupBy("tag_name").agg(F.countDistinct("funding_id").alias("fundings"))
    per_pair = (
        dedup_purchases(t.purchases.select("order_id", "user_id", "funding_id", "qty"))
        .groupBy("funding_id", "user_id")
        .agg(_units().alias("units"))
    )
    sales = (
        per_pair.join(name_links, "funding_id", "inner")
        .groupBy("tag_name")
        .agg(F.countDistinct("user_id").alias("buyers"), F.sum("units").cast("bigint").alias("units"))
    )
    names = t.tags.where(F.col("tag_name").isNotNull()).select("tag_name").distinct()
    return names.join(carried, "tag_name", "left").join(sales, "tag_name", "left").select(
        "tag_name",
        F.coalesce("fundings", _zero()).alias("fundings"),
        F.coalesce("buyers", _zero()).alias("buyers"),
        F.coalesce("units", _zero()).alias("units"),
    )


def store_tag_profile(t: Tables) -> DataFrame:
    """Per store and tag name of its fundings: units sold of the fundings that carry the name."""
    own = t.fundings.select("funding_id", "store_id").dropDuplicates(["funding_id"]).join(t.stores, "store_id", "left_semi")
    names = tag_links(t).where(F.col("tag_name").isNotNull()).select("funding_id", "tag_name").distinct()
    sales = (
        dedup_purchases(t.purchases.select("order_id", "funding_id", "qty"))
        .groupBy("funding_id")
        .agg(_units().alias("units"))
    )
    return own.join(names, "funding_id").join(sales, "funding_id", "left").groupBy("store_id", "tag_name").agg(
        _units("units").alias("units")
    )


def tag_cooccurrence(t: Tables) -> DataFrame:
    """Pairs of different tag names carried by common fundings, with how many fundings carry both.

    The pairs are formed per funding from its own names, which are bounded by
    the fixed tag vocabulary, so no funding expands beyond that size.
    """
    fundings = t.fundings.select("funding_id").distinct()
    names = (
        tag_links(t)
        .where(F.col("tag_name").isNotNull())
        .join(fundings, "funding_id", "left_semi")
        .groupBy("funding_id")
        .agg(F.array_sort(F.collect_set("tag_name")).alias("names"))
    )
    pairs = names.select(
        "funding_id",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("names") - 1),
                    lambda i: F.transform(
                        F.slice("names", i + 2, F.greatest(F.size("names") - i - 1, F.lit(0))),
                        lambda b: F.struct(F.element_at("names", i + 1).alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p"),
    ).where(F.size("names") >= 2)
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("fundings")
    )


# ---------------------------------------------------------------- reviews


def review_sentiment(t: Tables) -> DataFrame:
    """Per review: 'positive' for rating >= 4 else 'negative', and whether content is non-empty."""
    r = dedup_reviews(t.reviews.select("review_id", "product_id", "rating", "content"))
    usable = F.col("content").isNotNull() & (F.col("content") != F.lit(""))
    return r.select("review_id", "product_id", sentiment("rating").alias("sentiment"), usable.alias("usable"))


def product_sentiment_counts(t: Tables) -> DataFrame:
    """Per reviewed product: positive, negative, empty and total reviews over all its history."""
    r = dedup_reviews(t.reviews.select("review_id", "product_id", "rating", "content"))
    pos = F.col("rating") >= F.lit(4.0)
    return r.groupBy("product_id").agg(
        F.sum(F.when(pos, 1).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(pos, 0).otherwise(1)).cast("bigint").alias("negative"),
        F.sum(F.when(is_blank("content"), 1).otherwise(0)).cast("bigint").alias("empty"),
        F.count(F.lit(1)).alias("total"),
    )


def orphan_reviews(t: Tables) -> DataFrame:
    """Products with reviews that are missing from the product table."""
    per_product = (
        dedup_reviews(t.reviews.select("review_id", "product_id", "created_at"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.max("created_at").alias("latest"))
    )
    products = t.products.select("product_id").distinct()
    return per_product.join(products, "product_id", "left_anti")


def funding_progress(t: Tables) -> DataFrame:
    """Per funding: recorded progress toward its goal beside the units its distinct orders add up to.

    ``progress`` is ``current_qty / target_qty`` (NULL without a positive
    goal); ``units_gap`` is the recorded ``current_qty`` less the units
    ordered, so a non-zero gap points at orders missing from the order table
    or a counter kept by hand.
    """
    per_funding = (
        dedup_purchases(t.purchases.select("order_id", "user_id", "funding_id", "qty"))
        .groupBy("funding_id")
        .agg(_units().alias("units_ordered"), F.countDistinct("user_id").alias("buyers"))
    )
    f = t.fundings.select("funding_id", "status", "target_qty", "current_qty")
    j = f.join(per_funding, "funding_id", "left")
    ordered = F.coalesce("units_ordered", _zero())
    return j.select(
        "funding_id",
        "status",
        "target_qty",
        "current_qty",
        ordered.alias("units_ordered"),
        F.coalesce("buyers", _zero()).alias("buyers"),
        F.when(F.col("target_qty") > 0, F.col("current_qty").cast("double") / F.col("target_qty")).alias("progress"),
        (F.col("current_qty") - ordered).alias("units_gap"),
    )
