"""The relations the recommender is built from: candidates, ratings, tags, images and history.

Each function takes a :class:`~fundscope.sources.tables.Tables` and returns a lazy
DataFrame.  Aggregations run before joins wherever the result allows it, so
the hot funding and the hot product are reduced by partial aggregation before
any shuffle on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import (
    ACTIVE_STATUS,
    as_of_literal,
    cold_start_score,
    days_left,
    rank_key,
    urgency,
)
from ..functions.text import desc_prefix
from ..operators.dedup import dedup_purchases, dedup_reviews
from ..operators.skew import split_join
from ..operators.topk import top_k_global, top_k_per_group
from ..sources.tables import Tables

CANDIDATE_COLUMNS = [
    "funding_id",
    "product_id",
    "store_id",
    "funding_type",
    "funding_name",
    "funding_desc",
    "start_date",
    "end_date",
    "sale_price",
    "target_qty",
    "max_qty",
    "current_qty",
    "per_qty",
    "status",
    "created_at",
]


def active_fundings(t: Tables) -> DataFrame:
    """Fundings whose status is exactly the active label; NULL and padded labels are not active."""
    return t.fundings.where(F.col("status") == F.lit(ACTIVE_STATUS))


def candidate_ids(t: Tables) -> DataFrame:
    """Ids of recommendable fundings: active and sold by an existing store."""
    stores = t.stores.select("store_id").distinct()
    return active_fundings(t).select("funding_id", "store_id").join(stores, "store_id", "left_semi").select(
        "funding_id"
    )


def rating_stats(t: Tables) -> DataFrame:
    """Mean of non-NULL ratings and review count per known product with reviews."""
    per_product = (
        dedup_reviews(t.reviews.select("review_id", "product_id", "rating"))
        .groupBy("product_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_cnt"))
    )
    products = t.products.select("product_id").distinct()
    return per_product.join(products, "product_id", "left_semi")


def active_candidates(t: Tables) -> DataFrame:
    """Active fundings with a store, with store name, price, and their product's rating."""
    stores = t.stores.select("store_id", "store_name").dropDuplicates(["store_id"])
    stats = rating_stats(t)
    f = active_fundings(t).select(*CANDIDATE_COLUMNS).withColumn("funding_desc", desc_prefix("funding_desc"))
    joined = f.join(stores, "store_id", "inner").join(stats, "product_id", "left")
    return joined.select(
        *CANDIDATE_COLUMNS,
        "store_name",
        F.col("sale_price").alias("price"),
        F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.col("review_cnt"), F.lit(0).cast("bigint")).alias("review_cnt"),
    )


def urgency_scores(t: Tables, as_of=None) -> DataFrame:
    """Days left and urgency of every active funding at ``as_of``."""
    now = as_of_literal(as_of)
    d = days_left("end_date", now)
    return active_fundings(t).select(
        "funding_id", "end_date", d.alias("days_left"), urgency(d).alias("urgency")
    )


def cold_start_scores(t: Tables, as_of=None) -> DataFrame:
    """Cold-start score of every candidate: 0.7 x mean rating + 0.3 x urgency."""
    now = as_of_literal(as_of)
    c = active_candidates(t).select("funding_id", "avg_rating", "end_date")
    d = days_left("end_date", now)
    u = urgency(d)
    return c.select(
        "funding_id",
        "avg_rating",
        d.alias("days_left"),
        u.alias("urgency"),
        cold_start_score(F.col("avg_rating"), u).alias("score"),
    )


def cold_start_top10(t: Tables, as_of=None, k: int = 10) -> DataFrame:
    """The one ranked list shown to users without history."""
    scored = cold_start_scores(t, as_of)
    top = top_k_global(scored, [rank_key(F.col("score")).desc(), F.col("funding_id").asc()], k)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "funding_id", "avg_rating", "days_left", "urgency", "score"
    )


# ---------------------------------------------------------------- tags and images


def tag_links(t: Tables) -> DataFrame:
    """Every funding_tags row whose tag exists, with the tag's stored name."""
    tags = t.tags.select("tag_id", "tag_name").dropDuplicates(["tag_id"])
    return t.funding_tags.select("funding_id", "tag_id").join(tags, "tag_id", "inner")


def active_tags(t: Tables) -> DataFrame:
    """Tag names of active fundings, one row per link, NULL names kept (store not checked)."""
    active = active_fundings(t).select("funding_id")
    return tag_links(t).join(active, "funding_id", "left_semi").select("funding_id", "tag_name")


def tag_vocabulary(t: Tables) -> DataFrame:
    """Distinct non-NULL tag names on active fundings, with how many active fundings carry each."""
    return (
        active_tags(t)
        .where(F.col("tag_name").isNotNull())
        .groupBy("tag_name")
        .agg(F.countDistinct("funding_id").alias("n_fundings"))
    )


def tag_matrix(t: Tables) -> DataFrame:
    """Link counts per active funding and exact non-NULL tag name."""
    return (
        active_tags(t)
        .where(F.col("tag_name").isNotNull())
        .groupBy("funding_id", "tag_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tag_lists(t: Tables) -> DataFrame:
    """Sorted tag names of every active funding; repeats and NULL names kept, [] when untagged."""
    lists = active_tags(t).groupBy("funding_id").agg(
        F.sort_array(F.collect_list(F.struct("tag_name"))).alias("s")
    )
    active = active_fundings(t).select("funding_id").distinct()
    return active.join(lists, "funding_id", "left").select(
        "funding_id",
        F.coalesce(F.transform("s", lambda x: x["tag_name"]), F.array().cast("array<string>")).alias(
            "tag_list"
        ),
    )


def image_lists(t: Tables) -> DataFrame:
    """Image urls per funding as ``{imageUrl}`` structs, sorted with NULL first, repeats kept."""
    return (
        t.funding_images.where(F.col("funding_id").isNotNull())
        .groupBy("funding_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("image_url").alias("imageUrl")))).alias("images"))
    )


# ---------------------------------------------------------------- purchase history


def order_quantities(t: Tables) -> DataFrame:
    """Distinct orders summed per (user, funding): ``qty`` is NULL only when every qty is NULL."""
    return (
        dedup_purchases(t.purchases.select("order_id", "user_id", "funding_id", "qty"))
        .groupBy("user_id", "funding_id")
        .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("orders"))
    )


def funding_tag_counts(t: Tables) -> DataFrame:
    """Links of existing fundings (any status) to existing tags, counted per exact tag name."""
    fundings = t.fundings.select("funding_id").distinct()
    return (
        tag_links(t)
        .join(fundings, "funding_id", "left_semi")
        .groupBy("funding_id", "tag_name")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def purchase_history(t: Tables) -> DataFrame:
    """Per user, funding and tag name: summed quantity, with the funding's name and description prefix.

    Quantities are summed per (user, funding) before the join to tag links, so
    the join multiplies one row per pair instead of one row per order; a link
    stored twice doubles the quantity, as joining raw rows would.  The buyers of
    a very popular funding are dealt to several tasks.
    """
    pairs = order_quantities(t).select("user_id", "funding_id", "qty")
    texts = t.fundings.select(
        "funding_id", "funding_name", desc_prefix("funding_desc").alias("funding_desc")
    ).dropDuplicates(["funding_id"])
    tagged = funding_tag_counts(t).join(texts, "funding_id")
    return split_join(pairs, tagged, "funding_id", "user_id", counted=t.purchases).select(
        "user_id", "funding_id", "funding_name", "funding_desc", "tag_name", (F.col("qty") * F.col("links")).alias("qty")
    )


def user_tag_weights(t: Tables) -> DataFrame:
    """Purchased quantity per user and exact non-NULL tag name; NULL quantities count as 0."""
    pairs = order_quantities(t).select("user_id", "funding_id", "qty")
    links = funding_tag_counts(t).where(F.col("tag_name").isNotNull())
    return (
        split_join(pairs, links, "funding_id", "user_id", counted=t.purchases)
        .groupBy("user_id", "tag_name")
        .agg(F.sum(F.coalesce(F.col("qty"), F.lit(0)) * F.col("links")).cast("bigint").alias("qty"))
    )


def user_top_tags(t: Tables, k: int = 3) -> DataFrame:
    """Each user's ``k`` tag names of highest purchased quantity, ties by name."""
    w = user_tag_weights(t)
    top = top_k_per_group(w, ["user_id"], [F.col("qty").desc(), F.col("tag_name").asc()], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "tag_name", "qty")


def user_routing(t: Tables) -> DataFrame:
    """'warm' when the user has purchase history rows, else 'cold'; one row per known user."""
    rows = purchase_history(t).groupBy("user_id").agg(F.count(F.lit(1)).alias("history_rows"))
    users = t.users.select("user_id").distinct()
    joined = users.join(rows, "user_id", "left")
    n = F.coalesce(F.col("history_rows"), F.lit(0).cast("bigint"))
    return joined.select(
        "user_id",
        F.when(n > 0, F.lit("warm")).otherwise(F.lit("cold")).alias("route"),
        n.alias("history_rows"),
    )
