"""Review summaries: the latest reviews of each product, split by sentiment, ranked by TextRank.

Plan shape: one shuffle by ``product_id`` keeps each product's 100 newest
reviews (the group limit runs before the shuffle too, so the hot product
sends at most 100 rows per task); texts are split into sentences and
tokenised on the JVM; one grouped Arrow call per (product, sentiment) ranks
the sentences.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import as_of_literal, sentiment
from ..functions.text import sentences as sentence_array
from ..functions.text import terms as term_array
from ..operators.pagerank import TOP_SENTENCES, rank_sentences, rank_texts, similarity_pairs
from ..sources.tables import Tables

# Reviews per product that the summary reads.
LATEST_REVIEWS = 100

# Shown when a product has no usable review on one side:
# "there are no positive reviews." / "there are no negative reviews."
NO_POSITIVE = "긍정 리뷰가 없습니다."
NO_NEGATIVE = "부정 리뷰가 없습니다."

GROUP = ["product_id", "sentiment"]


def _restrict(reviews: DataFrame, product_ids: Iterable[int] | DataFrame | None) -> DataFrame:
    if product_ids is None:
        return reviews
    if isinstance(product_ids, DataFrame):
        return reviews.join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
    return reviews.where(F.col("product_id").isin(list(product_ids)))


def latest_reviews_of(reviews: DataFrame, n: int = LATEST_REVIEWS) -> DataFrame:
    """Each product's ``n`` newest distinct reviews, ranked 1..n.

    Order: ``created_at`` descending with NULL as newest, then ``review_id``
    descending.  Copies of a review share their rank under ``dense_rank``, so
    the group limit needs no prior deduplication; copies are dropped after
    it, within the same partitioning.
    """
    w = Window.partitionBy("product_id").orderBy(
        F.col("created_at").desc_nulls_first(), F.col("review_id").desc()
    )
    ranked = reviews.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    return ranked.dropDuplicates(["product_id", "review_id"]).select(
        "product_id",
        F.col("rank").cast("int").alias("rank"),
        "review_id",
        "rating",
        "content",
        "created_at",
    )


def latest_reviews(t: Tables, product_ids=None, n: int = LATEST_REVIEWS) -> DataFrame:
    return latest_reviews_of(_restrict(t.reviews, product_ids), n)


def sentiment_texts_of(latest: DataFrame) -> DataFrame:
    """Per (product, sentiment): usable contents joined newest first with one space."""
    usable = latest.where(F.col("content").isNotNull() & (F.col("content") != F.lit("")))
    return (
        usable.withColumn("sentiment", sentiment("rating"))
        .groupBy(*GROUP)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "content"))).alias("s"))
        .select(
            *GROUP,
            F.array_join(F.transform("s", lambda x: x["content"]), " ").alias("text"),
            F.size("s").cast("bigint").alias("n_reviews"),
        )
    )


def sentiment_texts(t: Tables, product_ids=None) -> DataFrame:
    return sentiment_texts_of(latest_reviews(t, product_ids))


def split_sentences(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``(keys..., pos, sentence)`` for every kept sentence of every text."""
    return texts.select(*keys, F.posexplode(sentence_array(text_col)).alias("pos", "sentence")).select(
        *keys, F.col("pos").cast("int").alias("pos"), "sentence"
    )


def review_sentences(t: Tables, product_ids=None) -> DataFrame:
    return split_sentences(sentiment_texts(t, product_ids), GROUP)


def _with_terms(sentences: DataFrame) -> DataFrame:
    return sentences.withColumn("terms", term_array("sentence"))


def sentence_similarity_of(sentences: DataFrame, keys: list[str]) -> DataFrame:
    """Cosine similarity of every pair of sentences sharing a term, within groups of over 3 sentences.

    Pairs without a common term have similarity 0 and are not produced, so the
    output holds only the non-zero entries of each group's matrix.
    """
    return similarity_pairs(_with_terms(sentences), keys, TOP_SENTENCES)


def sentence_similarity(t: Tables, product_ids=None) -> DataFrame:
    return sentence_similarity_of(review_sentences(t, product_ids), GROUP)


def sentence_pagerank(t: Tables, product_ids=None) -> DataFrame:
    """PageRank score of every sentence of groups with more than three sentences."""
    s = _with_terms(review_sentences(t, product_ids))
    return rank_sentences(s, GROUP, k=None, min_sentences=TOP_SENTENCES).select(*GROUP, "pos", "score")


def textrank_of(sentences: DataFrame, keys: list[str], k: int = TOP_SENTENCES) -> DataFrame:
    """The ``k`` most central sentences of every group (all of them, in order, when at most ``k``)."""
    return rank_sentences(_with_terms(sentences), keys, k=k)


def review_textrank(t: Tables, product_ids=None, k: int = TOP_SENTENCES) -> DataFrame:
    return textrank_of(review_sentences(t, product_ids), GROUP, k).select(
        *GROUP, "rank", "pos", "sentence", "score"
    )


def review_summaries(t: Tables, product_ids=None, k: int = TOP_SENTENCES) -> DataFrame:
    """Per reviewed product: up to ``k`` key sentences of its positive and of its negative reviews.

    A side without usable reviews gets the fixed message; a side whose texts
    hold no sentence longer than five characters gets an empty list.
    """
    reviews = _restrict(t.reviews, product_ids)
    latest = latest_reviews_of(reviews)
    texts = sentiment_texts_of(latest)
    ranked = textrank_of(split_sentences(texts, GROUP), GROUP, k)
    lists = ranked.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("rank", "sentence"))).alias("s"))
    sides = texts.select(*GROUP).join(lists, GROUP, "left").select(
        *GROUP,
        F.coalesce(F.transform("s", lambda x: x["sentence"]), F.array().cast("array<string>")).alias("lst"),
    )
    per_product = sides.groupBy("product_id").agg(
        F.first(F.when(F.col("sentiment") == "positive", F.col("lst")), ignorenulls=True).alias("positive"),
        F.first(F.when(F.col("sentiment") == "negative", F.col("lst")), ignorenulls=True).alias("negative"),
    )
    products = reviews.select("product_id").distinct()
    return products.join(per_product, "product_id", "left").select(
        "product_id",
        F.coalesce("positive", F.array(F.lit(NO_POSITIVE))).alias("positive"),
        F.coalesce("negative", F.array(F.lit(NO_NEGATIVE))).alias("negative"),
    )


def review_summary_diff(t: Tables, previous_run, this_run) -> DataFrame:
    """Products whose summary sentences differ between two moments, with both versions.

    A run sees the reviews written up to its moment, and those without a time.
    Only products reviewed between the moments can differ, so only they are
    summarised.  A product without reviews in a run has NULL lists there.
    """
    written = F.col("created_at")
    moments = [as_of_literal(previous_run), as_of_literal(this_run)]
    between = (written > F.least(*moments)) & (written <= F.greatest(*moments))
    touched = t.reviews.where(between).select("product_id").distinct()
    runs = [
        review_summaries(t.replaced(reviews=t.reviews.where(written.isNull() | (written <= moment))), touched)
        for moment in moments
    ]
    both = runs[0].select(
        "product_id", F.col("positive").alias("previous_positive"), F.col("negative").alias("previous_negative")
    ).join(runs[1], "product_id", "full")
    same = [F.sort_array(f"previous_{side}").eqNullSafe(F.sort_array(side)) for side in ("positive", "negative")]
    return both.where(~(same[0] & same[1])).select(
        "product_id", "previous_positive", "positive", "previous_negative", "negative"
    )


def document_textrank(t: Tables, k: int = TOP_SENTENCES, tasks: int | None = None) -> DataFrame:
    """The ``k`` most central sentences of every document, ranked where the document is read.

    ``tasks`` deals the plain texts to that many tasks first, for a table stored in fewer files than there are cores.
    """
    docs = t.documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    if tasks:
        docs = docs.repartition(tasks, "doc_id")
    split = docs.select("doc_id", sentence_array("text").alias("sentences"))
    return rank_texts(split.withColumn("terms", F.transform("sentences", term_array)), "doc_id", k)
