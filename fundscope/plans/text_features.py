"""Text features of fundings and reviews: term counts, vocabularies, TF-IDF and keywords.

Funding texts are tokenised once (:func:`funding_term_counts`); every text
feature of the recommender reads those counts instead of re-tokenising.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import rank_key
from ..functions.text import item_text
from ..operators.dedup import dedup_reviews
from ..operators.tfidf import capped_vocabulary, term_counts, tfidf_weights
from ..operators.topk import top_k_global, top_k_per_group
from ..sources.tables import Tables
from .catalog import candidate_ids

# Vocabulary size of the recommender's text features.
MAX_TERMS = 500


def funding_texts(t: Tables) -> DataFrame:
    """``(funding_id, text)``: name, a space and the description prefix of every funding."""
    return t.fundings.select("funding_id", item_text("funding_name", "funding_desc").alias("text"))


def funding_term_counts(t: Tables) -> DataFrame:
    """``(funding_id, term, tf)`` for every funding, any status."""
    return term_counts(funding_texts(t), ["funding_id"], "text")


def candidate_term_counts(t: Tables, counts: DataFrame | None = None) -> DataFrame:
    """``(funding_id, term, tf)`` of the recommendable fundings, taken from ``counts`` of all fundings when given."""
    if counts is not None:
        return counts.join(candidate_ids(t), "funding_id", "left_semi")
    texts = funding_texts(t).join(candidate_ids(t), "funding_id", "left_semi")
    return term_counts(texts, ["funding_id"], "text")


def candidate_vocabulary(t: Tables, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``max_terms`` most frequent terms over the recommendable fundings' texts."""
    return capped_vocabulary(candidate_term_counts(t), max_terms)


def candidate_count(t: Tables) -> DataFrame:
    """One row: ``n_docs``, the number of recommendable fundings (also those without terms)."""
    return candidate_ids(t).agg(F.count(F.lit(1)).alias("n_docs"))


def candidate_tfidf(t: Tables, max_terms: int = MAX_TERMS) -> DataFrame:
    """Unit-length TF-IDF vectors of the candidates over their own capped vocabulary."""
    vocab = F.broadcast(candidate_vocabulary(t, max_terms).select("term"))
    w = tfidf_weights(candidate_term_counts(t), candidate_count(t), [], ["funding_id"], vocab)
    return w.select("funding_id", "term", "tf", "weight")


def funding_keywords(t: Tables, k: int = 5, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``k`` terms of highest TF-IDF weight of each candidate, ties by term."""
    w = candidate_tfidf(t, max_terms)
    top = top_k_per_group(w, ["funding_id"], [rank_key(F.col("weight")).desc(), F.col("term").asc()], k)
    return top.select("funding_id", F.col("rank").cast("int").alias("rank"), "term", "weight")


def review_term_counts(t: Tables) -> DataFrame:
    """``(review_id, product_id, term, tf)`` over distinct reviews."""
    r = dedup_reviews(t.reviews.select("review_id", "product_id", "content"))
    return term_counts(r, ["review_id", "product_id"], "content")


def review_keywords(t: Tables, k: int = 10) -> DataFrame:
    """Each product's ``k`` most characteristic review terms by TF-IDF across products."""
    r = dedup_reviews(t.reviews.select("review_id", "product_id", "content"))
    per_product = term_counts(r, ["product_id"], "content")
    n = r.select("product_id").distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    w = tfidf_weights(per_product, n, [], ["product_id"])
    top = top_k_per_group(w, ["product_id"], [rank_key(F.col("weight")).desc(), F.col("term").asc()], k)
    return top.select("product_id", F.col("rank").cast("int").alias("rank"), "term", "weight")


def top_review_terms(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` most frequent review terms with their counts.

    Counts are exact: a per-term count with map-side combining moves one row
    per (task, term), which is cheaper than merging sketches and leaves no
    estimation error.  Ties at the cut are broken by term.
    """
    r = dedup_reviews(t.reviews.select("review_id", "content"))
    counts = term_counts(r, [], "content").select("term", F.col("tf").alias("count_estimate"))
    top = top_k_global(counts, [F.col("count_estimate").desc(), F.col("term").asc()], k)
    return top.select("term", "count_estimate")
