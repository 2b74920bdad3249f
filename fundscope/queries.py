"""Every job of the package as a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding one Parquet table per name
(``users.parquet``, ``purchases.parquet``, ...).  Each function reads the
tables it needs with their declared schemas and returns a DataFrame.  Some
jobs store intermediate tables in the shared checkpoint folder first.  Jobs that write tables or run streams live in
:mod:`fundscope.plans.sinks` and :mod:`fundscope.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import (
    audience,
    catalog,
    checks,
    classify,
    recommend,
    reports,
    summaries,
    tagging,
    text_features,
)
from .session import scratch_path, ship_package, tune
from .sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    tune(spark)
    ship_package(spark)
    return Tables(spark, base_dir)


# ---- recommendation relations


def rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.rating_stats(_tables(spark, base_dir))


def active_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.active_candidates(_tables(spark, base_dir))


def urgency_scores(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return catalog.urgency_scores(_tables(spark, base_dir), as_of)


def cold_start_top10(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return catalog.cold_start_top10(_tables(spark, base_dir), as_of)


def purchase_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.purchase_history(_tables(spark, base_dir))


def active_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.active_tags(_tables(spark, base_dir))


def tag_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.tag_vocabulary(_tables(spark, base_dir))


def user_tag_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.user_tag_weights(_tables(spark, base_dir))


def tag_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.tag_matrix(_tables(spark, base_dir))


def tag_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.tag_lists(_tables(spark, base_dir))


def image_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.image_lists(_tables(spark, base_dir))


def user_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.user_routing(_tables(spark, base_dir))


def user_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.user_top_tags(_tables(spark, base_dir))


# ---- text features


def funding_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_features.funding_term_counts(_tables(spark, base_dir))


def candidate_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_features.candidate_vocabulary(_tables(spark, base_dir))


def candidate_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_features.candidate_tfidf(_tables(spark, base_dir))


def funding_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_features.funding_keywords(_tables(spark, base_dir))


def review_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_features.review_keywords(_tables(spark, base_dir))


def approx_top_review_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_features.top_review_terms(_tables(spark, base_dir))


# ---- recommendations


def hybrid_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.hybrid_top10(_tables(spark, base_dir))


def recommendation_reasons(spark: SparkSession, base_dir: str, user_ids=None) -> DataFrame:
    return recommend.recommendation_reasons(_tables(spark, base_dir), user_ids)


def tag_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.tag_suggestions(_tables(spark, base_dir))


def also_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.also_bought(_tables(spark, base_dir))


def user_text_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.user_text_profiles(_tables(spark, base_dir))


def candidate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.candidate_records(_tables(spark, base_dir))


def recommendations(spark: SparkSession, base_dir: str, as_of=None, user_ids=None) -> DataFrame:
    return recommend.recommendations(_tables(spark, base_dir), as_of, user_ids)


def recommendation_coverage(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return recommend.recommendation_coverage(_tables(spark, base_dir), as_of)


def recommendation_backtest(spark: SparkSession, base_dir: str, cutoff="2025-07-01 12:00:00") -> DataFrame:
    return recommend.recommendation_backtest(_tables(spark, base_dir), cutoff)


# ---- reports


def funding_buyer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.funding_buyer_counts(_tables(spark, base_dir))


def daily_funding_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_funding_sales(_tables(spark, base_dir))


def user_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_purchase_summary(_tables(spark, base_dir))


def store_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_sales_summary(_tables(spark, base_dir))


def top_fundings_by_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_fundings_by_quantity(_tables(spark, base_dir))


def tag_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tag_popularity(_tables(spark, base_dir))


def store_tag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_tag_profile(_tables(spark, base_dir))


def tag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tag_cooccurrence(_tables(spark, base_dir))


def review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.review_sentiment(_tables(spark, base_dir))


def product_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_sentiment_counts(_tables(spark, base_dir))


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orphan_reviews(_tables(spark, base_dir))


# ---- data checks


def purchase_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.purchase_dedup(_tables(spark, base_dir))


def review_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.review_dedup(_tables(spark, base_dir))


def review_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.review_validation(_tables(spark, base_dir))


def funding_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.funding_validation(_tables(spark, base_dir))


def dangling_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.dangling_references(_tables(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.table_profile(_tables(spark, base_dir))


def tag_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.tag_name_conflicts(_tables(spark, base_dir))


# ---- review summaries


def latest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.latest_reviews(_tables(spark, base_dir))


def sentiment_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.sentiment_texts(_tables(spark, base_dir))


def review_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.review_sentences(_tables(spark, base_dir))


def sentence_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.sentence_similarity(_tables(spark, base_dir))


def sentence_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.sentence_pagerank(_tables(spark, base_dir))


def review_textrank(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.review_textrank(_tables(spark, base_dir))


def review_summaries(spark: SparkSession, base_dir: str, product_ids=None) -> DataFrame:
    return summaries.review_summaries(_tables(spark, base_dir), product_ids)


def review_summary_diff(
    spark: SparkSession, base_dir: str, previous_run="2025-06-01 12:00:00", this_run="2025-07-01 12:00:00"
) -> DataFrame:
    return summaries.review_summary_diff(_tables(spark, base_dir), previous_run, this_run)


def document_textrank(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    cores = spark.sparkContext.defaultParallelism
    return summaries.document_textrank(t, tasks=2 * cores if len(t.documents.inputFiles()) < cores else None)


def review_sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.review_sentiment_classifier(_tables(spark, base_dir))


# ---- exports and table writes


def funding_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.funding_progress(_tables(spark, base_dir))
