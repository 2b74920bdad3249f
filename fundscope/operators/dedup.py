"""Removal of re-delivered row copies.

Orders and reviews can be delivered twice; copies are identical, so one row
per key is kept.  The shuffle is on the unique key, which spreads evenly even
when one funding or product holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key``; any copy may be kept because copies are equal."""
    return df.dropDuplicates([key])


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    return dedup_by_key(purchases, "order_id")


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    return dedup_by_key(reviews, "review_id")
