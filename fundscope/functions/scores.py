"""Scalar scores of the recommender and the review summariser."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default moment at which deadlines are measured.
DEFAULT_AS_OF = _dt.datetime(2025, 7, 1, 12, 0, 0)

# The only status that makes a funding active ("in progress"); compared exactly.
ACTIVE_STATUS = "진행중"

# Cold-start weights: mean product rating and deadline urgency.
RATING_WEIGHT = 0.7
URGENCY_WEIGHT = 0.3

# Ratings at or above this are positive.
POSITIVE_RATING = 4.0

# Ranking scores are compared after rounding to this many decimals, so that
# float noise from different summation orders cannot reorder ties.
SCORE_DECIMALS = 9

_MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: _dt.datetime | str | None) -> Column:
    """A timestamp-without-zone literal for the moment of scoring."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_left(end_date: Column | str, as_of: Column) -> Column:
    """Whole 24-hour periods from ``as_of`` to the deadline, at least 0; NULL gives 0."""
    end = F.col(end_date) if isinstance(end_date, str) else end_date
    diff = F.timestamp_diff("MICROSECOND", as_of, end)
    days = F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("bigint")
    return F.coalesce(F.greatest(days, F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))


def urgency(days: Column) -> Column:
    """Deadline urgency ``1 / (1 + days_left)``."""
    return F.lit(1.0) / (F.lit(1.0) + days.cast("double"))


def cold_start_score(avg_rating: Column, urgency_: Column) -> Column:
    return F.lit(RATING_WEIGHT) * avg_rating + F.lit(URGENCY_WEIGHT) * urgency_


def sentiment(rating: Column | str) -> Column:
    """'positive' when the rating is at least 4, else 'negative' (NULL included)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= F.lit(POSITIVE_RATING), F.lit("positive")).otherwise(F.lit("negative"))


def rank_key(score: Column) -> Column:
    """The score as ranked: rounded to nine decimals."""
    return F.round(score, SCORE_DECIMALS)
