"""Sketch estimates stay within their stated error bounds; neighbours match a direct computation."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from fundscope.plans import classify, text_features
from fundscope.sources.tables import Tables

import brute_force


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_top_review_terms_bounds(t, sf001):
    got = text_features.top_review_terms(t).toPandas()
    r = pd.read_parquet(os.path.join(sf001, "reviews.parquet")).drop_duplicates("review_id")
    counts = {}
    for c in r["content"]:
        for term in brute_force.terms_of(c):
            counts[term] = counts.get(term, 0) + 1
    total = sum(counts.values())
    exact = sorted(counts.values(), reverse=True)
    assert len(got) == min(100, len(counts))
    for row in got.itertuples():
        assert abs(row.count_estimate - counts[row.term]) <= 0.001 * total
    cut = exact[min(100, len(exact)) - 1]
    must = {term for term, c in counts.items() if c > cut + 0.002 * total}
    assert must <= set(got["term"])


def test_sentiment_classifier_beats_majority(t):
    scored = classify.fit_and_score(t)
    acc = classify.holdout_accuracy(scored).collect()[0]
    assert acc.accuracy >= 0.75
    assert acc.accuracy > acc.majority_share
    out = classify.review_sentiment_classifier(t).toPandas()
    assert out["p_positive"].between(0, 1).all()
    assert (out["predicted"] == (out["p_positive"] >= 0.5)).all()
