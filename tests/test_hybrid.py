"""Hybrid ranking against a direct per-user TF-IDF fit."""

import os
from collections import Counter

import numpy as np
import pytest
from fundscope.plans import recommend
from fundscope.sources.tables import Tables

import brute_force
from build import tables

ACTIVE = "진행중"


def _compare(got_rows, expected):
    by_user = {}
    for r in got_rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(expected)
    for uid, scores in expected.items():
        top = brute_force.top_k(scores)
        got = sorted(by_user[uid], key=lambda r: r.rank)
        assert [r.funding_id for r in got] == [f for f, _ in top], uid
        for r, (_, s) in zip(got, top):
            assert r.score == pytest.approx(s, abs=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matches_direct_fit(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    if not os.path.isdir(base):
        pytest.skip(f"{dataset} not present")
    got = recommend.hybrid_top10(Tables(spark, base)).collect()
    _compare(got, brute_force.hybrid_scores(base))


def _worked_example(spark):
    # Worked example of the hybrid score: every description is NULL.
    fundings = [
        {"funding_id": 1, "funding_name": "red apple", "status": ACTIVE, "store_id": 1},
        {"funding_id": 2, "funding_name": "green apple", "status": ACTIVE, "store_id": 1},
        {"funding_id": 3, "funding_name": "blue tea", "status": ACTIVE, "store_id": 1},
        {"funding_id": 4, "funding_name": "x", "status": ACTIVE, "store_id": 1},
        {"funding_id": 9, "funding_name": "blue coffee", "status": "종료", "store_id": 1},
    ]
    tags = [{"tag_id": 1, "tag_name": "fruit"}, {"tag_id": 2, "tag_name": "fresh"}, {"tag_id": 3, "tag_name": "coffee"}]
    links = [
        {"funding_id": 1, "tag_id": 1},
        {"funding_id": 1, "tag_id": 2},
        {"funding_id": 2, "tag_id": 1},
        {"funding_id": 9, "tag_id": 3},
    ]
    orders = [
        {"order_id": 1, "user_id": 7, "funding_id": 1, "qty": 2},
        {"order_id": 2, "user_id": 7, "funding_id": 9, "qty": 5},
    ]
    return tables(
        spark,
        users=[{"user_id": 7}],
        stores=[{"store_id": 1, "store_name": "s"}],
        fundings=fundings,
        tags=tags,
        funding_tags=links,
        purchases=orders,
    )


def test_worked_example_scores(spark):
    t = _worked_example(spark)
    rows = sorted(recommend.hybrid_top10(t).collect(), key=lambda r: r.rank)
    assert [r.funding_id for r in rows] == [1, 2, 3, 4]
    assert [round(r.score, 6) for r in rows] == [0.921132, 0.538911, 0.046490, 0.0]


def test_reasons_are_the_largest_parts_of_each_score(spark):
    texts = {1: "red apple", 2: "green apple", 3: "blue tea", 4: "", 9: "blue coffee"}
    links = {1: {"fruit": 1, "fresh": 1}, 2: {"fruit": 1}, 3: {}, 4: {}}
    quantities = {"fruit": 2, "fresh": 2}
    history = [1, 1, 9]  # one row per tag of a bought funding
    corpus = [texts[f].split() for f in (*history, 1, 2, 3, 4)]
    idf = {w: np.log(8 / (1 + n)) + 1 for w, n in Counter(w for words in corpus for w in words).items()}

    def vector(funding):
        length = np.sqrt(sum(idf[w] ** 2 for w in texts[funding].split()))
        return {w: idf[w] / length for w in texts[funding].split()}

    profile = {w: sum(vector(f).get(w, 0) for f in history) / 3 for w in idf}
    norm = lambda *parts: np.sqrt(sum(x * x for part in parts for x in part.values()))
    expected = {}
    for funding, tags in links.items():
        words = vector(funding)
        both = norm(quantities, profile) * (norm(tags, words) or 1)
        parts = [(quantities[x] * n / both, "tag", x) for x, n in tags.items()]
        parts += [(profile[w] * x / both, "term", w) for w, x in words.items()]
        parts = sorted((-round(value, 9), kind, x) for value, kind, x in parts if value > 1e-9)
        expected |= {(funding, rank): (kind, x, pytest.approx(-value, abs=2e-9)) for rank, (value, kind, x) in enumerate(parts[:3], 1)}
    got = recommend.recommendation_reasons(_worked_example(spark)).collect()
    assert {r.user_id for r in got} == {7}
    assert {(r.funding_id, r.reason_rank): (r.kind, r.feature, r.contribution) for r in got} == expected


def test_empty_vocabulary_gives_no_rows(spark):
    t = tables(
        spark,
        users=[{"user_id": 7}],
        stores=[{"store_id": 1}],
        fundings=[{"funding_id": 1, "funding_name": "a", "status": ACTIVE, "store_id": 1}],
        tags=[{"tag_id": 1, "tag_name": "t"}],
        funding_tags=[{"funding_id": 1, "tag_id": 1}],
        purchases=[{"order_id": 1, "user_id": 7, "funding_id": 1, "qty": 1}],
    )
    assert recommend.hybrid_top10(t).count() == 0


def test_texts_travel_as_lists_of_numbers(spark):
    counts = spark.createDataFrame([(1, "red", 2), (1, "apple", 1)], "funding_id long, term string, tf long")
    stats = spark.createDataFrame([("red", 5, 3)], "term string, c_total long, c_df long")
    texts = recommend.history_texts(counts, stats)
    assert [kind for _, kind in texts.dtypes] == ["bigint", "array<string>", *["array<int>"] * 3]
    (r,) = texts.collect()
    assert sorted(zip(r.terms, r.tf, r.c_total, r.c_df)) == [("apple", 1, 0, 0), ("red", 2, 5, 3)]
