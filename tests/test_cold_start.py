"""Cold-start ranking: mean product rating and deadline urgency."""

import pytest

from fundscope.plans import catalog

from build import tables, ts

ACTIVE = "진행중"


def _shop(spark):
    fundings = [
        {"funding_id": 1, "product_id": 11, "store_id": 1, "status": ACTIVE, "end_date": ts("2025-01-03 00:00:00")},
        {"funding_id": 2, "product_id": 12, "store_id": 1, "status": ACTIVE, "end_date": ts("2025-01-10 12:00:00")},
        {"funding_id": 3, "product_id": 13, "store_id": 1, "status": ACTIVE, "end_date": None},
        {"funding_id": 4, "product_id": 14, "store_id": 1, "status": ACTIVE, "end_date": ts("2024-12-01 00:00:00")},
        # padded status, missing store: never candidates
        {"funding_id": 5, "product_id": 12, "store_id": 1, "status": ACTIVE + " ", "end_date": None},
        {"funding_id": 6, "product_id": 12, "store_id": 99, "status": ACTIVE, "end_date": None},
    ]
    reviews = [
        {"review_id": 1, "product_id": 11, "rating": 4.0},
        {"review_id": 2, "product_id": 11, "rating": 5.0},
        {"review_id": 2, "product_id": 11, "rating": 5.0},  # a re-delivered copy
        {"review_id": 3, "product_id": 12, "rating": 5.0},
        {"review_id": 4, "product_id": 12, "rating": None},
        {"review_id": 5, "product_id": 77, "rating": 1.0},  # product unknown
    ]
    return tables(
        spark,
        stores=[{"store_id": 1, "store_name": "s"}],
        products=[{"product_id": p, "store_id": 1, "product_name": "p"} for p in (11, 12, 13, 14)],
        fundings=fundings,
        reviews=reviews,
    )


def test_worked_example_order_and_scores(spark):
    t = _shop(spark)
    rows = catalog.cold_start_top10(t, "2025-01-01 12:00:00").orderBy("rank").collect()
    assert [r.funding_id for r in rows] == [2, 1, 3, 4]
    assert [r.days_left for r in rows] == [9, 1, 0, 0]
    assert [round(r.score, 2) for r in rows] == [3.53, 3.30, 0.30, 0.30]


def test_rating_stats_counts_null_ratings_and_skips_unknown_products(spark):
    t = _shop(spark)
    stats = {r.product_id: (r.avg_rating, r.review_cnt) for r in catalog.rating_stats(t).collect()}
    assert stats == {11: (4.5, 2), 12: (5.0, 2)}


def test_no_candidates_gives_no_rows(spark):
    t = tables(spark, fundings=[{"funding_id": 1, "store_id": 1, "status": "종료"}], stores=[{"store_id": 1}])
    assert catalog.cold_start_top10(t).count() == 0


@pytest.mark.parametrize("hours,days", [(35, 1), (36, 1), (23, 0), (-5, 0), (48, 2)])
def test_days_left_counts_whole_periods(spark, hours, days):
    import datetime as dt

    as_of = dt.datetime(2025, 7, 1, 12, 0, 0)
    end = as_of + dt.timedelta(hours=hours)
    t = tables(spark, fundings=[{"funding_id": 1, "status": ACTIVE, "end_date": end}])
    row = catalog.urgency_scores(t, as_of).collect()[0]
    assert row.days_left == days
    assert row.urgency == pytest.approx(1 / (1 + days))
