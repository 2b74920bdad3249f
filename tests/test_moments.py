"""Jobs that compare two moments; all rows are made up for the tests."""

from build import tables, ts
from fundscope.plans import recommend, summaries

ACTIVE = "진행중"


def _shop(spark):
    fundings = [
        {"funding_id": i, "funding_name": name, "status": ACTIVE, "store_id": 1, "end_date": ts(end)}
        for i, name, end in [
            (1, "red apple", "2025-07-03T12:00:00"),
            (2, "green apple", "2025-07-02T12:00:00"),
            (3, "blue tea", "2025-01-01T00:00:00"),
        ]
    ]
    orders = [(1, 7, 1, "2025-06-01"), (2, 7, 2, "2025-07-02"), (3, 8, 3, "2025-07-02"), (4, 9, 1, "2025-06-02")]
    return tables(
        spark,
        users=[{"user_id": u} for u in (7, 8, 9, 10)],
        stores=[{"store_id": 1, "store_name": "s"}],
        fundings=fundings,
        tags=[{"tag_id": 1, "tag_name": "fruit"}],
        funding_tags=[{"funding_id": 1, "tag_id": 1}, {"funding_id": 2, "tag_id": 1}],
        purchases=[{"order_id": o, "user_id": u, "funding_id": f, "qty": 1, "ordered_at": ts(d)} for o, u, f, d in orders],
    )


def test_backtest_uses_only_the_past_for_its_lists(spark):
    rows = recommend.recommendation_backtest(_shop(spark), "2025-07-01 12:00:00").orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(7, "warm", 3, 1, 1, 2), (8, "cold", 3, 1, 1, 1)]


def test_changed_summaries(spark):
    review = lambda i, product, text, day: {
        "review_id": i, "product_id": product, "rating": 5.0, "content": text, "created_at": day and ts(day),
    }
    t = tables(spark, reviews=[
        review(1, 1, "Good apples.", "2025-05-01"),
        review(2, 1, "Fresh apples.", "2025-06-10"),
        review(3, 2, "Fine green tea.", "2025-06-10"),
        review(4, 3, "Warm socks.", "2025-05-01"),
        review(5, 4, "No time given.", None),
    ])
    diff = lambda *runs: {r[0]: tuple(r)[1:3] for r in summaries.review_summary_diff(t, *runs).collect()}
    old, new = "2025-06-01 12:00:00", "2025-07-01 12:00:00"
    got = diff(old, new)
    assert set(got) == {1, 2}
    assert len(got[1][0]) == 1 and len(got[1][1]) == 2 and got[2][0] is None
    assert diff(new, old) == {p: (b, a) for p, (a, b) in got.items()}
    assert diff(new, new) == {}
