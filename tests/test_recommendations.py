"""Routing, records and the table writes of the recommendation job."""

import datetime as dt

from fundscope.plans import catalog, recommend

from build import tables, ts

ACTIVE = "진행중"


def _shop(spark):
    fundings = [
        {"funding_id": 1, "product_id": 1, "store_id": 1, "funding_name": "red apple", "status": ACTIVE,
         "start_date": ts("2025-06-01 00:00:00"), "end_date": ts("2025-07-05 08:00:00"),
         "created_at": ts("2025-05-25 00:00:00"), "sale_price": 1000},
        {"funding_id": 2, "product_id": 2, "store_id": 1, "funding_name": "green tea", "status": ACTIVE,
         "start_date": ts("2025-06-01 00:00:00"), "end_date": None, "created_at": ts("2025-05-25 00:00:00")},
        # active and tagged, but its store is unknown: never recommended, its tag still counts
        {"funding_id": 3, "product_id": 3, "store_id": 9, "funding_name": "blue cup", "status": ACTIVE},
        {"funding_id": 4, "product_id": 4, "store_id": 1, "funding_name": "old mug", "status": "종료"},
    ]
    return tables(
        spark,
        users=[{"user_id": u} for u in (10, 11, 12)],
        stores=[{"store_id": 1, "store_name": "shop"}],
        products=[{"product_id": p, "store_id": 1, "product_name": "p"} for p in (1, 2, 3, 4)],
        fundings=fundings,
        tags=[{"tag_id": 1, "tag_name": "fruit"}, {"tag_id": 2, "tag_name": "cup"}, {"tag_id": 3, "tag_name": None}],
        funding_tags=[{"funding_id": 1, "tag_id": 1}, {"funding_id": 3, "tag_id": 2}, {"funding_id": 1, "tag_id": 3}],
        funding_images=[{"image_id": 1, "funding_id": 1, "image_url": "b.png"},
                        {"image_id": 2, "funding_id": 1, "image_url": "a.png"},
                        {"image_id": 3, "funding_id": None, "image_url": "z.png"}],
        purchases=[
            {"order_id": 1, "user_id": 10, "funding_id": 1, "qty": 1, "ordered_at": ts("2025-06-02 00:00:00")},
            {"order_id": 2, "user_id": 11, "funding_id": 2, "qty": 3, "ordered_at": ts("2025-06-02 00:00:00")},
            {"order_id": 3, "user_id": 99, "funding_id": 1, "qty": 1, "ordered_at": ts("2025-06-02 00:00:00")},
        ],
        reviews=[{"review_id": 1, "product_id": 2, "rating": 5.0, "content": "good"}],
    )


def test_routing(spark):
    t = _shop(spark)
    routes = {r.user_id: (r.route, r.history_rows) for r in catalog.user_routing(t).collect()}
    # 10 bought a tagged funding (two tag rows: 'fruit' and a NULL name); 11 only an untagged one; 12 nothing.
    assert routes == {10: ("warm", 2), 11: ("cold", 0), 12: ("cold", 0)}


def test_records_and_cold_list(spark):
    t = _shop(spark)
    as_of = dt.datetime(2025, 7, 1, 12, 0, 0)
    rows = recommend.recommendations(t, as_of).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.userId, []).append(r)
    assert set(by_user) == {10, 11, 12}
    cold = [r.fundingId for r in sorted(by_user[11], key=lambda r: r.rank)]
    assert cold == [2, 1]  # rating 5 beats urgency; funding 3 has no store
    assert [r.fundingId for r in sorted(by_user[12], key=lambda r: r.rank)] == cold
    rec = {r.fundingId: r for r in by_user[11]}
    assert rec[2].tagList == [] and rec[2].images == [] and rec[2].endDate is None
    assert rec[1].tagList == [None, "fruit"]
    assert [i.imageUrl for i in rec[1].images] == ["a.png", "b.png"]
    assert rec[1].startDate == "2025-06-01" and rec[1].endDate == "2025-07-05"
    assert rec[2].avgRating == 5.0 and rec[2].reviewCnt == 1
    warm = sorted(by_user[10], key=lambda r: r.rank)
    assert [r.fundingId for r in warm][0] == 1


def test_unknown_store_tag_counts_in_vocabulary(spark):
    t = _shop(spark)
    assert {r.tag_name for r in catalog.tag_vocabulary(t).collect()} == {"fruit", "cup"}
