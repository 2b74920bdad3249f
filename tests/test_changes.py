"""Cancelled orders, edited reviews and shared buyers.  All rows are made up for the tests."""

import os

import pytest

from fundscope.plans import audience
from fundscope.sources.tables import Tables

from build import frame, tables
from compare import assert_same, duck


def with_log(spark, t, name, rows):
    return t.replaced(**{name: frame(spark, name, rows)})


@pytest.mark.parametrize("most", [0, 3, 20])
def test_shared_buyers_with_busy_buyers(spark, data_root, monkeypatch, most):
    """Setting busy buyers apart changes nothing in the result."""
    monkeypatch.setattr(audience, "BUSY_BUYER", most)
    base = os.path.join(data_root, "sf0.001")
    with open(os.path.join(os.path.dirname(audience.__file__), "sql", "also_bought.sql"), encoding="utf-8") as file:
        want = duck(base).execute(file.read()).fetchdf()
    assert_same(audience.also_bought(Tables(spark, base)).toPandas(), want)


@pytest.mark.parametrize("rows", [7, 1000])
def test_equally_close_partners_rank_by_id_however_many_buyers_they_share(spark, monkeypatch, rows):
    """Funding 1 shares three of its 9 n buyers, the others one of n each; blocks of any size give the same."""
    monkeypatch.setattr(audience, "BUSY_BUYER", 0)
    monkeypatch.setattr(audience, "PARTNERS_PER_SIDE", rows)
    n = next(n for n in range(2, 100) if 3 / (9 * n) ** 0.5 < 1 / n**0.5)
    buyers = {1: [1, 2, 3, *range(100, 97 + 9 * n)], 2: [1, 2, 3]}
    buyers |= {f: [1, *range(1000 * f, 1000 * f + n - 1)] for f in range(3, 7)}
    orders = [(user, funding) for funding, users in buyers.items() for user in users]
    t = tables(
        spark,
        stores=[{"store_id": 1}],
        fundings=[{"funding_id": f, "store_id": 1, "status": "진행중"} for f in buyers],
        purchases=[{"order_id": i, "user_id": u, "funding_id": f} for i, (u, f) in enumerate(orders)],
    )
    got = audience.also_bought(t, k=2).where("funding_id = 2").orderBy("rank").collect()
    assert [(r.other_id, r.shared_buyers) for r in got] == [(1, 3), (3, 1)]
