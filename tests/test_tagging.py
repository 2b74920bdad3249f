"""Tag suggestions, judged by held-out fundings whose tags are known."""

from collections import Counter

from build import tables
from compare import duck
from fundscope.plans.tagging import tag_suggestions
from fundscope.sources.tables import Tables


def test_suggestions_beat_the_most_frequent_names(spark, sf001):
    rows = tag_suggestions(Tables(spark, sf001)).collect()
    names = {}
    for funding, name in duck(sf001).execute(
        "select distinct funding_id, tag_name from funding_tags join tags using (tag_id) join fundings using (funding_id) where tag_name is not null"
    ).fetchall():
        names.setdefault(funding, set()).add(name)
    fundings = {f for (f,) in duck(sf001).execute("select funding_id from fundings").fetchall()}
    held_out = {f for f in names if f % 5 == 0}
    found = {}
    for r in sorted(rows, key=lambda r: r.rank):
        assert r.held_out == (r.funding_id in held_out)
        found.setdefault(r.funding_id, []).append(r.tag_name)
    assert set(found) == (fundings - set(names)) | held_out
    assert all(len(set(three)) == 3 for three in found.values()) and len(rows) == 3 * len(found)

    common = {n for n, _ in Counter(n for f in names if f not in held_out for n in names[f]).most_common(3)}
    hits = sum(bool(names[f] & set(found[f])) for f in held_out) / len(held_out)
    plain = sum(bool(names[f] & common) for f in held_out) / len(held_out)
    assert hits >= 0.2 and hits > plain, (hits, plain)


def test_names_of_held_out_fundings_are_not_learned(spark):
    fundings = [{"funding_id": i, "funding_name": text} for i, text in ((1, "red tea"), (2, "blue cup"), (5, "red cup"), (7, None), (8, "tea"))]
    tags = [{"tag_id": i, "tag_name": name} for i, name in enumerate(("drink", "ware", "secret", None))]
    links = [{"funding_id": f, "tag_id": tag} for f, tag in ((1, 0), (2, 1), (5, 2), (7, 3), (8, 99))]
    t = tables(spark, fundings=fundings, tags=tags, funding_tags=links)
    got = {(r.funding_id, r.rank): (r.tag_name, r.held_out) for r in tag_suggestions(t).collect()}
    assert {key for key in got} == {(f, rank) for f in (5, 7, 8) for rank in (1, 2)}
    assert got[8, 1] == ("drink", False) and got[5, 1][1]
    assert {name for name, _ in got.values()} == {"drink", "ware"}
    assert tag_suggestions(tables(spark, fundings=fundings)).count() == 0
