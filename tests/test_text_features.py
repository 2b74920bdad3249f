"""Text features against a direct Python computation over the raw tables."""

import math
import os

import pandas as pd
import pytest

from fundscope.plans import text_features
from fundscope.sources.tables import Tables

import brute_force


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


def _candidates(base):
    return brute_force.candidates(base)


def _weights(docs: dict, vocab=None):
    n = len(docs)
    df = {}
    for terms in docs.values():
        for term in set(terms):
            if vocab is None or term in vocab:
                df[term] = df.get(term, 0) + 1
    out = {}
    for key, terms in docs.items():
        tf = {}
        for term in terms:
            if vocab is None or term in vocab:
                tf[term] = tf.get(term, 0) + 1
        raw = {term: c * (math.log((1 + n) / (1 + df[term])) + 1) for term, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[key] = {term: (tf[term], v / norm) for term, v in raw.items()}
    return out


def _candidate_docs(base):
    c = _candidates(base)
    return {
        fid: brute_force.terms_of(brute_force.item_text(n, d))
        for fid, n, d in zip(c["funding_id"], c["funding_name"], c["funding_desc"])
    }


def test_candidate_vocabulary_and_tfidf(spark, base):
    t = Tables(spark, base)
    docs = _candidate_docs(base)
    total, dfc = {}, {}
    for terms in docs.values():
        for term in terms:
            total[term] = total.get(term, 0) + 1
        for term in set(terms):
            dfc[term] = dfc.get(term, 0) + 1
    want_vocab = sorted(total, key=lambda term: (-total[term], term))[:500]
    got = text_features.candidate_vocabulary(t).orderBy("rank").collect()
    assert [r.term for r in got] == want_vocab
    assert all(r.total_count == total[r.term] and r.doc_count == dfc[r.term] for r in got)

    want = _weights(docs, set(want_vocab))
    got_w = text_features.candidate_tfidf(t).collect()
    assert len(got_w) == sum(len(v) for v in want.values())
    for r in got_w:
        tf, w = want[r.funding_id][r.term]
        assert r.tf == tf
        assert r.weight == pytest.approx(w, abs=1e-12)


def test_funding_keywords(spark, base):
    t = Tables(spark, base)
    docs = _candidate_docs(base)
    total = {}
    for terms in docs.values():
        for term in terms:
            total[term] = total.get(term, 0) + 1
    vocab = set(sorted(total, key=lambda term: (-total[term], term))[:500])
    want = _weights(docs, vocab)
    got = text_features.funding_keywords(t).collect()
    by = {}
    for r in got:
        by.setdefault(r.funding_id, []).append(r)
    for fid, w in want.items():
        top = sorted(w.items(), key=lambda kv: (-round(kv[1][1], 9), kv[0]))[:5]
        rows = sorted(by.get(fid, []), key=lambda r: r.rank)
        assert [r.term for r in rows] == [term for term, _ in top]


def test_review_keywords(spark, base):
    t = Tables(spark, base)
    r = pd.read_parquet(os.path.join(base, "reviews.parquet")).drop_duplicates("review_id")
    docs = {}
    for pid, content in zip(r["product_id"], r["content"]):
        docs.setdefault(pid, []).extend(brute_force.terms_of(content))
    want = _weights(docs)
    got = text_features.review_keywords(t).collect()
    by = {}
    for row in got:
        by.setdefault(row.product_id, []).append(row)
    assert set(by) == {p for p, w in want.items() if w}
    for pid, w in want.items():
        top = sorted(w.items(), key=lambda kv: (-round(kv[1][1], 9), kv[0]))[:10]
        rows = sorted(by.get(pid, []), key=lambda x: x.rank)
        assert [x.term for x in rows] == [term for term, _ in top]
        for x, (_, (_, wv)) in zip(rows, top):
            assert x.weight == pytest.approx(wv, abs=1e-12)
