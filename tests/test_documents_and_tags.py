"""Corpus TextRank and tag-name conflicts against direct Python computations."""

import os
import unicodedata

import numpy as np
import pandas as pd

from fundscope.plans import checks, summaries
from fundscope.sources.tables import Tables

import brute_force
from build import tables

def _sentences(text):
    """Sentences by a scan over the characters: a piece ends at a newline, or at a space that follows '.', '!' or '?'."""
    pieces, piece, last = [], "", ""
    for char in text.strip():
        if char == "\n" or (char.isspace() and last and last in ".!?"):
            pieces.append(piece)
            piece = ""
        else:
            piece += char
        last = char
    return [p.strip() for p in [*pieces, piece] if len(p.strip()) > 5]


def test_document_textrank_matches_python(spark, sf0001):
    got = summaries.document_textrank(Tables(spark, sf0001)).collect()
    by = {}
    for r in got:
        by.setdefault(r.doc_id, []).append(r)
    docs = pd.read_parquet(os.path.join(sf0001, "documents.parquet"))
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        if text is None:
            assert doc_id not in by
            continue
        sents = _sentences(text)
        rows = sorted(by.get(doc_id, []), key=lambda r: r.rank)
        if len(sents) <= 3:
            assert [r.sentence for r in rows] == sents
            continue
        scores = brute_force.pagerank_dense(sents)
        order = sorted(range(len(sents)), key=lambda i: (-round(scores[i], 9), _Neg(sents[i]), i))[:3]
        assert [r.pos for r in rows] == order, doc_id
        assert np.allclose([r.score for r in rows], [scores[i] for i in order], atol=1e-9)


def test_documents_are_ranked_without_a_shuffle(spark, sf0001):
    plan = summaries.document_textrank(Tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_odd_documents(spark):
    texts = [None, "", "short", "One sentence here.", "A first one. A second one.\nA third one!", "?!?!?! ?!?!?!! ?!?!?!!! ?!?!?!!!!"]
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    got = summaries.document_textrank(tables(spark, documents=rows)).collect()
    assert [(r.doc_id, r.rank, r.pos) for r in sorted(got, key=lambda r: r[:2])] == [
        (3, 1, 0), (4, 1, 0), (4, 2, 1), (4, 3, 2), (5, 1, 3), (5, 2, 2), (5, 3, 1)
    ]
    assert [r.score is None for r in got] == [r.doc_id < 5 for r in got]


class _Neg:
    def __init__(self, s):
        self.s = s

    def __lt__(self, other):
        return self.s > other.s

    def __eq__(self, other):
        return self.s == other.s


def test_tag_name_conflicts_match_python(spark, sf001):
    tags = pd.read_parquet(os.path.join(sf001, "tags.parquet"))
    groups = {}
    for tid, name in zip(tags["tag_id"], tags["tag_name"]):
        if name is None:
            continue
        key = unicodedata.normalize("NFC", name).strip().lower()
        groups.setdefault(key, []).append((int(tid), name))
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.norm_name: list(zip(r.tag_ids, r.names)) for r in checks.tag_name_conflicts(Tables(spark, sf001)).collect()}
    assert got == want
