"""TextRank: sentence splitting, PageRank scores and the review summaries."""

import numpy as np
import pytest

from fundscope.operators import pagerank
from fundscope.operators.large_graphs import rank_large_graphs
from fundscope.plans import summaries

import brute_force
from build import tables, ts

# Worked example of TextRank over five short sentences.
FIVE = [
    "Great taste and fast delivery.",
    "Great taste overall.",
    "Fast delivery again.",
    "The box was plain.",
    "?!?!?!",
]


def test_worked_example_scores():
    scores = pagerank.score_terms([brute_force.terms_of(s) for s in FIVE])
    assert np.round(scores, 6).tolist() == [0.277964, 0.222464, 0.222464, 0.240964, 0.036145]


@pytest.mark.parametrize("seed", range(5))
def test_sparse_iteration_matches_dense_matrix(seed):
    rng = np.random.default_rng(seed)
    words = ["맛", "좋아요", "배송", "빨라요", "포장", "bad", "good", "again", "box"]
    sentences = [" ".join(rng.choice(words, size=rng.integers(1, 6))) for _ in range(rng.integers(4, 30))]
    fast = pagerank.score_terms([brute_force.terms_of(s) for s in sentences])
    slow = brute_force.pagerank_dense(sentences)
    assert fast == pytest.approx(slow, abs=1e-12)
    assert fast.sum() == pytest.approx(1.0)


def test_joins_give_the_scores_of_the_single_task_form(spark, monkeypatch):
    # The second graph moves on in every round; the others stop before.
    graphs = {1: ["", "?!"], 2: ["good taste", "good box", "box again plain", "", "taste 맛 배송 맛"], 3: ["fast", "fast"]}
    rows = [(g, p, brute_force.terms_of(s)) for g, texts in graphs.items() for p, s in enumerate(texts)]
    sentences = spark.createDataFrame([*rows, (None, 0, ["fast"])], "doc long, pos int, terms array<string>")
    monkeypatch.setattr(pagerank, "MAX_ROUNDS", 3)
    expected = {
        (g, p): score
        for g, texts in graphs.items()
        for p, score in enumerate(pagerank.score_terms([brute_force.terms_of(s) for s in texts]))
    }
    got = {(r.doc, r.pos): r.score for r in rank_large_graphs(sentences, ["doc"], max_rounds=3).collect()}
    assert got == pytest.approx(expected, abs=1e-12)


def _reviews(spark, rows):
    return tables(spark, reviews=rows)


def test_summary_messages_and_short_sides(spark):
    # Made-up reviews for the test.
    rows = [
        {"review_id": 1, "product_id": 1, "rating": 5.0, "content": "좋아요.", "created_at": ts("2025-01-01 00:00:00")},
        {"review_id": 2, "product_id": 2, "rating": 2.0, "content": "별로예요 정말로.", "created_at": ts("2025-01-01 00:00:00")},
    ]
    out = {r.product_id: r for r in summaries.review_summaries(_reviews(spark, rows)).collect()}
    assert out[1].positive == []
    assert out[1].negative == [summaries.NO_NEGATIVE]
    assert out[2].positive == [summaries.NO_POSITIVE]
    assert out[2].negative == ["별로예요 정말로."]


def test_review_without_closing_punctuation_runs_into_the_next(spark):
    rows = [
        {"review_id": 1, "product_id": 1, "rating": 5.0, "content": "맛도 좋아요.", "created_at": ts("2025-01-01 00:00:00")},
        {"review_id": 2, "product_id": 1, "rating": 5.0, "content": "배송이 빨라요", "created_at": ts("2025-01-02 00:00:00")},
    ]
    out = summaries.review_summaries(_reviews(spark, rows)).collect()[0]
    assert out.positive == ["배송이 빨라요 맛도 좋아요."]


def test_three_sentences_keep_their_order_and_null_created_is_newest(spark):
    rows = [
        {"review_id": 1, "product_id": 1, "rating": 4.0, "content": "Third one here.", "created_at": ts("2025-01-01 00:00:00")},
        {"review_id": 2, "product_id": 1, "rating": 4.0, "content": "Second one here.", "created_at": ts("2025-01-02 00:00:00")},
        {"review_id": 3, "product_id": 1, "rating": 4.0, "content": "First one here.", "created_at": None},
    ]
    tr = summaries.review_textrank(_reviews(spark, rows)).orderBy("rank").collect()
    assert [r.sentence for r in tr] == ["First one here.", "Second one here.", "Third one here."]
    assert all(r.score is None for r in tr)


def test_latest_window_counts_empty_reviews_and_copies_once(spark):
    rows = [
        {"review_id": i, "product_id": 1, "rating": 5.0, "content": f"review number {i}.", "created_at": ts("2025-01-01 00:00:00")}
        for i in range(1, 102)
    ]
    rows.append(dict(rows[-1]))  # a re-delivered copy of the newest review
    rows[-1]["content"] = None
    rows[-2]["content"] = None
    latest = summaries.latest_reviews(_reviews(spark, rows)).collect()
    assert len(latest) == 100
    assert sorted(r.rank for r in latest) == list(range(1, 101))
    assert min(r.review_id for r in latest) == 2
    texts = summaries.sentiment_texts(_reviews(spark, rows)).collect()
    assert texts[0].n_reviews == 99


def test_split_handles_no_break_space_and_separators(spark):
    rows = [{"review_id": 1, "product_id": 1, "rating": 5.0,
             "content": "첫 문장입니다. 둘째 문장이에요!\u00a0셋째 문장인가요?\u001c넷째 문장이에요\n다섯째 문장\n짧아",
             "created_at": ts("2025-01-01 00:00:00")}]
    s = summaries.review_sentences(_reviews(spark, rows)).orderBy("pos").collect()
    assert [r.sentence for r in s] == ["첫 문장입니다.", "둘째 문장이에요!", "셋째 문장인가요?", "넷째 문장이에요", "다섯째 문장"]


def test_similarity_rows_match_dense_products(spark):
    rows = [{"review_id": i, "product_id": 1, "rating": 5.0, "content": c, "created_at": ts(f"2025-01-0{i} 00:00:00")}
            for i, c in enumerate(FIVE, start=1)]
    sims = summaries.sentence_similarity(_reviews(spark, rows)).collect()
    sent = [r.sentence for r in summaries.review_sentences(_reviews(spark, rows)).orderBy("pos").collect()]
    toks = [brute_force.terms_of(s) for s in sent]
    vocab = sorted({t for ts_ in toks for t in ts_})
    x = np.zeros((len(sent), len(vocab)))
    for i, ts_ in enumerate(toks):
        for t in ts_:
            x[i, vocab.index(t)] += 1
    idf = np.log((1 + len(sent)) / (1 + (x > 0).sum(0))) + 1
    x = x * idf
    n = np.linalg.norm(x, axis=1)
    x = np.divide(x, n[:, None], out=np.zeros_like(x), where=n[:, None] > 0)
    w = x @ x.T
    want = {(i, j): w[i, j] for i in range(len(sent)) for j in range(len(sent)) if w[i, j] > 0}
    got = {(r.src_pos, r.dst_pos): r.sim for r in sims}
    assert set(got) == set(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(v, abs=1e-12)
