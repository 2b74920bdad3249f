"""Direct single-machine models of the ranking formulas, used to check the Spark jobs.

They read the Parquet files with pandas and follow the formulas literally:
one TF-IDF fit per user over that user's history rows and every candidate,
dense similarity matrices and plain PageRank loops.  They are slow and only
meant for small inputs.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import regex

ACTIVE = "진행중"
TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")


def terms_of(text) -> list[str]:
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return []
    return TERM.findall(text.lower())


def read(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _s(x):
    return "" if x is None or (isinstance(x, float) and math.isnan(x)) else x


def item_text(name, desc) -> str:
    return _s(name) + " " + _s(desc)[:4000]


def purchase_history(base: str) -> pd.DataFrame:
    p = read(base, "purchases").drop_duplicates("order_id")
    f = read(base, "fundings")
    ft = read(base, "funding_tags")
    tg = read(base, "tags")
    j = p.merge(f[["funding_id", "funding_name", "funding_desc"]], on="funding_id")
    j = j.merge(ft, on="funding_id").merge(tg, on="tag_id")
    j["tag_key"] = j["tag_name"].fillna("\0null")
    g = j.groupby(["user_id", "funding_id", "tag_key"], dropna=False).agg(
        qty=("qty", lambda s: s.sum(min_count=1)),
        funding_name=("funding_name", "first"),
        funding_desc=("funding_desc", "first"),
        tag_name=("tag_name", "first"),
    )
    return g.reset_index()


def candidates(base: str) -> pd.DataFrame:
    f = read(base, "fundings")
    s = read(base, "stores")
    return f[(f["status"] == ACTIVE) & f["store_id"].isin(s["store_id"])].copy()


def hybrid_scores(base: str, max_terms: int = 500) -> dict[int, dict[int, float]]:
    """Score of every (user, candidate) pair for users with history, by a per-user fit."""
    users = set(read(base, "users")["user_id"])
    ph = purchase_history(base)
    ph = ph[ph["user_id"].isin(users)]
    cand = candidates(base)
    f = read(base, "fundings")
    ft = read(base, "funding_tags")
    tg = read(base, "tags")
    active = set(f.loc[f["status"] == ACTIVE, "funding_id"])
    links = ft.merge(tg, on="tag_id")
    links = links[links["funding_id"].isin(active)]
    vocab_tags = set(links["tag_name"].dropna())
    cf = links.dropna(subset=["tag_name"]).groupby(["funding_id", "tag_name"]).size()
    c_tags: dict[int, dict[str, int]] = {}
    for (fid, tag), n in cf.items():
        c_tags.setdefault(fid, {})[tag] = int(n)
    cand_ids = list(cand["funding_id"])
    cand_terms = [terms_of(item_text(n, d)) for n, d in zip(cand["funding_name"], cand["funding_desc"])]
    out: dict[int, dict[int, float]] = {}
    for uid, rows in ph.groupby("user_id"):
        hist_terms = [terms_of(item_text(n, d)) for n, d in zip(rows["funding_name"], rows["funding_desc"])]
        docs = hist_terms + cand_terms
        total: dict[str, int] = {}
        for d in docs:
            for term in d:
                total[term] = total.get(term, 0) + 1
        vocab = sorted(total, key=lambda term: (-total[term], term))[:max_terms]
        if not vocab:
            continue
        index = {term: i for i, term in enumerate(vocab)}
        n = len(docs)
        mat = np.zeros((n, len(vocab)))
        for i, d in enumerate(docs):
            for term in d:
                if term in index:
                    mat[i, index[term]] += 1
        df = (mat > 0).sum(axis=0)
        idf = np.log((1 + n) / (1 + df)) + 1
        x = mat * idf
        norms = np.linalg.norm(x, axis=1)
        x = np.divide(x, norms[:, None], out=np.zeros_like(x), where=norms[:, None] > 0)
        p = x[: len(hist_terms)].mean(axis=0)
        xc = x[len(hist_terms) :]
        q: dict[str, float] = {}
        for tag, qty in zip(rows["tag_name"], rows["qty"]):
            if tag is None or (isinstance(tag, float) and math.isnan(tag)) or tag not in vocab_tags:
                continue
            q[tag] = q.get(tag, 0.0) + (0.0 if pd.isna(qty) else float(qty))
        qn2 = sum(v * v for v in q.values())
        scores = {}
        for j, fid in enumerate(cand_ids):
            cm = c_tags.get(fid, {})
            dot = sum(q.get(tag, 0.0) * v for tag, v in cm.items()) + float(p @ xc[j])
            cn2 = sum(v * v for v in cm.values()) + float(xc[j] @ xc[j])
            den = math.sqrt(qn2 + float(p @ p)) * math.sqrt(cn2)
            scores[fid] = dot / den if den > 0 else 0.0
        out[int(uid)] = scores
    return out


def top_k(scores: dict[int, float], k: int = 10) -> list[tuple[int, float]]:
    return sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:k]


def pagerank_dense(sentences: list[str]) -> np.ndarray:
    """PageRank scores of sentences from an explicit similarity matrix."""
    toks = [terms_of(s) for s in sentences]
    n = len(sentences)
    vocab = sorted({t for ts in toks for t in ts})
    index = {t: i for i, t in enumerate(vocab)}
    mat = np.zeros((n, max(len(vocab), 1)))
    for i, ts in enumerate(toks):
        for t in ts:
            mat[i, index[t]] += 1
    df = (mat > 0).sum(axis=0)
    idf = np.log((1 + n) / (1 + df)) + 1
    x = mat * idf
    norms = np.linalg.norm(x, axis=1)
    x = np.divide(x, norms[:, None], out=np.zeros_like(x), where=norms[:, None] > 0)
    w = x @ x.T
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(100):
        new = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                new += r[i] * w[i] / out[i]
            else:
                new += r[i] / n
        new = 0.85 * new + 0.15 / n
        err = np.abs(new - r).sum()
        r = new
        if err < n * 1e-6:
            break
    return r
