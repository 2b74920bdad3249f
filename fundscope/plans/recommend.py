"""Recommendations: hybrid tag-and-text cosine ranking for users with history, cold start for the rest.

The hybrid score fits TF-IDF on each user's own corpus — the user's history
rows followed by every candidate — so vocabulary, IDF and item vectors
differ per user.  Refitting per user is decomposed so that no user is paired
with the whole vocabulary:

* terms are counted once per funding (``funding_term_counts``);
* a user's corpus statistics are the candidate totals plus the user's own
  history totals;
* a user's 500-term vocabulary lies within the candidates' own top 500 and
  the user's history terms, so it is described by how deep it reaches into
  the shared candidate list plus the user's own kept terms (at most 500);
* item norms and dot products under the user's IDF are two matrix products
  per block of users and candidates (:mod:`..operators.cosine_topk`).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scores import as_of_literal, days_left, rank_key
from ..operators.bundles import stored
from ..operators.pagerank import partition_by_group
from ..operators.pruned_topk import promising_groups, score_promising, tag_groups
from ..operators.reasons import top_reasons
from ..operators.skew import split_join
from ..operators.text_profiles import profiles
from ..operators.tfidf import capped_vocabulary
from ..operators.topk import top_k_per_group
from ..session import shared_dir
from ..sources.tables import Tables
from .catalog import (
    active_candidates,
    candidate_ids,
    cold_start_top10,
    funding_tag_counts,
    image_lists,
    tag_lists,
    tag_matrix,
    tag_vocabulary,
    user_routing,
    user_tag_weights,
)
from .text_features import MAX_TERMS, candidate_term_counts, funding_term_counts

TOP_K = 10

# Purchased fundings of one user beyond which the user's texts are spread over many tasks.
LARGE_HISTORY = 50_000

RECORD_FIELDS = [
    ("product_id", "productId"),
    ("store_id", "storeId"),
    ("funding_type", "fundingType"),
    ("funding_name", "fundingName"),
    ("funding_desc", "fundingDesc"),
]
RECORD_TAIL = [
    ("sale_price", "salePrice"),
    ("target_qty", "targetQty"),
    ("max_qty", "maxQty"),
    ("current_qty", "currentQty"),
    ("per_qty", "perQty"),
    ("status", "status"),
]
RECORD_STORE = [
    ("store_name", "storeName"),
    ("price", "price"),
    ("avg_rating", "avgRating"),
    ("review_cnt", "reviewCnt"),
]


def _restrict_users(df: DataFrame, user_ids) -> DataFrame:
    if user_ids is None:
        return df
    if isinstance(user_ids, DataFrame):
        return df.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    return df.where(F.col("user_id").isin(list(user_ids)))


def _of_users(t: Tables, user_ids) -> Tables:
    """The tables with only the given users' orders, so that other users' history isn't read further."""
    return t if user_ids is None else t.replaced(purchases=_restrict_users(t.purchases, user_ids))


# ---------------------------------------------------------------- user corpora


def history_documents(t: Tables, user_ids=None) -> DataFrame:
    """``(user_id, funding_id, m)``: the fundings that each known user ordered, copies and cancelled orders included.

    A purchased funding appears once per distinct tag name in the history, so
    its text counts ``m`` times in the user's corpus and profile mean.
    """
    users = _restrict_users(t.users.select("user_id").distinct(), user_ids)
    bought = t.purchases.select("user_id", "funding_id").join(users, "user_id", "left_semi").distinct()
    times = funding_tag_counts(t).groupBy("funding_id").agg(F.count(F.lit(1)).alias("m"))
    return split_join(bought, times, "funding_id", "user_id", counted=t.purchases).select("user_id", "funding_id", "m")


def history_texts(counts: DataFrame, cstats: DataFrame) -> DataFrame:
    """``(funding_id, terms, tf, c_total, c_df)``: every funding's terms with their counts in the text and over the candidates.

    The four are lists of equal length; they are less than half as large as one list of structs.
    """
    numbers = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("tf", "c_total", "c_df")]
    lists = counts.join(cstats, "term", "left").groupBy("funding_id").agg(F.collect_list(F.struct("term", *numbers)).alias("z"))
    return lists.select("funding_id", F.col("z.term").alias("terms"), "z.tf", "z.c_total", "z.c_df")


def term_reach(counts: DataFrame, cstats: DataFrame, shared, max_terms: int) -> DataFrame:
    """``(funding_id, term, tf, min_rows)``: how many history rows a user needs for a term to matter.

    A vocabulary never reaches below the last shared term.  A user with ``n``
    history rows adds at most ``n`` times the term's highest count in one text
    to its candidate total, so with fewer than ``min_rows`` rows the term stays
    out of the user's vocabulary and profile.
    """
    if len(shared) < max_terms:
        return counts.withColumn("min_rows", F.lit(0).cast("bigint"))
    missing = F.lit(shared[-1][1]) - F.coalesce("c_total", F.lit(0))
    reach = (
        counts.groupBy("term")
        .agg(F.max("tf").alias("max_tf"))
        .join(cstats, "term", "left")
        .select("term", F.ceil(missing / F.col("max_tf")).alias("min_rows"))
    )
    return counts.join(reach, "term")


def history_term_counts(docs: DataFrame, row_counts: DataFrame, reach: DataFrame) -> DataFrame:
    """``(user_id, funding_id, m, term, tf)``: the terms of every history document that can enter its user's vocabulary.

    The join drops the other terms itself, before anything is written or
    shuffled again.  Nothing after it depends on its partitioning, so adaptive
    execution is free to split the fundings and users with very many orders.
    """
    d = docs.join(row_counts, "user_id")
    terms = reach.withColumnRenamed("funding_id", "text_id")
    near = (F.col("funding_id") == F.col("text_id")) & (F.col("m_total") >= F.col("min_rows"))
    return d.join(terms, near).select("user_id", "funding_id", "m", "term", "tf")


def shared_vocabulary(candidate_counts: DataFrame, max_terms: int = MAX_TERMS) -> list[tuple[str, int, int]]:
    """The candidates' own top terms as ``(term, total_count, doc_count)`` in rank order.

    At most ``max_terms`` rows reach the driver; they travel to the tasks
    inside the functions that need them.
    """
    rows = capped_vocabulary(candidate_counts, max_terms).orderBy("rank").collect()
    return [(r["term"], int(r["total_count"]), int(r["doc_count"])) for r in rows]


VOCAB_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("n_docs", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("s_terms", T.ArrayType(T.StringType())),
        T.StructField("s_idf", T.ArrayType(T.DoubleType())),
    ]
)


def _vocabulary_fn(shared: list[tuple[str, int, int]], n_candidates: int, max_terms: int):
    """Per-user vocabulary: merge the shared ranked list with the user's own term totals.

    Both lists are ordered by total count descending, then term; the first
    ``max_terms`` entries of the merge are the user's vocabulary.  Shared
    entries that are kept always form a prefix of the shared list, recorded
    as ``depth``; the user's own kept terms are listed with their IDF.
    """
    v_terms = [s[0] for s in shared]
    v_tot = [s[1] for s in shared]

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_n, out_depth, out_terms, out_idf = [], [], [], []
            m_totals = batch.column("m_total").to_pylist()
            terms_col = batch.column("own_terms").to_pylist()
            totals_col = batch.column("own_totals").to_pylist()
            dfs_col = batch.column("own_dfs").to_pylist()
            for m_total, o_terms, o_tot, o_df in zip(m_totals, terms_col, totals_col, dfs_col):
                n_docs = int(m_total) + n_candidates
                o_terms = o_terms or []
                own_set = set(o_terms)
                shared_iter = (
                    (-v_tot[j], v_terms[j], j, 0) for j in range(len(v_terms)) if v_terms[j] not in own_set
                )
                own_sorted = sorted(zip([-x for x in (o_tot or [])], o_terms, [-1] * len(o_terms), o_df or []))
                depth, kept = 0, 0
                s_terms, s_idf = [], []
                for _, term, j, df in heapq.merge(shared_iter, own_sorted):
                    if kept >= max_terms:
                        break
                    kept += 1
                    if j >= 0:
                        depth = j + 1
                    else:
                        s_terms.append(term)
                        s_idf.append(math.log((1.0 + n_docs) / (1.0 + df)) + 1.0)
                out_n.append(n_docs)
                out_depth.append(depth)
                out_terms.append(s_terms)
                out_idf.append(s_idf)
            yield pa.RecordBatch.from_pydict(
                {
                    "user_id": batch.column("user_id"),
                    "n_docs": out_n,
                    "depth": out_depth,
                    "s_terms": out_terms,
                    "s_idf": out_idf,
                },
                schema=VOCAB_ARROW,
            )

    return fn


VOCAB_ARROW = pa.schema(
    [
        pa.field("user_id", pa.int64()),
        pa.field("n_docs", pa.int64()),
        pa.field("depth", pa.int32()),
        pa.field("s_terms", pa.list_(pa.string())),
        pa.field("s_idf", pa.list_(pa.float64())),
    ]
)


def user_vocabularies(row_counts: DataFrame, hist_tf: DataFrame, cstats: DataFrame, shared, n_candidates: int,
                      max_terms: int = MAX_TERMS) -> DataFrame:
    """``(user_id, n_docs, depth, s_terms, s_idf)`` for every user with history documents.

    Each user's own terms enter with their totals over the user's corpus
    (candidate totals plus history totals).  Only the user's own top
    ``max_terms`` can be kept, so at most that many travel per user.
    """
    own = (
        hist_tf.groupBy("user_id", "term")
        .agg(F.sum(F.col("m") * F.col("tf")).alias("h_total"), F.sum("m").alias("h_df"))
        .join(cstats, "term", "left")
        .select(
            "user_id",
            "term",
            (F.coalesce("c_total", F.lit(0)) + F.col("h_total")).cast("bigint").alias("total"),
            (F.coalesce("c_df", F.lit(0)) + F.col("h_df")).cast("bigint").alias("df"),
        )
    )
    # Every shared term is in the user's merged list with a key at least its
    # shared key, so the user's cut never falls below the last shared term: an
    # own term ranked after it cannot enter the vocabulary and is dropped here.
    if len(shared) >= max_terms:
        last_term, last_total = shared[-1][0], shared[-1][1]
        own = own.where(
            (F.col("total") > F.lit(last_total))
            | ((F.col("total") == F.lit(last_total)) & (F.col("term") <= F.lit(last_term)))
        )
    own_top = top_k_per_group(own, ["user_id"], [F.col("total").desc(), F.col("term").asc()], max_terms)
    own_lists = own_top.groupBy("user_id").agg(
        F.collect_list("term").alias("own_terms"),
        F.collect_list("total").alias("own_totals"),
        F.collect_list("df").alias("own_dfs"),
    )
    base = row_counts.join(own_lists, "user_id", "left").select(
        "user_id", "m_total", "own_terms", "own_totals", "own_dfs"
    )
    return partition_by_group(base, ["user_id"]).mapInArrow(
        _vocabulary_fn(shared, n_candidates, max_terms), VOCAB_SCHEMA
    )


def text_profiles(vocab: DataFrame, hist_tf: DataFrame, n_candidates: int) -> DataFrame:
    """``(user_id, term, idf, weight)``: each user's mean unit-length TF-IDF vector over history rows.

    History documents are normalised over the user's vocabulary; the mean
    counts each document ``m`` times and divides by the user's row count,
    which is the user's document count less the candidates.
    """
    s = vocab.select(
        "user_id",
        (F.col("n_docs") - F.lit(n_candidates)).alias("m_total"),
        F.explode(F.arrays_zip("s_terms", "s_idf")).alias("z"),
    ).select("user_id", "m_total", F.col("z.s_terms").alias("term"), F.col("z.s_idf").alias("idf"))
    w = hist_tf.join(s, ["user_id", "term"], "inner").withColumn("w", F.col("tf") * F.col("idf"))
    doc = Window.partitionBy("user_id", "funding_id")
    w = w.withColumn("norm", F.sqrt(F.sum(F.col("w") * F.col("w")).over(doc)))
    return w.groupBy("user_id", "term", "idf", "m_total").agg(
        (F.sum(F.col("m") * F.col("w") / F.col("norm")) / F.first("m_total")).alias("weight")
    ).select("user_id", "term", "idf", "weight")


def tag_profiles(t: Tables) -> DataFrame:
    """``(user_id, q_tags, q_vals, q_norm2)``: purchased quantity per tag name of active fundings."""
    vocab = tag_vocabulary(t).select("tag_name")
    q = user_tag_weights(t).join(vocab, "tag_name", "left_semi")
    return q.groupBy("user_id").agg(
        F.collect_list("tag_name").alias("q_tags"),
        F.collect_list(F.col("qty").cast("double")).alias("q_vals"),
        F.sum((F.col("qty") * F.col("qty")).cast("double")).alias("q_norm2"),
    )


def candidate_features(t: Tables, candidate_counts: DataFrame) -> DataFrame:
    """``(funding_id, terms, tfs, tags, tag_ns, c_norm2)`` of every recommendable funding."""
    ids = candidate_ids(t)
    terms = candidate_counts.groupBy("funding_id").agg(
        F.collect_list("term").alias("terms"), F.collect_list(F.col("tf").cast("double")).alias("tfs")
    )
    tags = (
        tag_matrix(t)
        .join(ids, "funding_id", "left_semi")
        .groupBy("funding_id")
        .agg(
            F.collect_list("tag_name").alias("tags"),
            F.collect_list(F.col("n").cast("double")).alias("tag_ns"),
            F.sum((F.col("n") * F.col("n")).cast("double")).alias("c_norm2"),
        )
    )
    return ids.join(terms, "funding_id", "left").join(tags, "funding_id", "left").select(
        "funding_id",
        "terms",
        "tfs",
        "tags",
        "tag_ns",
        F.coalesce("c_norm2", F.lit(0.0)).alias("c_norm2"),
    )


def large_profiles(docs: DataFrame, counts: DataFrame, cstats: DataFrame, shared, n_candidates: int, max_terms: int) -> DataFrame:
    """The profiles of :mod:`..operators.text_profiles`, for users with too many purchases for one task."""
    row_counts = docs.groupBy("user_id").agg(F.sum("m").cast("bigint").alias("m_total"))
    hist_tf = history_term_counts(docs, row_counts, term_reach(counts, cstats, shared, max_terms)).checkpoint()
    vocab = user_vocabularies(row_counts, hist_tf, cstats, shared, n_candidates, max_terms).checkpoint()
    lists = text_profiles(vocab, hist_tf, n_candidates).groupBy("user_id").agg(
        *(F.collect_list(c).alias(name) for c, name in (("term", "s_terms"), ("idf", "s_idf"), ("weight", "weights")))
    )
    empty = (F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (
        ("s_terms", "array<string>"), ("s_idf", "array<double>"), ("weights", "array<double>")))
    return vocab.select("user_id", "n_docs", "depth").join(lists, "user_id", "left").select("user_id", "n_docs", "depth", *empty)


def hybrid_inputs(t: Tables, user_ids=None, max_terms: int = MAX_TERMS, tags: DataFrame | None = None):
    """User profiles, candidate features, the shared vocabulary and the number of candidates of one hybrid run.

    With ``tags``, the profiles have the columns of :func:`tag_profiles`, too.
    """
    t = _of_users(t, user_ids)
    shared_dir(t.spark)
    # Every text is tokenised once; the counts feed all steps below.
    counts = funding_term_counts(t).checkpoint()
    candidate_counts = candidate_term_counts(t, counts).checkpoint()
    cstats = candidate_counts.groupBy("term").agg(F.sum("tf").alias("c_total"), F.count(F.lit(1)).alias("c_df"))
    shared = shared_vocabulary(candidate_counts, max_terms)
    n_candidates = candidate_ids(t).count()
    docs = history_documents(t, user_ids).checkpoint()
    large = docs.groupBy("user_id").count().where(F.col("count") > LARGE_HISTORY).select("user_id").checkpoint()
    found = profiles(
        docs.join(large, "user_id", "left_anti"), history_texts(counts, cstats), shared, n_candidates, max_terms, tags
    )
    if not large.isEmpty():
        others = large_profiles(docs.join(large, "user_id", "left_semi"), counts, cstats, shared, n_candidates, max_terms)
        found = found.unionByName(others if tags is None else others.join(tags, "user_id", "left"))
    # Users whose vocabulary is empty get no hybrid rows.
    found = found.where((F.col("depth") > 0) | (F.size("s_terms") > 0))
    return found, candidate_features(t, candidate_counts), shared, n_candidates


def hybrid_users(t: Tables, user_ids=None, max_terms: int = MAX_TERMS):
    """The users to score with both halves of their profiles, and the rest of :func:`hybrid_inputs`."""
    found, cands, shared, n_candidates = hybrid_inputs(t, user_ids, max_terms, tag_profiles(_of_users(t, user_ids)))
    users = found.withColumn("q_norm2", F.coalesce("q_norm2", F.lit(0.0)))
    # The profiles (one row per user) are written once to the shared checkpoint
    # folder: the history joins behind them run a single time, and a lost
    # executor during scoring re-reads them instead of recomputing them.
    return stored(users), cands.checkpoint(), shared, n_candidates


def best_candidates(users: DataFrame, cands: DataFrame, shared, n_candidates: int, k: int, most: int | None = None) -> DataFrame:
    """``(user_id, rank, funding_id, score)``: the ``k`` closest candidates of users from :func:`hybrid_users`."""
    n_users = users.count()
    terms, document_counts = [s[0] for s in shared], [s[2] for s in shared]
    groups, members = tag_groups(cands)
    promising = promising_groups(users, groups, n_users, k, most).checkpoint()
    pairs = score_promising(users, members, promising, terms, document_counts, n_users, n_candidates, k)
    top = top_k_per_group(pairs, ["user_id"], [rank_key(F.col("score")).desc(), F.col("funding_id").asc()], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "funding_id", "score")


def hybrid_top10(t: Tables, user_ids=None, k: int = TOP_K, max_terms: int = MAX_TERMS, most: int | None = None) -> DataFrame:
    """For each known user with tagged history and a non-empty vocabulary, the ``k`` closest candidates.

    Only candidates whose tags may bring them among the user's best are scored.
    With ``most``, about that many are scored per user, and a few results may be missed.
    """
    return best_candidates(*hybrid_users(t, user_ids, max_terms), k, most)


def recommendation_reasons(t: Tables, user_ids=None, k: int = TOP_K, reasons: int = 3) -> DataFrame:
    """Up to ``reasons`` tags and terms that add most to the score of each row of :func:`hybrid_top10`."""
    users, cands, shared, n_candidates = hybrid_users(t, user_ids)
    pairs = best_candidates(users, cands, shared, n_candidates, k).select("user_id", "funding_id").checkpoint()
    return top_reasons(pairs, users, cands, [s[0] for s in shared], [s[2] for s in shared], users.count(), reasons)


def user_text_profiles(t: Tables, user_ids=None, max_terms: int = MAX_TERMS) -> DataFrame:
    """``(user_id, term, weight)``: each warm user's mean TF-IDF vector fitted with the candidates."""
    found = hybrid_inputs(t, user_ids, max_terms)[0]
    return found.select("user_id", F.explode(F.arrays_zip("s_terms", "weights")).alias("z")).select(
        "user_id", F.col("z.s_terms").alias("term"), F.col("z.weights").alias("weight")
    )


# ---------------------------------------------------------------- records


def _date(c: str):
    return F.date_format(F.col(c), "yyyy-MM-dd")


def candidate_records(t: Tables) -> DataFrame:
    """Every recommendable funding as a camelCase record with its tag list and images."""
    cand = active_candidates(t)
    tags = tag_lists(t)
    images = image_lists(t)
    j = cand.join(tags, "funding_id", "left").join(images, "funding_id", "left")
    return j.select(
        F.col("funding_id").alias("fundingId"),
        *[F.col(a).alias(b) for a, b in RECORD_FIELDS],
        _date("start_date").alias("startDate"),
        _date("end_date").alias("endDate"),
        *[F.col(a).alias(b) for a, b in RECORD_TAIL],
        _date("created_at").alias("createdAt"),
        *[F.col(a).alias(b) for a, b in RECORD_STORE],
        F.coalesce("tag_list", F.array().cast("array<string>")).alias("tagList"),
        F.coalesce("images", F.array().cast("array<struct<imageUrl:string>>")).alias("images"),
    )


RECORD_COLUMNS = [
    "userId",
    "rank",
    "fundingId",
    "productId",
    "storeId",
    "fundingType",
    "fundingName",
    "fundingDesc",
    "startDate",
    "endDate",
    "salePrice",
    "targetQty",
    "maxQty",
    "currentQty",
    "perQty",
    "status",
    "createdAt",
    "storeName",
    "price",
    "avgRating",
    "reviewCnt",
    "score",
    "tagList",
    "images",
]


def cold_users(t: Tables, user_ids=None) -> DataFrame:
    """Known users without purchase history."""
    routing = _restrict_users(user_routing(_of_users(t, user_ids)), user_ids)
    return routing.where(F.col("route") == "cold").select("user_id")


def _for_each(users: DataFrame, top: DataFrame, k: int) -> DataFrame:
    """Give every user the rows of one ranked list; it has at most ``k`` rows, so it is broadcast."""
    ranks = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    return ranks.join(F.broadcast(top), "rank")


def ranked_recommendations(t: Tables, as_of=None, user_ids=None, k: int = TOP_K) -> DataFrame:
    """``(user_id, rank, funding_id, score)``: hybrid rows for warm users, the cold list for cold ones."""
    cold_list = cold_start_top10(t, as_of, k).select("rank", "funding_id", "score")
    cold = _for_each(cold_users(t, user_ids), cold_list, k)
    return hybrid_top10(t, user_ids, k).unionByName(cold)


def _with_records(t: Tables, ranked: DataFrame) -> DataFrame:
    records = candidate_records(t)
    return ranked.join(records, ranked["funding_id"] == records["fundingId"]).drop("funding_id")


def _record_rows(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("user_id", "userId").select(RECORD_COLUMNS)


def cold_recommendations(t: Tables, users: DataFrame, as_of=None, k: int = TOP_K) -> DataFrame:
    """Full records of the cold-start list for each of ``users``; the records are looked up once, not per user."""
    top = _with_records(t, cold_start_top10(t, as_of, k).select("rank", "funding_id", "score"))
    return _record_rows(_for_each(users, top, k))


def recommendations(t: Tables, as_of=None, user_ids=None, k: int = TOP_K) -> DataFrame:
    """Up to ``k`` full recommendation records per user."""
    warm = _record_rows(_with_records(t, hybrid_top10(t, user_ids, k)))
    return warm.unionByName(cold_recommendations(t, cold_users(t, user_ids), as_of, k))


def users_to_refresh(t: Tables, previous_as_of, as_of) -> DataFrame:
    """Users whose recommendations can differ between two moments over the same tables.

    Only the cold-start list depends on the time, through the days left of its
    candidates.  If any of these differs, all cold users are due, else nobody.
    """
    before, now = (days_left("end_date", as_of_literal(m)) for m in (previous_as_of, as_of))
    moved = active_candidates(t).where(~before.eqNullSafe(now)).select(F.lit(1).alias("moved")).limit(1)
    return cold_users(t).withColumn("moved", F.lit(1)).join(F.broadcast(moved), "moved", "left_semi").drop("moved")


def recommendation_backtest(t: Tables, cutoff, k: int = TOP_K) -> DataFrame:
    """How well lists made from the data before ``cutoff`` foretell what users order from then on.

    One row per known user who later ordered a recommendable funding: the
    route, the length of the list, the fundings ordered, how many of them the
    list had, and the best rank among those (NULL without any).
    """
    moment = as_of_literal(cutoff)
    past = t.replaced(
        purchases=t.purchases.where(F.col("ordered_at") < moment),
        reviews=t.reviews.where(F.col("created_at") < moment),
    )
    later = (
        t.purchases.where(F.col("ordered_at") >= moment)
        .select("user_id", "funding_id")
        .distinct()
        .join(candidate_ids(t), "funding_id", "left_semi")
        .join(t.users, "user_id", "left_semi")
    )
    shared_dir(t.spark)
    later = later.checkpoint()
    buyers = later.select("user_id").distinct()
    ranked = ranked_recommendations(past, cutoff, buyers, k).select("user_id", "funding_id", "rank").checkpoint()
    hits = (
        later.join(ranked, ["user_id", "funding_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("bought"),
            F.count("rank").alias("hits"),
            F.min("rank").cast("int").alias("best_rank"),
        )
    )
    lengths = ranked.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommended"))
    return (
        hits.join(user_routing(past), "user_id")
        .join(lengths, "user_id", "left")
        .select(
            "user_id", "route", F.coalesce("recommended", F.lit(0).cast("bigint")).alias("recommended"),
            "bought", "hits", "best_rank",
        )
    )


def recommendation_coverage(t: Tables, as_of=None, k: int = TOP_K) -> DataFrame:
    """Per recommended funding: users whose top ``k`` include it, its best rank, and whether it is on the cold list."""
    ranked = ranked_recommendations(t, as_of, None, k)
    cold = cold_start_top10(t, as_of, k).select(F.col("funding_id"), F.lit(True).alias("in_cold"))
    per_funding = ranked.groupBy("funding_id").agg(
        F.count(F.lit(1)).alias("users"), F.min("rank").cast("int").alias("best_rank")
    )
    return per_funding.join(F.broadcast(cold), "funding_id", "left").select(
        F.col("funding_id").alias("fundingId"),
        "users",
        "best_rank",
        F.coalesce("in_cold", F.lit(False)).alias("in_cold_list"),
    )
