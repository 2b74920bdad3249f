"""TextRank over many small texts at once: TF-IDF sentence vectors and weighted PageRank.

Each group (a product's positive reviews, a document, ...) is one graph whose
vertices are its sentences and whose edge weights are the cosine similarities
of their TF-IDF vectors, self-loops included.  Spark splits the texts and
extracts the terms; one grouped Arrow call per group runs the iteration in
NumPy.  The similarity matrix is never formed: with ``X`` the row-normalised
sentence-by-term matrix, ``W = X Xᵀ``, so every product with ``W`` is two
sparse products with ``X`` and a round costs time proportional to the
number of (sentence, term) entries, not to the square of the sentence count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# PageRank settings: damping factor, tolerance per vertex and round limit.
DAMPING = 0.85
TOLERANCE = 1e-6
MAX_ROUNDS = 100

# Sentences kept per group; a group of at most this many is returned whole.
TOP_SENTENCES = 3

SCORE_DECIMALS = 9


def sentence_matrix(terms: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Row-normalised TF-IDF entries ``(row, col, weight)`` of one group's ``n`` sentences.

    ``terms`` is a list array with one list of terms per sentence.
    ``idf = ln((1 + n) / (1 + df)) + 1``; a sentence without terms has no entries.
    """
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    flat = pc.list_flatten(terms)
    if len(flat) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), 0
    rows = pc.list_parent_indices(terms).to_numpy().astype(np.int64)
    enc = pc.dictionary_encode(flat)
    cols = enc.indices.to_numpy().astype(np.int64)
    m = len(enc.dictionary)
    uniq, tf = np.unique(rows * m + cols, return_counts=True)
    r = uniq // m
    c = uniq % m
    df = np.bincount(c, minlength=m)
    idf = np.log((1.0 + n) / (1.0 + df)) + 1.0
    w = tf * idf[c]
    norm = np.sqrt(np.bincount(r, weights=w * w, minlength=n))
    w = w / norm[r]
    return r, c, w, m


def pagerank_scores(n: int, r: np.ndarray, c: np.ndarray, w: np.ndarray, m: int) -> np.ndarray:
    """Weighted PageRank over ``W = X Xᵀ``; vertices without edges spread their score evenly.

    Stops at the first round whose total absolute change is below ``n * 1e-6``.
    """
    if n == 0:
        return np.zeros(0)
    col_sum = np.bincount(c, weights=w, minlength=m)
    out = np.bincount(r, weights=w * col_sum[c], minlength=n)
    has_out = out > 0
    inv_out = np.zeros(n)
    inv_out[has_out] = 1.0 / out[has_out]
    x = np.full(n, 1.0 / n)
    for _ in range(MAX_ROUNDS):
        v = x * inv_out
        y = np.bincount(c, weights=w * v[r], minlength=m)
        z = np.bincount(r, weights=w * y[c], minlength=n)
        dangling = x[~has_out].sum()
        new = DAMPING * (z + dangling / n) + (1.0 - DAMPING) / n
        err = np.abs(new - x).sum()
        x = new
        if err < n * TOLERANCE:
            break
    return x


def score_terms(terms: Sequence[Sequence[str]]) -> np.ndarray:
    """PageRank scores of sentences given as lists of terms."""
    arr = pa.array([list(t) for t in terms], type=pa.list_(pa.string()))
    r, c, w, m = sentence_matrix(arr, len(terms))
    return pagerank_scores(len(terms), r, c, w, m)


def best_sentences(sentences: pa.Array, terms: pa.Array, k: int) -> tuple[pa.Array, pa.Array]:
    """Places and scores of a group's ``k`` best sentences; all of them in order, with NULL scores, when at most ``k``.

    Best first by score rounded to nine decimals, then sentence descending, then place.
    """
    n = len(sentences)
    places = pa.array(np.arange(n, dtype=np.int32))
    if n <= k:
        return places, pa.nulls(n, pa.float64())
    score = pa.array(pagerank_scores(n, *sentence_matrix(terms, n)))
    key = pc.round(score, SCORE_DECIMALS, round_mode="half_up")
    best = pc.sort_indices(
        pa.table({"key": key, "sentence": sentences, "place": places}),
        sort_keys=[("key", "descending"), ("sentence", "descending"), ("place", "ascending")],
    ).slice(0, k)
    return pc.take(places, best), pc.take(score, best)


_ARROW_TYPES = {
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.DoubleType: pa.float64(),
    T.StringType: pa.string(),
    T.BooleanType: pa.bool_(),
}


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW_TYPES[type(f.dataType)]) for f in schema.fields])


def _repeat(scalar: pa.Scalar, n: int) -> pa.Array:
    return pa.array([scalar.as_py()] * n, type=scalar.type)


def partition_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by the group keys into a fixed number of tasks.

    An explicit count keeps adaptive execution from merging the shuffle into
    a few partitions, which would leave the Python work on a few cores.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def rank_sentences(
    sentences: DataFrame, keys: Sequence[str], k: int | None = TOP_SENTENCES, min_sentences: int = 0
) -> DataFrame:
    """Score the sentences of every group by PageRank.

    ``sentences`` has the group ``keys`` plus ``pos`` (int), ``sentence`` and
    ``terms`` (array<string>).  With ``k`` set, returns the ``k`` best per
    group as ``(keys, rank, pos, sentence, score)``, ranked by score rounded
    to nine decimals, then sentence descending, then position; a group of at
    most ``k`` sentences is returned whole in its own order with NULL scores.
    With ``k=None`` every sentence of groups with more than ``min_sentences``
    sentences gets its score as ``(keys, pos, sentence, score)``.
    """
    keys = list(keys)
    fields = [sentences.schema[key] for key in keys]
    if k is not None:
        fields.append(T.StructField("rank", T.IntegerType()))
    fields += [
        T.StructField("pos", T.IntegerType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
    schema = T.StructType(fields)
    arrow_schema = _arrow_schema(schema)

    def fn(tbl: pa.Table) -> pa.Table:
        n = tbl.num_rows
        if k is None and n <= min_sentences:
            return arrow_schema.empty_table()
        tbl = tbl.sort_by([("pos", "ascending")])
        pos = tbl.column("pos").combine_chunks()
        sent = tbl.column("sentence").combine_chunks()
        cols: dict[str, pa.Array] = {}
        if k is None:
            r, c, w, m = sentence_matrix(tbl.column("terms"), n)
            cols["pos"] = pos
            cols["sentence"] = sent
            cols["score"] = pa.array(pagerank_scores(n, r, c, w, m))
        else:
            best, score = best_sentences(sent, tbl.column("terms"), k)
            cols["rank"] = pa.array(np.arange(1, len(best) + 1, dtype=np.int32))
            cols["pos"] = pc.take(pos, best)
            cols["sentence"] = pc.take(sent, best)
            cols["score"] = score
        n_out = len(cols["pos"])
        out = {key: _repeat(tbl.column(key)[0], n_out) for key in keys}
        out.update(cols)
        return pa.table(out, schema=arrow_schema)

    src = partition_by_group(sentences.select(*keys, "pos", "sentence", "terms"), keys)
    return src.groupBy(*keys).applyInArrow(fn, schema)


def rank_texts(texts: DataFrame, key: str, k: int = TOP_SENTENCES) -> DataFrame:
    """The ``k`` best sentences of every row as ``(key, rank, pos, sentence, score)``, without a shuffle.

    ``texts`` has one row per text: its ``key``, ``sentences`` (array<string>)
    and ``terms`` (one array per sentence).  A text's graph lies in its own
    row, so rows are ranked where they are read.  Choice and order are those of
    :func:`rank_sentences`; a row without sentences gives nothing.
    """
    schema = T.StructType(
        [
            texts.schema[key],
            T.StructField("rank", T.IntegerType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("sentence", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ranks, places, kept, scores = [], [], [], [], []
            for row, (sentences, terms) in enumerate(zip(batch.column("sentences"), batch.column("terms"))):
                if not sentences.is_valid or len(sentences) == 0:
                    continue
                best, score = best_sentences(sentences.values, terms.values, k)
                rows += [row] * len(best)
                ranks += range(1, len(best) + 1)
                places += best.to_pylist()
                kept += pc.take(sentences.values, best).to_pylist()
                scores += score.to_pylist()
            columns = [pc.take(batch.column(key), pa.array(rows, pa.int64())), ranks, places, kept, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    return texts.select(key, "sentences", "terms").mapInArrow(run, schema)


def similarity_pairs(sentences: DataFrame, keys: Sequence[str], min_sentences: int = TOP_SENTENCES) -> DataFrame:
    """Non-zero cosine similarities ``(keys..., src_pos, dst_pos, sim)`` within every group.

    Only groups with more than ``min_sentences`` sentences are compared.  The
    products are taken per group from its TF-IDF entries, so the work per
    group is bounded by the group's own text.
    """
    keys = list(keys)
    fields = [sentences.schema[key] for key in keys] + [
        T.StructField("src_pos", T.IntegerType()),
        T.StructField("dst_pos", T.IntegerType()),
        T.StructField("sim", T.DoubleType()),
    ]
    schema = T.StructType(fields)
    arrow_schema = _arrow_schema(schema)

    def fn(tbl: pa.Table) -> pa.Table:
        n = tbl.num_rows
        if n <= min_sentences:
            return arrow_schema.empty_table()
        tbl = tbl.sort_by([("pos", "ascending")])
        r, c, w, m = sentence_matrix(tbl.column("terms"), n)
        x = np.zeros((n, max(m, 1)))
        x[r, c] = w
        sim = x @ x.T
        src, dst = np.nonzero(sim > 0)
        pos = tbl.column("pos").to_numpy().astype(np.int32)
        out = {key: _repeat(tbl.column(key)[0], len(src)) for key in keys}
        out.update(
            {"src_pos": pa.array(pos[src]), "dst_pos": pa.array(pos[dst]), "sim": pa.array(sim[src, dst])}
        )
        return pa.table(out, schema=arrow_schema)

    src = partition_by_group(sentences.select(*keys, "pos", "terms"), keys)
    return src.groupBy(*keys).applyInArrow(fn, schema)
