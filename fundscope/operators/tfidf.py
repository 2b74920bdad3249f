"""Term counts and TF-IDF as relational operators.

A corpus is a DataFrame of documents; the operators return long tables
``(group..., doc..., term, tf, weight)`` instead of matrices, so any number of
corpora (one per product, per review side, ...) is handled in one job and no
schema depends on the vocabulary.

Formulas: ``idf = ln((1 + N) / (1 + df)) + 1`` with ``N`` counting every
document of the corpus, also those without terms; weights are ``tf * idf``
divided by the document's Euclidean norm over the kept terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import terms as term_array


def term_counts(docs: DataFrame, key_cols: Sequence[str], text_col: str) -> DataFrame:
    """``(keys..., term, tf)``: occurrences of every term of every document (tf >= 1)."""
    keys = list(key_cols)
    return (
        docs.select(*keys, F.explode(term_array(text_col)).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf_weights(
    tf: DataFrame,
    n_docs: DataFrame,
    group_cols: Sequence[str],
    doc_cols: Sequence[str],
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """TF-IDF weights of ``tf`` rows ``(group..., doc..., term, tf)``.

    ``n_docs`` gives ``N`` per group as ``(group..., n_docs)``.  When
    ``vocabulary`` ``(group..., term)`` is given, only its terms are kept
    before document frequencies and norms are computed.
    """
    g = list(group_cols)
    d = list(doc_cols)
    if vocabulary is not None:
        tf = tf.join(vocabulary.select(*g, "term"), g + ["term"], "left_semi")
    df = tf.groupBy(*g, "term").agg(F.count(F.lit(1)).alias("df"))
    if g:
        df = df.join(n_docs, g, "inner")
    else:
        df = _with_scalar(df, n_docs)
    idf = df.select(
        *g,
        "term",
        "df",
        (F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )
    raw = tf.join(idf, g + ["term"], "inner").withColumn("raw", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(*g, *d).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, g + d, "inner").select(
        *g, *d, "term", "tf", "df", "idf", (F.col("raw") / F.col("norm")).alias("weight")
    )


def _with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row (broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "inner"
    ).drop("_one")


def capped_vocabulary(tf: DataFrame, max_terms: int) -> DataFrame:
    """The ``max_terms`` terms of highest total count, ties by term ascending.

    Returns ``(term, rank, total_count, doc_count)``; at most ``max_terms`` rows,
    so the result is safe to broadcast to every task.
    """
    totals = tf.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("total_count"), F.count(F.lit(1)).alias("doc_count")
    )
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = totals.orderBy(*order).limit(max_terms)
    return top.select(
        "term",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "total_count",
        "doc_count",
    )
