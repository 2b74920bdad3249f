"""PageRank of sentence graphs that are too large for one task, by repeated joins.

The scores are those of :mod:`.pagerank`, which ranks each graph in one task
and is faster for the usual small graphs.  Here a graph's (sentence, term)
entries stay spread over the cluster.  As there, the similarities are never
formed: a round carries the scores from the sentences to the terms and back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .pagerank import DAMPING, MAX_ROUNDS, TOLERANCE
from .tfidf import tfidf_weights


def _with_graph(rows: DataFrame, graphs: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """``rows`` with the columns of their graph, the rows of one graph dealt to ``parts`` tasks."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("pos"), F.lit(parts)).cast("int"))
    copies = graphs.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_part"]).drop("_part")


def rank_large_graphs(sentences: DataFrame, keys: Sequence[str], max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(keys, pos, score)``: the PageRank score of every sentence.

    ``sentences`` has the group ``keys``, ``pos`` (unique in its group) and
    ``terms`` (array<string>).  Rows with a NULL key are left out.  Each graph
    stops by itself, at the first round that changes its scores by less than
    ``1e-6`` a sentence in total.  Every round is stored in the shared
    checkpoint folder, so a lost executor repeats one round at most.
    """
    shared_dir(sentences.sparkSession)
    keys = list(keys)
    vertex = [*keys, "pos"]
    parts = sentences.sparkSession.sparkContext.defaultParallelism
    sentences = sentences.dropna(subset=keys)

    sizes = sentences.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_docs"))
    words = sentences.select(*vertex, F.explode("terms").alias("term")).groupBy(*vertex, "term").agg(F.count(F.lit(1)).alias("tf"))
    entries = tfidf_weights(words, sizes, keys, ["pos"]).select(*vertex, "term", "weight").checkpoint()

    def spread(values: DataFrame) -> DataFrame:
        """The product of the similarity matrix with ``values`` ``(keys, pos, value)``."""
        by_term = entries.join(values, vertex).groupBy(*keys, "term").agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
        return entries.join(by_term, [*keys, "term"]).groupBy(*vertex).agg(F.sum(F.col("weight") * F.col("value")).alias("received"))

    # A sentence's weights to all others, itself included, add up to ``out``; one without terms has no edges.
    degrees = spread(entries.select(*vertex).distinct().withColumn("value", F.lit(1.0))).withColumnRenamed("received", "out")
    start = _with_graph(sentences.select(*vertex), sizes.withColumnRenamed("n_docs", "n"), keys, parts)
    state = start.join(degrees, vertex, "left").select(
        *vertex, "n", "out", (F.lit(1.0) / F.col("n")).alias("score"), F.lit(1.0).alias("change")
    ).checkpoint()
    for _ in range(max_rounds):
        stuck = F.sum(F.when(F.col("out").isNull(), F.col("score")).otherwise(0.0))
        moving = state.groupBy(*keys).agg(stuck.alias("stuck"), F.sum("change").alias("total"), F.first("n").alias("size"))
        moving = moving.where(F.col("total") >= F.col("size") * TOLERANCE).select(*keys, "stuck").checkpoint()
        if moving.isEmpty():
            break
        active = _with_graph(state, moving, keys, parts)
        received = spread(active.where("out is not null").select(*vertex, (F.col("score") / F.col("out")).alias("value")))
        gained = F.coalesce("received", F.lit(0.0)) + F.col("stuck") / F.col("n")
        moved = active.join(received, vertex, "left").select(*vertex, (DAMPING * gained + (1 - DAMPING) / F.col("n")).alias("new"))
        score = F.coalesce("new", "score")
        state = state.join(moved, vertex, "left").select(
            *vertex, "n", "out", score.alias("score"), F.abs(score - F.col("score")).alias("change")
        ).checkpoint()
    return state.select(*vertex, "score")
