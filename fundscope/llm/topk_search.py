"""Exact top-k search by inner product with cover trees over queries and data.

Both sides are cut into blocks.  For each pair of blocks, a task indexes the
queries and the data in a cover tree each and walks both together.  The
covering radii bound every score between two nodes; pairs of nodes whose bound
lies below the worst k-th score of all queries in the group are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import matrix

SHRINK = 1.3  # covering radii fall by this factor from level to level
LEAF = 128


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))

    def pack(self) -> Node:
        self.centres = np.stack([c.centre for c in self.children])
        self.radii = np.array([c.radius for c in self.children])
        self.norms = np.array([c.norm for c in self.children])
        return self


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, scale: float = np.inf) -> Node:
    """Each node's first row is its centre and stays a centre below; siblings' centres are more than ``scale`` apart."""
    rows = np.arange(len(points)) if rows is None else rows
    distance = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    node = Node(rows, points[rows[0]], float(distance.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    scale = min(scale, node.radius) / SHRINK
    while len(rows):
        near = np.linalg.norm(points[rows] - points[rows[0]], axis=1) <= scale
        near[0] = True
        node.children.append(cover_tree(points, rows[near], scale))
        rows = rows[~near]
    return node.pack()


def reach(bound: float) -> float:
    """A bound that rounding cannot have made too low."""
    return bound + 1e-12 * abs(bound) + 1e-6


class Search:
    """The best ``k`` scores of every query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def worst(self, node: Node) -> float:
        return self.scores[node.rows, -1].min()

    def offer(self, rows: np.ndarray, found: np.ndarray) -> None:
        ids = np.broadcast_to(self.data_ids[found], (len(rows), len(found)))
        scores = self.queries[rows] @ self.data[found].T
        scores = np.where(ids == self.query_ids[rows, None], -np.inf, scores)
        useful = scores.max(axis=1) >= self.scores[rows, -1]
        rows = rows[useful]
        scores = np.hstack([self.scores[rows], scores[useful]])
        ids = np.hstack([self.ids[rows], ids[useful]])
        by_id = np.argsort(ids, axis=1)
        scores, ids = np.take_along_axis(scores, by_id, 1), np.take_along_axis(ids, by_id, 1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def visit(self, group: Node, node: Node) -> None:
        if node.children:
            bounds = node.centres @ group.centre + group.radius * node.norms + node.radii * (group.norm + group.radius)
            for i in np.argsort(-bounds):
                if reach(bounds[i]) < self.worst(group):
                    break
                self.visit(group, node.children[i])
        elif group.children:
            bounds = group.centres @ node.centre + node.radius * group.norms + group.radii * (node.norm + node.radius)
            open_ = [c.rows for c, b in zip(group.children, bounds) if reach(b) >= self.worst(c)]
            if open_:
                self.offer(np.concatenate(open_), node.rows)
        else:
            self.offer(group.rows, node.rows)


def top_scores(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    data_block: int = 8192,
    query_block: int = 1024,
) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's ``k`` highest integer inner products with all other rows.

    Components become ``floor(scale * x)`` first.  Ties go to the smaller id.
    Vectors that are NULL, empty or hold NULL or non-finite components take no
    part; shorter ones are filled up with zeros.  Queries with fewer than ``k``
    others get them all.  Ids are unique whole numbers.  Products stay below 2**53.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & sound).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        is_query.alias("is_query"),
    )
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_data, n_query = -(-total // data_block) or 1, -(-queries // query_block) or 1
    place = F.xxhash64("id")
    # Data rows meet every block of queries, queries every block of data.
    data = rows.select(
        "id", "v", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(n_query - 1))).alias("q"),
        F.pmod(place, F.lit(n_data)).cast("int").alias("d"),
    )
    asks = rows.where("is_query").select(
        "id", "v", F.lit(True).alias("asks"), F.pmod(place, F.lit(n_query)).cast("int").alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(n_data - 1))).alias("d"),
    )
    schema = "query_id long, id long, score long"

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
        points = matrix(table.column("v"))
        found = Search(points[asks], ids[asks], points[~asks], ids[~asks], k)
        if asks.any() and not asks.all():
            found.visit(cover_tree(found.queries), cover_tree(found.data))
        real = found.scores > -np.inf
        owner = np.broadcast_to(found.query_ids[:, None], real.shape)[real]
        return pa.table({"query_id": owner, "id": found.ids[real], "score": found.scores[real].astype(np.int64)})

    best = data.unionByName(asks).groupBy("q", "d").applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
