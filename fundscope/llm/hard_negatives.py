"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

The angle between two vectors lies between the difference and the sum of their
angles to any third direction.  So the angles to a few reference directions,
stored with every row, give an interval for each cosine and, times the norms,
for each score.  Only rows whose interval meets the window of wanted scores are
scored.  Rows are kept in blocks of similar direction, and whole blocks are
skipped by the same rule before any row is moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import list_array, map_batches, saved
from .vectors import matrix, usable, whole

REFERENCES = 8
BLOCK = 8192  # rows of a block
GROUP = 512  # anchors that visit blocks together
SLACK = 1e-7  # more than rounding can move an angle


def stored_angles(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``norm``, their ``angles`` to the reference directions and the ``nearest`` of those.

    The references are a few of the rows themselves, the same ones on every run.
    """
    picked = rows.where(F.exists("v", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("v").collect()
    width = max((len(r["v"]) for r in picked), default=1)
    references = np.zeros((max(1, len(picked)), width))
    for n, row in enumerate(picked):
        references[n, : len(row["v"])] = row["v"]
    references /= np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1e-300)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = matrix(batch.column("v"))
        norms = np.linalg.norm(points, axis=1)
        common = min(points.shape[1], width)
        cosines = points[:, :common] @ references[:, :common].T / np.maximum(norms, 1e-300)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1))
        found = [pa.array(norms), list_array(list(angles), pa.float64()), pa.array(angles.argmin(axis=1), pa.int64())]
        return pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "norm", "angles", "nearest"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, measure, f"{columns}, norm double, angles array<double>, nearest long")


def in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` cut into blocks of about ``size`` rows with similar angles, numbered in the column ``name``."""
    count = rows.count()
    place = F.element_at("angles", F.col("nearest").cast("int") + 1)
    blocks = rows.repartitionByRange(max(1, -(-count // size)), "nearest", place, "id")
    return saved(blocks.withColumn(name, F.spark_partition_id()), "hard-negatives")


def extent(rows: DataFrame, name: str, *more: Column) -> DataFrame:
    """The least and largest norm and angles of every block."""
    width = rows.select(F.size("angles")).first()
    at = [F.col("angles")[i] for i in range(width[0] if width else 0)]
    return rows.groupBy(name).agg(
        F.min("norm").alias(f"{name}_short"), F.max("norm").alias(f"{name}_long"),
        F.array(*map(F.min, at)).alias(f"{name}_low"), F.array(*map(F.max, at)).alias(f"{name}_high"), *more,
    )


def reachable(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(group, block)`` where some row of the block may score at least ``least`` and at most ``most`` with some anchor."""
    numbers = blocks.agg(F.collect_list("block").alias("blocks")).scalar()
    pairs = groups.withColumn("block", F.explode(numbers)).join(blocks, "block")
    zipped = F.arrays_zip("group_low", "group_high", "block_low", "block_high")
    apart = F.array_max(F.transform(zipped, lambda z: F.greatest(
        z["group_low"] - z["block_high"], z["block_low"] - z["group_high"], F.lit(0.0))))
    widest = F.array_min(F.transform(zipped, lambda z: F.least(
        z["group_high"] + z["block_high"], 2 * np.pi - z["group_low"] - z["block_low"], F.lit(np.pi))))
    top, bottom = F.cos(F.greatest(apart - SLACK, F.lit(0.0))), F.cos(F.least(widest + SLACK, F.lit(np.pi)))
    far, near = F.col("group_long") * F.col("block_long"), F.col("group_short") * F.col("block_short")
    highest = F.when(top > 0, far * top).otherwise(near * top) + 1e-6 * (1 + far)
    lowest = F.when(bottom > 0, near * bottom).otherwise(far * bottom) - 1e-6 * (1 + far)
    return pairs.where((highest >= F.col("least")) & (lowest <= F.col("most"))).select("group", "block")


class Block:
    """Rows to search, as arrays."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.points, self.norms = matrix(table.column("v"), width), table.column("norm").to_numpy()
        self.angles = matrix(table.column("angles"))

    def scores(self, anchor: int, other: Block, wanted: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of this block among ``wanted`` whose bounds meet ``least`` to ``most``, and their exact scores."""
        own = other.angles[anchor]
        apart = np.abs(self.angles - own).max(axis=1)
        together = self.angles + own
        widest = np.minimum(together, 2 * np.pi - together).min(axis=1)
        size = self.norms * other.norms[anchor]
        margin = 1e-6 * (1 + size)
        wanted = wanted & (size * np.cos(np.maximum(apart - SLACK, 0)) + margin >= least)
        wanted &= size * np.cos(np.minimum(widest + SLACK, np.pi)) - margin <= most
        rows = np.flatnonzero(wanted)
        return rows, (self.points[rows] @ other.points[anchor]).astype(np.int64)

    def first(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Positions of the ``count`` highest scores, ties to the smaller id."""
        return np.lexsort((self.ids[rows], -scores))[:count]


def _width(*tables: pa.Table) -> int:
    return max(matrix(t.column("v")).shape[1] for t in tables)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column | str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors after ``floor(scale * x)``;
    products below 2**53 are exact.  Ties go to the smaller id.  An anchor's
    positives are its ``positives`` best other rows of the same label.  For each
    of them, the negatives are the best rows of other labels that score at least
    ``least_percent`` of the positive's score and at most as much as it does.

    Rows with a NULL id or label, or a vector that is NULL or holds NULL or
    non-finite components, take no part.  Shorter vectors are filled up with
    zeros.  Of rows that repeat an id, the smallest counts.  An anchor without
    positives or suitable negatives has no rows.  Other columns are not read.
    """
    label = F.col(label) if isinstance(label, str) else label
    rows = vectors.where(usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), whole(vector_col, scale).alias("v"),
        is_anchor.alias("asks"),
    )
    rows = rows.where("id is not null and label is not null").groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row"))
    rows = in_blocks(stored_angles(rows.select("id", "row.*")), BLOCK, "block")
    anchors = in_blocks(rows.where("asks").drop("block", "asks"), GROUP, "group")
    blocks = extent(rows, "block")
    data = rows.drop("asks", "nearest")

    def own_block(table: pa.Table) -> pa.Table:
        block, found = Block(table, _width(table)), {"id": [], "least": []}
        for anchor in np.flatnonzero(table.column("asks").to_numpy()):
            same = (block.labels == block.labels[anchor]) & (block.ids != block.ids[anchor])
            scores = np.sort(block.scores(anchor, block, same, -np.inf, np.inf)[1])
            found["id"].append(block.ids[anchor])
            found["least"].append(float(scores[-positives]) if len(scores) >= positives else -np.inf)
        return pa.table(found, schema=pa.schema([("id", pa.int64()), ("least", pa.float64())]))

    # The positives in its own block tell each anchor which scores are worth looking for.
    known = rows.groupBy("block").applyInArrow(own_block, "id long, least double")
    anchors = anchors.join(known, "id").withColumn("most", F.lit(float("inf")))

    def search(anchors: DataFrame, fn, schema: str) -> DataFrame:
        pairs = reachable(extent(anchors, "group", F.min("least").alias("least"), F.max("most").alias("most")), blocks)
        pairs = saved(pairs, "hard-negatives-pairs")
        left, right = anchors.join(pairs, "group").groupBy("group", "block"), data.join(pairs, "block").groupBy("group", "block")
        return left.cogroup(right).applyInArrow(fn, schema)

    def find_positives(asking: pa.Table, table: pa.Table) -> pa.Table:
        width = _width(asking, table)
        ask, block, least = Block(asking, width), Block(table, width), asking.column("least").to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for n, anchor in enumerate(ask.ids):
            same = (block.labels == ask.labels[n]) & (block.ids != anchor)
            rows, scores = block.scores(n, ask, same, least[n], np.inf)
            best = block.first(rows, scores, positives)
            found.append(np.stack([np.full(len(best), anchor), block.ids[rows[best]], scores[best]]))
        return pa.table(list(np.hstack(found)), names=["anchor_id", "positive_id", "score"])

    found = search(anchors, find_positives, "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    # Without a positive score above or at 0 there is no window below it.
    asking = found.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "score"))).alias("positives"),
        (F.min("score") * (least_percent / 100)).alias("least"), F.max("score").cast("double").alias("most"),
    )
    anchors = saved(anchors.drop("least", "most").join(asking, "id"), "hard-negatives-anchors")

    def find_negatives(asking: pa.Table, table: pa.Table) -> pa.Table:
        width = _width(asking, table)
        ask, block = Block(asking, width), Block(table, width)
        least, most = asking.column("least").to_numpy(), asking.column("most").to_numpy()
        found = [np.zeros((5, 0), np.int64)]
        for n, matches in enumerate(asking.column("positives").to_pylist()):
            rows, scores = block.scores(n, ask, block.labels != ask.labels[n], least[n], most[n])
            for match in matches:
                top = match["score"]
                fits = np.flatnonzero((100 * scores >= least_percent * top) & (scores <= top))
                best = fits[block.first(rows[fits], scores[fits], negatives)]
                given = np.tile([[ask.ids[n]], [match["positive_id"]], [top]], len(best))
                found.append(np.vstack([given, block.ids[rows[best]], scores[best]]).astype(np.int64))
        return pa.table(list(np.hstack(found)), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = search(anchors, find_negatives, schema).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
