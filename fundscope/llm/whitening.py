"""Whitened main components of embeddings.

Spark sums the distinct vectors and their centred products.  Only the
covariance, whose size depends on the dimensions alone, reaches the driver,
where :mod:`.contour` finds its largest components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import list_array, map_batches, saved
from .contour import largest_components
from .vectors import matrix, usable, whole

_EXACT = 2.0**62


def _exact_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A product of whole-number matrices without rounding, by Python numbers where 64 bits could overflow."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1]) < 2.0**53:
        return (left @ right).astype(np.int64)
    return left.astype(np.int64).astype(object) @ right.astype(np.int64).astype(object)


def covariance(distinct: DataFrame, width: int, count: int, sums: list[int]) -> np.ndarray:
    """The covariance of whole-number vectors ``v``, with divisor ``count``, rounded only at the end.

    Products are taken of the differences from the rounded mean and summed as
    whole numbers, so neither a large mean nor the order of the rows matters.
    """
    middle = [round(s / count) for s in sums]
    shift = np.array(middle, float)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            rows = matrix(batch.column("v"), width) - shift
            total = total + _exact_dot(rows.T, rows)
        for i in range(width):
            yield pa.RecordBatch.from_pydict(
                {"i": np.full(width - i, i), "j": np.arange(i, width), "value": [str(x) for x in total[i, i:]]}
            )

    parts = distinct.select("v").mapInArrow(products, "i long, j long, value string")
    found = parts.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    rest = [s - count * m for s, m in zip(sums, middle)]
    out = np.zeros((width, width))
    for i, j, value in found:
        out[i, j] = out[j, i] = (count * int(value) - rest[i] * rest[j]) / count**2
    return out


def whiten(
    vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for every usable row and component.

    Components ``c`` become ``x = floor(scale * c)``.  Each distinct vector of
    them counts once in the mean and the covariance: there are ``n``, with sums
    ``S``.  ``deviation`` is the sum of ``(n * x - S) ** 2`` (NULL beyond 64
    bits), ``whitened`` the row along a component over its standard deviation,
    ``explained`` the component's share of the variance, and ``identity_error``
    how far the covariance of the whitened fit list is from the identity.

    Rows whose vector is NULL or holds NULL or non-finite entries are left out;
    shorter vectors are filled up with zeros.  Repeated rows are returned each.
    Directions without variance are no components, so equal vectors give no
    rows.  Columns other than the two named are not read.
    """
    rows = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), whole(vector_col, scale).alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))
    rows = rows.withColumn("v", F.concat("v", zeros))
    distinct = saved(rows.select("v").distinct(), "whitening")
    totals = distinct.agg(
        F.count("*"), F.array(*[F.sum(F.col("v")[i].cast("decimal(38,0)")) for i in range(width)])
    ).first()
    count, sums = totals[0], [int(s or 0) for s in totals[1]]
    spread = covariance(distinct, width, count, sums) if count else np.zeros((0, 0))
    values, axes = largest_components(spread, components)
    real = values > 1e-13 * max(np.trace(spread), 0)
    values, axes = values[real], axes[:, real]
    mean, total = np.array([s / max(count, 1) for s in sums]), float(np.trace(spread))

    def project(column: pa.Array) -> np.ndarray:
        return (matrix(column, width) - mean) @ axes / np.sqrt(values)

    def along(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([list_array(list(project(batch.column("v"))), pa.float64())], names=["w"])

    size = len(values)
    fitted = map_batches(distinct, along, "w array<double>")
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    errors = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j)) for i, j in pairs]
    identity_error = max(fitted.agg(*errors).first()) if size else 0.0

    def scores(batch: pa.RecordBatch) -> pa.RecordBatch:
        whole_rows = matrix(batch.column("v"), width)
        apart = [count * int(m) for m in np.abs(whole_rows).max(axis=0, initial=0)]
        if sum((a + abs(s)) ** 2 for a, s in zip(apart, sums)) < _EXACT:
            deviation = ((count * whole_rows.astype(np.int64) - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
        else:
            exact = (sum((count * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in whole_rows)
            deviation = [d if d < 2**63 else None for d in exact]
        found = project(batch.column("v"))
        at = np.repeat(np.arange(len(found)), size)
        columns = {
            "id": batch.column("id").take(pa.array(at)),
            "component": pa.array(np.tile(np.arange(1, size + 1), len(found)), pa.int32()),
            "deviation": pa.array(deviation, pa.int64()).take(pa.array(at)),
            "whitened": pa.array(found.ravel(), pa.float64()),
            "explained": pa.array(np.tile(values / total, len(found)), pa.float64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["id"].dataType.simpleString()
    result = map_batches(rows, scores, f"id {kind}, component int, deviation long, whitened double, explained double")
    return result.select(
        F.col("id").alias(id_col), "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(float(identity_error)).alias("identity_error"),
    )
