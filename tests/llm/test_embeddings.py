"""Hard negatives and whitening against direct computations over small, made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.llm import hard_negatives as mining
from fundscope.llm.common import prepare
from fundscope.llm.contour import count_above, largest_components, tridiagonal
from fundscope.llm.whitening import whiten

# ``id``, ``norm`` and ``block`` are also names that the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, norm int, block int"


@pytest.fixture(scope="module")
def vectors(spark):
    prepare(spark)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, 12)) * 2
    rows = [(centres[n % 4] + 0.4 * rng.standard_normal(12)).astype(np.float32).tolist() for n in range(600)]
    rows[40:90] = [rows[0]] * 50  # ties
    rows += [None, [float("nan")] * 12, [1.0, None], [float("inf")] * 12, [0.0] * 12, [0.5, 0.25]]
    labels = [None if n % 50 == 9 else n % 3 for n in range(len(rows))]
    return [(n * 2, v, label) for n, (v, label) in enumerate(zip(rows, labels))]


def frame(spark, vectors):
    return spark.createDataFrame([(*v, "x", 0, 7) for v in vectors], SCHEMA).repartition(7)


def usable(vectors):
    for i, v, label in vectors:
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            yield i, np.floor(256 * np.pad(np.array(v, float), (0, 12 - len(v)))).astype(np.int64), label


def test_hard_negatives(spark, vectors, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 100)
    monkeypatch.setattr(mining, "GROUP", 10)
    ids, points, labels = map(np.array, zip(*[r for r in usable(vectors) if r[2] is not None]))
    want = set()
    for a in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            want |= {(ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:5])}
    got = mining.hard_negatives(frame(spark, vectors + vectors[:3]), F.col("vec_id") % 20 == 0)
    assert len(want) > 100 and {tuple(r) for r in got.collect()} == want


def test_blocks_out_of_reach_are_skipped(spark, vectors, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 50)
    monkeypatch.setattr(mining, "GROUP", 10)
    rows = [r for r in usable(vectors) if r[0] < 1200]
    rows = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v, _ in rows], "id long, v array<double>")
    blocks = mining.in_blocks(mining.stored_angles(rows), 50, "block")
    anchors = mining.in_blocks(mining.stored_angles(rows.where("id % 8 = 0")), 10, "group")  # all from one cloud
    limits = F.lit(256.0 * 256 * 30).alias("least"), F.lit(float("inf")).alias("most")
    groups = mining.extent(anchors, "group").select("*", *limits)
    pairs = mining.reachable(groups, mining.extent(blocks, "block"))
    assert 0 < pairs.count() < 0.5 * groups.count() * blocks.select("block").distinct().count()


def test_whitening(spark, vectors):
    ids, points, _ = zip(*usable(vectors))
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    got = whiten(frame(spark, vectors)).orderBy("vec_id", "component").toPandas()
    assert got["vec_id"].tolist() == [i for i in ids for _ in range(4)] and (got["n"] == n).all()
    assert got["deviation"].tolist() == [int(((n * p - sums) ** 2).sum()) for p in points for _ in range(4)]
    want = (np.array(points) - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert np.allclose(got["explained"][:4], values[:-5:-1] / values.sum())
    assert got["identity_error"].max() < 1e-9


def test_whitening_of_a_tight_cloud_far_from_the_origin(spark):
    rng = np.random.default_rng(2)
    rows = [(n, (1e6 + rng.standard_normal(5) * 0.01).tolist()) for n in range(300)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert got["identity_error"].max() < 1e-6 and got["component"].max() == 4


def test_too_few_vectors(spark, vectors):
    prepare(spark)
    for rows in ([], vectors[600:604], vectors[:1], vectors[40:90]):
        assert whiten(frame(spark, rows)).count() == 0
    for rows in ([], vectors[600:604], vectors[:1]):
        assert mining.hard_negatives(frame(spark, rows), F.lit(True)).count() == 0


@pytest.mark.parametrize("values", [[9, 8, 7, 5, 5, 5, 1, 1], [9, 8, 7, 5, 5 - 1e-7, 3, 1], [1, 0.1, 1e-2, 1e-3, 1e-4, 0], [2] * 6])
def test_largest_components(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, axes = largest_components(matrix, 4)
    assert np.allclose(found, values[:4], atol=1e-13) and np.allclose(matrix @ axes, axes * found, atol=1e-13)
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-9)
    assert count_above(*tridiagonal(matrix), 4.0) == sum(v > 4 for v in values)
