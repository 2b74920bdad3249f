"""Toxicity scores from a linear classifier over character n-grams.

A text's features are its hashed n-grams and how often each occurs, as a vector
of length 1, so that long texts are judged by their share of toxic wording.  Each
feature is scaled by its naive Bayes log-count ratio between toxic and clean
training texts.  A logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_batches
from .ngrams import hashed_ngrams

ORDERS = (4, 5, 6)
BITS = 18
SCALE = 20.0
SMOOTHING = 0.02  # about one occurrence in a text of ordinary length
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # per feature: regression weight times log-count ratio
    bias: float


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of one text and their values; none for texts shorter than one n-gram."""
    parts = list(hashed_ngrams(text, ORDERS, BITS))
    found = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    if len(found) > 1 << BITS:
        counts = np.bincount(found, minlength=1 << BITS)
        features = np.flatnonzero(counts).astype(np.uint32)
        counts = counts[features]
    else:
        features, counts = np.unique(found, return_counts=True)
    return features, counts / max(1.0, float(np.linalg.norm(counts)))


def fit(
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_toxic: int = 1000,
    max_clean: int = 1000,
    l2: float = 3e-3,
    steps: int = 60,
) -> ToxicityModel:
    """Learn from at most ``max_toxic`` and ``max_clean`` labelled texts, read whole.

    The sample is the same on every run: the ids with the smallest hashes.
    Labels other than 0 and 1 are ignored.  With no toxic or no clean text to
    learn from, every text scores the share of toxic ones (0 without labels).
    """
    ids = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    order = [F.xxhash64("id"), F.col("id")]
    sample = (
        ids.where("label = 1").orderBy(*order).limit(max_toxic)
        .unionByName(ids.where("label = 0").orderBy(*order).limit(max_clean))
    )
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_features(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.array([f.tobytes() for f, _ in found], pa.binary()),
                pa.array([v.astype(np.float16).tobytes() for _, v in found], pa.binary()),
            ],
            names=["label", "features", "values"],
        )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for f, v in zip(batch.column("features").to_pylist(), batch.column("values").to_pylist()):
                found.append((np.frombuffer(f, np.uint32), np.frombuffer(v, np.float16)))
        model = train(found, np.array(labels, np.float64), l2, steps)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    learned = map_batches(rows.select("label", "text"), features, "label int, features binary, values binary")
    # The sample is bounded, so one task can learn from it; only the weights reach the driver.
    found = learned.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    if found is None:
        return train([], np.zeros(0), l2, steps)
    return ToxicityModel(np.frombuffer(found["weights"], np.float32), found["bias"])


def train(texts: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, l2: float, steps: int) -> ToxicityModel:
    """Fit the scaled logistic regression; both classes get equal total weight."""
    size = 1 << BITS
    if not 0 < y.sum() < len(y):
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(size, np.float32), 40.0 * (2 * share - 1))
    # Blocks of texts keep the arrays that each step makes small.
    blocks = []
    toxic, clean = np.full(size, SMOOTHING), np.full(size, SMOOTHING)
    for start in range(0, len(texts), 100):
        part, labels = texts[start : start + 100], y[start : start + 100]
        owner = np.repeat(np.arange(len(part), dtype=np.int32), [len(f) for f, _ in part])
        feature = np.concatenate([f for f, _ in part])
        value = np.concatenate([v for _, v in part]).astype(np.float32)
        toxic += np.bincount(feature, value * (labels[owner] == 1), size)
        clean += np.bincount(feature, value * (labels[owner] == 0), size)
        blocks.append((slice(start, start + 100), owner, feature, value))
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    weights, bias = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        gradient = np.zeros(size + 1)
        scaled = SCALE * weights * ratio
        for rows, owner, feature, value in blocks:
            z = bias + np.bincount(owner, value * scaled[feature], len(y[rows]))
            error = (_logistic(z) - y[rows]) * share[rows]
            gradient[:size] += np.bincount(feature, value * error[owner], size)
            gradient[size] += error.sum()
        gradient[:size] = SCALE * ratio * gradient[:size] + l2 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= move[:size]
        bias -= move[size]
    return ToxicityModel((weights * ratio).astype(np.float32), float(bias))


def _logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def score_text(model: ToxicityModel, text: str | None) -> float:
    features, values = text_features(text)
    return float(_logistic(model.bias + SCALE * (model.weights[features] * values).sum()))


def scorer(model: ToxicityModel) -> Callable[[str], Column]:
    """A function of a text column that gives its score, 0 to 1."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(model, t) for t in texts], dtype="float64")

    return scores


def score(
    texts: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``(id, score, predicted)`` for every row, from its whole text.

    NULL scores as the empty text.  Repeated rows are scored each on its own,
    and columns other than the two named are not read.
    """
    scored = texts.select(id_col, scorer(model)(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(texts: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    return texts.where(scorer(model)(text_col) < threshold)
