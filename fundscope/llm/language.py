"""Language identification by the nearest centroid of character n-gram vectors.

Texts become TF-IDF vectors of hashed 1- to 3-grams with unit length.  Each
language keeps several centroids, found by clustering its training texts on
the sphere, so one language may have distinct kinds of text.  A text gets the
language of the centroid with the highest cosine; texts farther from it than
nearly all training texts were are marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import map_batches
from .ngrams import hashed_ngrams

ORDERS = (1, 2, 3)
BITS = 13
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray  # one unit vector per row
    languages: list[str]  # the language of each centroid
    least: np.ndarray  # per centroid: the cosine below which a text is rejected


def count_features(text: str | None) -> np.ndarray:
    counts = np.zeros(1 << BITS, np.float32)
    for found in hashed_ngrams(text, ORDERS, BITS):
        counts += np.bincount(found, minlength=1 << BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(np.stack([count_features(t) for t in texts])) * idf)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit(
    texts: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    max_texts: int = 400,
    clusters: int = 4,
    reject_share: float = 0.005,
) -> LanguageModel:
    """Learn from at most ``max_texts`` whole texts per language.

    The sample is the same on every run: the texts with the smallest hashes.
    Rows without a language or without a letter are left out.
    """
    rows = texts.select(F.col(language_col).cast("string").alias("language"), F.col(text_col).alias("text")).where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Two cuts: first within slices of a language, so that no task gets a whole language.
    keyed = rows.select("language", "text", F.xxhash64("text").alias("h"))
    keys = keyed.select("language", "h").distinct().withColumn("slice", F.pmod("h", F.lit(64)))
    for group in (["language", "slice"], ["language"]):
        keys = keys.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy("h")))
        keys = keys.where(F.col("n") <= max_texts)
    sample = keyed.join(keys.select("language", "h"), ["language", "h"]).dropDuplicates(["language", "h"])

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [count_features(t).astype(np.float32).tobytes() for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("language"), batch.column("h"), pa.array(found, pa.binary())],
            names=["language", "h", "features"],
        )

    got = map_batches(
        sample.select("language", "h", "text"), features, "language string, h long, features binary"
    ).collect()
    got.sort(key=lambda r: (r["language"], r["h"]))
    counts = np.stack([np.frombuffer(r["features"], np.float32) for r in got]) if got else np.zeros((0, 1 << BITS))
    return train(counts, [r["language"] for r in got], clusters, reject_share)


def train(counts: np.ndarray, languages: list[str], clusters: int, reject_share: float) -> LanguageModel:
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    x = _unit(np.log1p(counts) * idf)
    centroids, names, least = [], [], []
    for language in sorted(set(languages)):
        own = x[[i for i, name in enumerate(languages) if name == language]]
        centres = own[[0]]
        while len(centres) < min(clusters, len(own)):  # next start: the text farthest from all centres
            centres = np.vstack([centres, own[np.argmin((own @ centres.T).max(axis=1))]])
        for _ in range(15):
            nearest = (own @ centres.T).argmax(axis=1)
            used = np.unique(nearest)
            centres = _unit(np.stack([own[nearest == k].mean(axis=0) for k in used]))
        cosine = own @ centres.T
        nearest = cosine.argmax(axis=1)
        for k, centre in enumerate(centres):
            mine = cosine[nearest == k, k]
            centroids.append(centre)
            names.append(language)
            least.append(np.quantile(mine, reject_share) if len(mine) else 1.0)
    return LanguageModel(
        idf, np.array(centroids, np.float32).reshape(-1, 1 << BITS), names, np.array(least, np.float32)
    )


def identify(texts: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, rejected)`` for every row, from its whole text.

    ``score`` is the cosine to the nearest centroid, in 0 to 1.  Texts that are
    NULL or have no letter get ``und`` with score 0, as do all texts when there
    was nothing to learn from.  Equal cosines go to the language that sorts
    first.  Columns other than the two named are not read.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores, rejected = [], [], []
        texts = batch.column("text").to_pylist()
        for start in range(0, len(texts), 200):
            part = texts[start : start + 200]
            cosine = vectors(part, model.idf) @ model.centroids.T if len(model.languages) else None
            for i, text in enumerate(part):
                known = cosine is not None and has_letter(text)
                k = int(cosine[i].argmax()) if known else 0
                value = min(1.0, max(0.0, float(cosine[i, k]))) if known else 0.0
                names.append(model.languages[k] if known else UNKNOWN)
                scores.append(value)
                rejected.append(not known or value < model.least[k])
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(names), pa.array(scores, pa.float64()), pa.array(rejected)],
            names=["id", "lang_pred", "score", "rejected"],
        )

    found = map_batches(rows, predict, f"id {id_type}, lang_pred string, score double, rejected boolean")
    return found.withColumnRenamed("id", id_col)
