"""Find secrets in texts, with a random forest that removes false positives.

Every long run of letters and digits is a candidate, and so is any value that is
assigned to a word such as "password", whatever characters it has.  The forest judges it by its length, how its characters follow each other, how much
of it is made of known words, the path it comes from and the words around it.
It learns from findings that people have labelled.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{12,}={0,2}")
LETTERS = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z])[A-Za-z+/_-]{16,}(?![A-Za-z0-9+/_-])={0,2}")
ASSIGNED = re.compile(
    r"(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private|auth)[ _-]?key)\w{0,20}[\"']?\s{0,9}(?::=|=>|[:=])\s{0,9}"
    r"""(?:"((?:\\.|[^"\\\n]){6,})"|'((?:\\.|[^'\\\n]){6,})'|["']?([^\s"']\S{5,}))""",
    re.IGNORECASE,
)
WORD = re.compile(r"[^\W\d_]+")
NEAR = 40  # characters looked at on each side


@dataclass(frozen=True)
class Finding:
    start: int
    value: str
    before: tuple[str, ...]  # the two words before it, nearest first
    after: str


@dataclass(frozen=True)
class Evidence:
    """What labelled findings say about words; positive numbers speak for a secret."""

    before: dict[str, float]
    after: dict[str, float]
    paths: dict[str, float]
    words: frozenset[str]


def candidates(text: str | None) -> Iterator[Finding]:
    text = text or ""
    spans = {m.span() for pattern in (CANDIDATE, LETTERS) for m in pattern.finditer(text)}
    spans |= {m.span(m.lastindex) for m in ASSIGNED.finditer(text)}
    for start, end in sorted(spans):
        before = WORD.findall(text[max(0, start - NEAR) : start].lower())
        after = WORD.search(text, end, end + NEAR)
        yield Finding(start, text[start:end], tuple(before[:-3:-1]), after[0].lower() if after else "")


def _kind(c: str) -> str:
    return "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-"


def covered(value: str, words: frozenset[str]) -> float:
    """The share of ``value`` that known words of four letters or more make up, longest first."""
    low, at, total = value.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(12, 3, -1) if low[at : at + n] in words), 0)
        total += size
        at += size or 1
    return total / len(low)


def features(finding: Finding, path: str | None, known: Evidence) -> list[float]:
    value = finding.value
    kinds = [_kind(c) for c in value]
    counts = Counter(value)
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        sum(a == b for a, b in zip(value, value[1:])) / len(value),
        sum(abs(ord(a) - ord(b)) == 1 for a, b in zip(value, value[1:])) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()),
        kinds.count("9") / len(value),
        kinds.count("A") / len(value),
        kinds.count("-") / len(value),
        covered(value, known.words),
        known.paths.get(path or "", 0.0),
        max((known.before.get(w, 0.0) for w in finding.before), default=0.0),
        min((known.before.get(w, 0.0) for w in finding.before), default=0.0),
        known.after.get(finding.after, 0.0),
    ]


def _leaning(pairs: list[tuple[str, int]]) -> dict[str, float]:
    """Smoothed log-odds of a secret for each word; words seen fewer than five times say nothing."""
    secret, other = (Counter(w for w, label in pairs if label == k) for k in (1, 0))
    return {w: math.log((secret[w] + 1) / (other[w] + 1)) for w in secret | other if secret[w] + other[w] >= 5}


@dataclass(frozen=True)
class SecretModel:
    known: Evidence
    forest: RandomForestClassificationModel | None  # None: nothing to learn from, every candidate counts


def fit(
    findings: DataFrame,
    text_col: str = "text",
    value_col: str = "value",
    path_col: str = "path",
    label_col: str = "is_secret",
    max_findings: int = 6000,
    trees: int = 40,
) -> SecretModel:
    """Learn from at most ``max_findings`` labelled findings, always the same ones.

    Each row holds a text, a string found in it and whether that is a secret
    (1) or not (0).  Rows whose string is no candidate are left out.
    """
    rows = (
        findings.select(text_col, value_col, path_col, F.col(label_col).cast("int"))
        .where(F.col(label_col).isin(0, 1))
        .orderBy(F.xxhash64(value_col, text_col))
        .limit(max_findings)
        .coalesce(1)  # merged on an executor; only the chosen rows reach the driver
        .collect()
    )
    found = [(f, path, label) for text, value, path, label in rows for f in candidates(text) if f.value == value]
    known = Evidence(
        _leaning([(w, label) for f, _, label in found for w in set(f.before)]),
        _leaning([(f.after, label) for f, _, label in found]),
        _leaning([(path or "", label) for _, path, label in found]),
        frozenset(w for w, n in Counter(w.lower() for r in rows for w in WORD.findall(r[0])).items() if n > 1 and 3 < len(w) < 13),
    )
    if len({label for *_, label in found}) < 2:
        return SecretModel(known, None)
    spark = findings.sparkSession
    table = spark.createDataFrame(
        [(features(f, path, known), float(label)) for f, path, label in found], "features array<double>, label double"
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1)
    return SecretModel(known, forest.fit(table.withColumn("features", array_to_vector("features"))))


def scan(
    docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """``(id, start, length, value_sha256, score, predicted)``: one row per candidate in the whole texts.

    ``start`` counts characters.  The string itself is given as a digest only.
    ``predicted`` is 1 where the forest finds a secret likelier than not.  NULL
    and empty texts have no candidates.  Repeated rows are each scanned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(path_col).cast("string").alias("path"))
    known = model.known
    id_type = rows.schema["id"].dataType.simpleString()

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for n, (text, path) in enumerate(zip(batch.column("text").to_pylist(), batch.column("path").to_pylist())):
            for f in candidates(text):
                digest = hashlib.sha256(f.value.encode()).hexdigest()
                found.append((n, f.start, len(f.value), digest, features(f, path, known)))
        row, start, length, digest, values = zip(*found) if found else ((),) * 5
        arrays = [
            batch.column("id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
            pa.array(digest, pa.string()), pa.array(values, pa.list_(pa.float64())),
        ]
        return pa.RecordBatch.from_arrays(arrays, names=["id", "start", "length", "value_sha256", "features"])

    schema = f"id {id_type}, start long, length long, value_sha256 string, features array<double>"
    found = map_batches(rows, find, schema).withColumnRenamed("id", id_col)
    if model.forest is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        judged = model.forest.transform(found.withColumn("features", array_to_vector("features")))
        scored = judged.withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        id_col, "start", "length", "value_sha256", "score", (F.col("score") > 0.5).cast("int").alias("predicted")
    )
