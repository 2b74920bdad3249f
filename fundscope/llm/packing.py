"""Pack documents into training sequences beside their lexical neighbours.

Documents longer than a window fill windows of their own.  What is left of
them, and every shorter document, goes to a shard with an inverted index over
token ids.  Each seed asks the index for the unused neighbours with the highest
BM25 scores, which fill its window in turn; one that does not fit is cut, and
its rest stays in the shard.  A document is looked up by its whole text, also
where only its end is left to be placed.

Scores use the document frequencies and the mean length of the whole table, and
documents are dealt to the shards by what they have in common, wherever they
were stored.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from . import clusters
from .tokens import encoder

END = 0
K1, B = 1.2, 0.75
SAMPLE = 8192  # documents that the shards' common traits are learned from

PIECES = (
    "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
TOKENS = "id long, chance double, tokens binary, found_in binary, documents long, total long"

Terms = tuple[np.ndarray, np.ndarray]  # the distinct token ids of a text and how often each occurs


def terms_of(ids: np.ndarray) -> Terms:
    return np.unique(ids, return_counts=True)


@dataclass(frozen=True)
class Statistics:
    """What BM25 needs to know about all documents."""

    documents: int
    mean_length: float
    idf: np.ndarray  # by token id

    @classmethod
    def of(cls, documents: int, total: int, found_in: np.ndarray) -> Statistics:
        # Terms in half of all texts or more say nothing; their weight is 0 and they are not looked up.
        idf = np.maximum(0, np.log((documents - found_in + 0.5) / (found_in + 0.5)))
        return cls(documents, total / max(1, documents), idf.astype(np.float32))

    def weights(self, text: Terms) -> clusters.Weights:
        """The terms of a text that say something, with their BM25 weights."""
        terms, counts = text
        length = K1 * (1 - B + B * counts.sum() / self.mean_length)
        weight = self.idf[terms] * counts * (K1 + 1) / (counts + length)
        return terms[weight > 0], weight[weight > 0].astype(np.float32)


class Shard:
    """An inverted index over the token ids of up to a few thousand texts."""

    def __init__(self, texts: list[Terms], known: Statistics):
        self.texts = [known.weights(t) for t in texts]
        self.size = len(texts)
        owner = np.repeat(np.arange(self.size), [len(t) for t, _ in self.texts])
        term = np.concatenate([t for t, _ in self.texts])
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], np.concatenate([w for _, w in self.texts])[order]
        self.terms, self.first, self.found_in = np.unique(term[order], return_index=True, return_counts=True)
        # Terms in many texts have a row with a weight for every text, which adds up faster than postings.
        common = self.found_in * 8 >= self.size
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), self.size), np.float32)
        row = np.repeat(self.row, self.found_in)
        self.rows[row[row >= 0], self.owner[row >= 0]] = self.weight[row >= 0]

    def scores(self, text: int) -> np.ndarray:
        """The BM25 score of every text for the distinct terms of text number ``text``."""
        at = np.searchsorted(self.terms, self.texts[text][0])
        row = self.row[at]
        at = at[row < 0]
        counts = self.found_in[at]
        ends = np.cumsum(counts)
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[at] - ends + counts, counts)
        return np.bincount(self.owner[postings], self.weight[postings], self.size) + self.rows[row[row >= 0]].sum(axis=0)


def fill_windows(index: Shard, docs: np.ndarray, sizes: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(text, start, length)`` that hold every token once, nearly all of them full.

    ``docs`` has the document of each text and ``sizes`` how many of its tokens
    are to be placed.  Copies of one document never share a window.  Where
    nothing else is left to fill one, it is cut at powers of two, which need no padding.
    """
    start = np.zeros(len(sizes), np.int64)
    left = np.array(sizes)
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        sequence, room, best, scores = [], window, seed, None
        free = np.ones(len(sizes), bool)
        while True:
            length = int(min(room, left[best]))
            sequence.append((int(best), int(start[best]), length))
            start[best] += length
            left[best] -= length
            room -= length
            free &= docs != docs[best]
            if not room:
                break
            if scores is None:
                scores = index.scores(seed)
            open_scores = np.where(free & (left > 0), scores, -1.0)
            best = int(open_scores.argmax())
            if open_scores[best] < 0:
                break
        if room:
            yield from _powers_of_two(sequence, window - room)
        else:
            yield sequence


def _powers_of_two(sequence: list[tuple[int, int, int]], total: int) -> Iterator[list[tuple[int, int, int]]]:
    pieces = sequence[::-1]
    for bit in reversed(range(total.bit_length())):
        room, part = total & 1 << bit, []
        while room:
            text, start, length = pieces.pop()
            used = min(room, length)
            part.append((text, start, used))
            room -= used
            if length > used:
                pieces.append((text, start + used, length - used))
        if part:
            yield part


def _tokenised(docs: DataFrame, definition) -> DataFrame:
    """:data:`TOKENS`: a row per document, and one per task that counts in how many of its documents each id occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        found_in, documents, total = np.zeros(0, np.int64), 0, 0
        names = [c.split()[0] for c in TOKENS.split(", ")]
        types = [pa.int64(), pa.float64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        for batch in batches:
            tokens = []
            for text in batch.column("text").to_pylist():
                ids = np.append(encode(text or ""), np.uint32(END))
                top = int(ids.max())
                if top >= len(found_in):
                    found_in = np.pad(found_in, (0, top + 1 - len(found_in)))
                found_in[np.unique(ids)] += 1
                documents += 1
                total += len(ids)
                tokens.append((ids.astype("<u2" if top < 1 << 16 else "<u4").tobytes(), len(ids)))
            data, lengths = zip(*tokens) if tokens else ((), ())
            none = pa.nulls(len(data), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("chance"), pa.array(data, pa.binary()), none,
                 pa.nulls(len(data), pa.int64()), pa.array(lengths, pa.int64())], names=names,
            )
        last = [None, None, None, found_in.tobytes(), documents, total]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types)], names=names)

    return docs.mapInArrow(run, TOKENS)


def _ids(tokens: bytes, total: int) -> np.ndarray:
    return np.frombuffer(tokens, f"<u{len(tokens) // total}").astype("<u4")


def _statistics(stored: DataFrame) -> Statistics:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column("found_in").to_pylist():
                counts = np.frombuffer(raw, np.int64)
                term = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], names=["term", "found_in"])

    tasks = stored.where("found_in is not null")
    documents, total = tasks.agg(F.sum("documents"), F.sum("total")).first()
    rows = tasks.select("found_in").mapInArrow(run, "term long, found_in long").groupBy("term").agg(F.sum("found_in")).collect()
    found_in = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    for term, count in rows:
        found_in[term] = count
    return Statistics.of(documents or 0, total or 0, found_in)


def _learn_shards(stored: DataFrame, known: Statistics, shard: int) -> tuple[np.ndarray, clusters.Node]:
    """The basis and the tree that deal documents to shards, learned in one task from a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column("tokens").to_pylist(), b.column("total").to_pylist())]
        texts = [known.weights(terms_of(_ids(*r))) for r in sorted(rows)]
        if texts:
            basis = clusters.main_directions(texts, len(known.idf))
            tree = clusters.grow(clusters.points(texts, basis), -(-known.documents // shard))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((basis, tree))], pa.binary())], names=["learned"])

    share = SAMPLE / max(1, known.documents)
    sample = stored.where(F.col("tokens").isNotNull() & (F.col("chance") < share)).select("tokens", "total")
    return pickle.loads(sample.repartition(1).mapInArrow(run, "learned binary").first()[0])


def sharded(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, shard: int) -> tuple[DataFrame, Statistics]:
    """``(id, tokens, total, shard)`` for every document, and the statistics of all of them."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chance = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    path = scratch_path(spark, "tokens")
    _tokenised(rows.withColumn("chance", chance), definition).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    known = _statistics(stored)
    texts = stored.where("tokens is not null").select("id", "chance", "tokens", "total")
    if known.documents <= shard:
        return texts.select("id", "tokens", "total", F.lit(0).cast("long").alias("shard")), known
    learned = spark.sparkContext.broadcast((known, *_learn_shards(stored, known, shard)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, basis, tree = learned.value
        for batch in batches:
            if batch.num_rows:
                rows = zip(batch.column("tokens").to_pylist(), batch.column("total").to_pylist())
                found = clusters.points([known.weights(terms_of(_ids(*r))) for r in rows], basis)
                number = clusters.deal(tree, found, batch.column("chance").to_numpy())
                columns = [batch.column("id"), batch.column("tokens"), batch.column("total"), pa.array(number)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "tokens", "total", "shard"])

    return texts.mapInArrow(run, "id long, tokens binary, total long, shard long"), known


def pack(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = 1024, shard: int = 2048
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence; see :data:`PIECES`.

    A document is its token ids, then id 0; NULL counts as empty.  Every id lies
    in exactly one piece.  ``shard`` is about the number of texts one index
    holds, at most twice as many.  Rows that repeat an id are packed each on its
    own.  Columns other than the two named are not read.  The token ids are
    stored once in the shared folder.
    """
    rows, statistics = sharded(docs, tokenizer_file, id_col, text_col, shard)
    shared = docs.sparkSession.sparkContext.broadcast(statistics)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 32
        rows: list[tuple] = []
        rest: list[tuple[int, int, int, np.ndarray]] = []
        terms: list[Terms] = []
        current = None

        def place(piece: np.ndarray, doc: int, start: int, total: int, offset: int) -> None:
            rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), total, sequence, offset))

        def close_shard() -> None:
            nonlocal sequence
            for parts in fill_windows(
                Shard(terms, shared.value), np.array([r[0] for r in rest]), [len(r[3]) for r in rest], window
            ):
                offset = 0
                for text, start, length in parts:
                    doc, before, total, ids = rest[text]
                    place(ids[start : start + length], doc, before + start, total, offset)
                    offset += length
                sequence += 1
            rest.clear()
            terms.clear()

        def drain() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc, tokens, total, number in zip(*(batch.column(c).to_pylist() for c in ("id", "tokens", "total", "shard"))):
                if rest and (number != current or len(rest) == 2 * shard):
                    close_shard()
                current = number
                ids = _ids(tokens, total)
                full = total // window * window
                for start in range(0, full, window):
                    place(ids[start : start + window], doc, start, total, 0)
                    sequence += 1
                if full < total:
                    rest.append((doc, full, total, ids[full:].copy()))
                    terms.append(terms_of(ids))
            if rows:
                yield drain()
        if rest:
            close_shard()
        if rows:
            yield drain()

    dealt = rows.repartition("shard").sortWithinPartitions("shard", "id", "total")
    return dealt.mapInArrow(run, PIECES).withColumnRenamed("id", id_col)
