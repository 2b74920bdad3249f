"""Remove repeated passages: every byte of a long string that occurs earlier in the corpus.

Every string of 100 bytes is assigned to its anchor, the short substring with
the smallest hash in it, so equal strings have equal anchors.  Neighbouring
strings with one anchor travel as one stretch of text.  Stretches that equal an
earlier one are repeats as a whole.  Of the rest, only those that share an
anchor with a different stretch can hold a repeated string.  They are grouped
into buckets by anchor, and each block of buckets gets a suffix array of its own
(:mod:`.suffixes`), in which equal strings are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import map_batches
from .shingles import mixed
from .suffixes import SuffixBlock

SPAN = 100
GRAM = 24
CHUNK = 1 << 16
BLOCK_BYTES = 4 << 20
_BYTE = np.random.default_rng(100).integers(1, 2**63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 2**64) if inverse else _BASE
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(CHUNK, base, np.uint64)]), dtype=np.uint64)


def stretches(data: np.ndarray) -> np.ndarray:
    """Rows ``(start, end, anchor, content)``: strings that start in ``[start, end)`` have one anchor.

    ``anchor`` and ``content`` are hashes; ``content`` covers the whole stretch.
    """
    found = [np.zeros((0, 4), np.int64)]
    for first in range(0, len(data) - SPAN + 1, CHUNK - SPAN + 1):
        part = data[first : first + CHUNK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _powers(False)[: len(part)], out=sums[1:])
        back = _powers(True)
        gram = mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(part) - GRAM + 1])
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        least = gram & np.uint64(~0xFFFF & 2**64 - 1) | np.arange(len(gram), dtype=np.uint64)
        width, wanted = 1, SPAN - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & np.uint64(0xFFFF)).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(start[1:], len(anchor))
        content = (sums[end + SPAN - 1] - sums[start]) * back[start]
        shape = (end - start + (anchor[start] - start << 20)).astype(np.uint64)
        content = mixed(content + mixed(shape + np.uint64(1)))
        found.append(np.stack([start + first, end + first, gram[anchor[start]].view(np.int64), content.view(np.int64)], axis=1))
    return np.concatenate(found)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def marked_stretches(docs: DataFrame) -> DataFrame:
    """``(id, marks)``: the stretches of each document that are repeats (``anchor`` NULL) or may hold some."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("id").to_numpy()
        parts = [stretches(_bytes(t)) for t in batch.column("text").to_pylist()]
        owner = np.repeat(ids, [len(p) for p in parts])
        start, end, anchor, content = np.concatenate(parts).T
        # Repeats within the batch are known at once; they need not meet the others.
        order = np.lexsort((start, owner, content))
        again = np.zeros(len(order), bool)
        again[order[1:]] = content[order[1:]] == content[order[:-1]]
        again[order[1:]] &= (owner[order[1:]] != owner[order[:-1]]) | (start[order[1:]] != start[order[:-1]])
        spread = mixed((owner * 1_000_003 + start).view(np.uint64)).view(np.int64)
        anchor = np.where(again, spread, anchor)
        columns = [owner, start.astype(np.int32), end.astype(np.int32), anchor, content, again]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "start", "end", "anchor", "content", "again"])

    rows = map_batches(docs, cut, "id long, start int, end int, anchor long, content long, again boolean")
    together = Window.partitionBy("anchor")
    in_order = together.orderBy("content", "id", "start")
    before = F.lag(F.struct("content", "id", "start")).over(in_order)
    # A row stored twice is no repeat of itself.
    other = (before["id"] != F.col("id")) | (before["start"] != F.col("start"))
    return (
        rows.withColumn("again", F.col("again") | F.coalesce((before["content"] == F.col("content")) & other, F.lit(False)))
        .withColumn("shared", F.min("content").over(together) != F.max("content").over(together))
        .where("again or shared")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end", F.when(~F.col("again"), F.col("anchor")).alias("anchor"))).alias("marks"))
    )


def repeated_starts(table: pa.Table) -> pa.Table:
    """Of the stretches in ``table``, the runs of positions at which a string starts that also starts earlier."""
    table = table.sort_by([("id", "ascending"), ("start", "ascending")])
    ids, first = table.column("id").to_numpy(), table.column("start").to_numpy()
    if (twice := (np.diff(ids, prepend=ids[0] - 1) == 0) & (np.diff(first, prepend=-1) == 0)).any():  # a row stored twice
        table, ids, first = table.filter(pa.array(~twice)), ids[~twice], first[~twice]
    parts = table.column("stretch").to_pylist()
    sizes = np.array([len(p) for p in parts])
    base = np.cumsum(sizes) - sizes
    counts = sizes - SPAN + 1
    row = np.repeat(np.arange(len(parts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + base[row]
    block = SuffixBlock(np.frombuffer(b"".join(parts), np.uint8), SPAN)
    order = block.sort(at)
    group = np.cumsum(~block.same_as_previous(order)) - 1
    # Positions rise with id and start, so the smallest of a group is where its string occurs first.
    earliest = np.minimum.reduceat(order, np.flatnonzero(np.diff(group, prepend=-1)))
    repeated = np.zeros(sizes.sum() + 1, bool)
    repeated[order[order != earliest[group]]] = True
    edges = np.flatnonzero(np.diff(repeated[:-1].astype(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    owner = np.searchsorted(base, start, side="right") - 1
    offset = first[owner] - base[owner]
    return pa.table({"id": ids[owner], "start": pa.array(start + offset, pa.int32()), "end": pa.array(end + offset, pa.int32())})


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect whole buckets, which arrive in order, up to a block and sort its suffixes."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("stretch").nbytes
        if size < BLOCK_BYTES:
            continue
        table = pa.Table.from_batches(held)
        anchors = table.column("anchor").to_numpy()
        full = int(np.searchsorted(anchors, anchors[-1]))  # the last bucket may go on
        if full:
            yield from repeated_starts(table.slice(0, full)).to_batches()
            table = table.slice(full)
        held = table.combine_chunks().to_batches()
        size = sum(b.column("stretch").nbytes for b in held)
    if size:
        yield from repeated_starts(pa.Table.from_batches(held)).to_batches()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row.

    A byte is removed if a string of 100 bytes that covers it also starts
    earlier: in a row with a smaller id, or before in the same one.  Strings
    are judged on the input and never cross rows.  ``kept`` is what is left, as
    bytes.  NULL and texts below 100 bytes lose nothing.  Ids are whole numbers;
    a row stored twice counts as one document and is returned twice.  Columns
    other than the two named are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Used twice as it is, so that the texts are shuffled once.
    marked = rows.join(marked_stretches(rows), "id", "left")

    def open_stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "marks"))):
            data = (text or "").encode("utf-8", "replace")
            found += [(m["anchor"], doc, m["start"], data[m["start"] : m["end"] + SPAN - 1]) for m in marks or () if m["anchor"] is not None]
        anchor, ids, start, parts = zip(*found) if found else ((), (), (), ())
        arrays = [pa.array(anchor, pa.int64()), pa.array(ids, pa.int64()), pa.array(start, pa.int32()), pa.array(parts, pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names=["anchor", "id", "start", "stretch"])

    buckets = map_batches(marked, open_stretches, "anchor long, id long, start int, stretch binary")
    sorted_buckets = buckets.repartition("anchor").sortWithinPartitions("anchor")
    late = sorted_buckets.mapInArrow(_sort_buckets, "id long, start int, end int")
    late = late.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("late"))

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc, text, marks, late in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "marks", "late"))):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, np.int32)
            runs = [(m["start"], m["end"]) for m in marks or () if m["anchor"] is None]
            runs += [(m["start"], m["end"]) for m in late or ()]
            if runs:
                start, end = np.array(runs).T
                np.add.at(change, start, 1)
                np.add.at(change, end + SPAN - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append((doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return map_batches(marked.join(late, "id", "left"), remove, schema).withColumnRenamed("id", id_col)
