"""Groups of documents whose sets of word shingles are very similar, by prefix filters under several token orders.

Two sets above the similarity share a token among the first few of each set,
under every order of all tokens.  The first order proposes pairs: documents
that share one of its prefix tokens.  A pair whose prefixes are disjoint under
another order is dropped before the full sets are compared.  All orders start
with the rarest tokens, by counts over the whole table, so that a passage which
many documents quote is in few prefixes; within equal rarity each order differs.

Only connections matter, so large groups of near copies need no pair each.
First all documents that share a token are compared with the smallest of them.
Only those that are still apart are then compared with one another, pair by
pair where few share a token, else in blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import split_join
from .common import list_array, map_batches, saved
from .components import connected_components
from .near_dedup import BLOCK, links_within
from .shingles import mixed, shingle_set

ORDERS = 3
FEW = 32  # documents sharing a token that are compared pair by pair
_ORDER_KEYS = np.random.default_rng(85).integers(0, 2**63, ORDERS).astype(np.uint64)
_CHUNK = 1 << 16


def rarity_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common every token is, as the binary logarithm of its count over all documents.

    Tokens share counters, about four of them each, so a count is at least the
    true one.  The levels grow with the texts to at most 16 MB.
    """
    spark = docs.sparkSession
    tokens = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 8
    bits = min(24, max(16, math.ceil(math.log2(tokens / 4 + 1))))
    tasks = max(spark.sparkContext.defaultParallelism, tokens >> (bits + 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            found = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            np.add.at(counts, (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.uint32(1))
        for part, start in enumerate(range(0, len(counts), _CHUNK)):
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [counts[start : start + _CHUNK].tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist())
        return pa.table({"part": table.column("part")[:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    found = docs.select("text").coalesce(tasks).mapInArrow(count, schema)
    found = found.withColumn("half", F.pmod(F.spark_partition_id(), F.lit(64)))
    found = found.groupBy("part", "half").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    levels = np.zeros(1 << bits, np.uint8)
    for part, counts in found.toLocalIterator():
        levels[part * _CHUNK : (part + 1) * _CHUNK] = np.log2(np.frombuffer(counts, np.uint32) + 1.0)
    return levels


def prefixes(shingles: np.ndarray, levels: np.ndarray, percent: int) -> list[np.ndarray]:
    """For each order, the tokens among which a set must share one with every similar set."""
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    bits = np.uint64(64 - int(math.log2(len(levels))))
    level = levels[(shingles >> bits).astype(np.int64)].astype(np.uint64) << np.uint64(58)
    ranks = (level | mixed(shingles ^ key) >> np.uint64(6) for key in _ORDER_KEYS)
    return [shingles[np.argpartition(rank, length - 1)[:length]] for rank in ranks]


def describe(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """``(id, n_shingles, set_key, prefix_0, ...)``; documents with equal sets share ``set_key``, NULL for empty sets."""
    names = [f"prefix_{n}" for n in range(ORDERS)]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, firsts = [], [], []
        for text in batch.column("text").to_pylist():
            found = shingle_set(text, width)
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            firsts.append(prefixes(found, levels, percent) if len(found) else [found] * ORDERS)
        columns = [list_array([p.view(np.int64) for p in order], pa.int64()) for order in zip(*firsts)]
        columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *columns]
        return pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_key", *names])

    return map_batches(docs, run, "id long, n_shingles long, set_key binary" + "".join(f", {n} array<long>" for n in names))


def similar_pairs(docs: DataFrame, described: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that pass the filters of all orders and whose full sets are similar."""
    names = ["n_shingles", *(f"prefix_{n}" for n in range(1, ORDERS))]
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    known = described.select("id", *names).join(wanted, "id", "left_semi")
    one, other = (known.select(F.col("id").alias(s), F.struct(*names).alias(f"of_{s}")) for s in "ab")
    sizes = F.array("of_a.n_shingles", "of_b.n_shingles")
    near = F.array_min(sizes) * 100 >= F.array_max(sizes) * percent
    for name in names[1:]:
        near &= F.arrays_overlap(f"of_a.{name}", f"of_b.{name}")
    both = split_join(split_join(pairs, other, "b", "a"), one, "a", "b", counted=pairs)
    candidates = saved(both.where(near).select("a", "b").distinct(), "set-join-candidates")

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingle_set(t, width).tobytes() for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], names=["id", "shingles"])

    wanted = candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = saved(map_batches(docs.join(wanted, "id", "left_semi"), sets, "id long, shingles binary"), "set-join-sets")
    one, other = (full.select(F.col("id").alias(s), F.col("shingles").alias(f"of_{s}")) for s in "ab")
    both = split_join(split_join(candidates, other, "b", "a"), one, "a", "b", counted=candidates)

    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        alike = []
        for x, y in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            alike.append(100 * common >= percent * (len(x) + len(y) - common))
        return batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return map_batches(both.select("a", "b", "of_a", "of_b"), verify, "a long, b long")


def open_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(token, id, group, size)``: the documents that share a token, where they are not all in one of ``groups``.

    Of tokens with the same documents, one is kept.
    """
    rows = members.join(groups, "id", "left").select("token", "id", F.coalesce("component_id", "id").alias("group"))
    who = F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")
    sizes = rows.groupBy("token").agg(F.count("*").alias("size"), who, F.min("group").alias("low"), F.max("group").alias("high"))
    kept = sizes.where("low < high").groupBy("size", "who").agg(F.min("token").alias("token"))
    return saved(rows.join(kept.select("token", "size"), "token"), "set-join-open")


def also_sharing(rows: DataFrame, described: DataFrame, order: int) -> DataFrame:
    """The ``rows`` of documents that share a prefix token of another order, too, with a document of another group."""
    asking = rows.select("id", "group").distinct()
    tokens = described.select("id", f"prefix_{order}").join(asking, "id").select("id", "group", F.explode(f"prefix_{order}").alias("next"))
    shared = tokens.groupBy("next").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return rows.join(tokens.join(shared, "next").select("id").distinct(), "id", "left_semi")


def similar_set_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row.

    Documents are linked when ``100 * common >= percent * all`` of their
    distinct shingles of ``width`` words; a component is everything reachable
    by links, named by its smallest id.  A text with fewer words is one shingle
    as a whole.  NULL and texts without words have no shingles and stay alone.
    Ids are whole numbers; rows that repeat an id are returned each, and share
    the component of all texts with that id.  Columns other than the two named
    are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = saved(describe(rows, rarity_levels(rows, width), width, percent), "set-join")
    equal = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    # One document stands for all with the same set.
    tokens = described.join(equal, "set_key").where("id = first_id").select("id", F.explode("prefix_0").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = saved(tokens.join(shared.drop("last"), "token"), "set-join-members")
    to_hubs = saved(members.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "set-join-hubs")
    links = saved(similar_pairs(rows, described, to_hubs, width, percent), "set-join-links")
    rest = open_groups(members.select("token", "id"), connected_components(links))
    few = rest.where(F.col("size") <= FEW)
    other = few.select("token", F.col("id").alias("b"), F.col("group").alias("group_b"))
    apart = few.withColumnRenamed("id", "a").join(other, "token").where("a < b and group <> group_b").select("a", "b").distinct()
    more = similar_pairs(rows, described, saved(apart, "set-join-pairs"), width, percent)
    # Larger groups are compared in blocks, which give links instead of pairs.
    many = rest.where(F.col("size") > FEW)
    for order in range(1, ORDERS):
        many = also_sharing(many, described, order)
    many = many.select("id", F.col("token").alias("band"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    # Stored, so that Spark knows how few they are and need not shuffle all texts to find theirs.
    many = saved(many, "set-join-large")
    copies = described.join(equal.where("copies > 1"), "set_key").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    links = reduce(DataFrame.unionByName, [links, more, links_within(rows, many, percent, width), copies.where("a <> b")])
    components = connected_components(links)
    return described.join(components, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
