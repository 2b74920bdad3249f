"""Near-duplicate documents by min-max hashing.

Each document is the set of its five-word shingles.  Under every permutation
both the smallest and the largest hash are kept, so half as many permutations
give a signature of the same length.  Documents that agree on all four values
of a band meet in a bucket.  Within a bucket the full sets are compared, and
pairs that are similar enough are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches
from .components import connected_components
from .shingles import WIDTH, mixed, shingle_set

BANDS = 32  # of two permutations each; pairs at similarity 0.75 share no band once in 190,000 cases
_RANDOM = np.random.default_rng(75)
_FLIP = _RANDOM.integers(0, 2**32, (2 * BANDS, 1)).astype(np.uint32)
_FACTOR = _RANDOM.integers(0, 2**32, (2 * BANDS, 1)).astype(np.uint32) | np.uint32(1)
BLOCK = 256


def signature_bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit number for each band of a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(2 * BANDS, 2**32 - 1, np.uint32)
    high = np.zeros(2 * BANDS, np.uint32)
    for start in range(0, len(values), 2048):
        hashes = (values[start : start + 2048] ^ _FLIP) * _FACTOR
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    one = mixed(low.astype(np.uint64) << np.uint64(32) | high)
    return mixed(one[::2] + mixed(one[1::2] + np.arange(BANDS, dtype=np.uint64))).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``(id, n_shingles, set_key, bands)``; documents with equal sets share ``set_key``, NULL for empty sets."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, bands = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            if len(shingles):
                sums = np.array([shingles.sum(), mixed(shingles).sum(), len(shingles)], np.uint64)
                keys.append(sums.tobytes())
                bands.append(signature_bands(shingles))
            else:
                keys.append(None)
                bands.append([])
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "set_key", "bands"],
        )

    return map_batches(docs, sign, "id long, n_shingles long, set_key binary, bands array<long>")


def similar_within(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index of the first set it is connected with by similar pairs.

    With two sides, only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    if side.any() and not side.all():
        linked &= side[:, None] != side
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first, len(sets)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == first).all():
            return first
        first = least


def links(docs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: pairs that connect all documents whose sets are similar, leaving out needless ones.

    ``signed`` has one row for each distinct set.
    """
    members = signed.select("id", F.explode("bands").alias("band"))
    buckets = (
        members.groupBy("band")
        .agg(F.count("*").alias("members"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
        .where("members > 1")
        # Similar documents meet in many bands; the same group is compared once.
        .groupBy("members", "who")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    )
    return links_within(docs, members.join(buckets, "band"), percent)


def links_within(docs: DataFrame, members: DataFrame, percent: int, width: int = WIDTH) -> DataFrame:
    """``(a, b)``: pairs that connect all similar sets of each bucket.

    ``members`` is ``(id, band, blocks)``: the bucket, and into how many blocks of
    about :data:`BLOCK` sets it is cut.  Every two blocks of a bucket are one group.
    """
    wanted = members.groupBy("id").agg(F.collect_list(F.struct("band", "blocks")).alias("buckets"))

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingle_set(t, width).tobytes() for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("buckets"), pa.array(found, pa.binary())], names=["id", "buckets", "shingles"]
        )

    schema = "id long, buckets array<struct<band: long, blocks: int>>, shingles binary"
    placed = (
        map_batches(docs.join(wanted, "id").select("id", "text", "buckets"), sets, schema)
        .select("id", "shingles", F.explode("buckets").alias("bucket"))
        .select("id", "shingles", "bucket.*")
        # A large bucket is compared block by block: each member meets every block of its bucket once.
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "shingles", "band", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        own = table.column("own").to_numpy()
        found = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        first = similar_within(found, own == own.max() if len(set(own)) > 1 else np.zeros(len(own), bool), percent)
        joined = first != np.arange(len(first))
        return pa.table({"a": ids[joined], "b": ids[first[joined]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return placed.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row.

    Documents are linked when ``100 * common >= percent * all`` of their
    shingles; a component is everything reachable by links, named by its
    smallest id, which is the one kept.  NULL and texts without words have no
    shingles and stay alone.  Ids are whole numbers and unique.  Columns other than the two
    named are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = signatures(rows).checkpoint()
    equal = signed.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"))
    joined = signed.join(equal, "set_key", "left").select(
        "id", "n_shingles", "bands", F.coalesce("first_id", "id").alias("first_id")
    )
    distinct = joined.where("id = first_id and n_shingles > 0").select("id", "bands")
    components = connected_components(links(rows, distinct, percent))
    named = components.withColumnRenamed("id", "first_id")
    return joined.join(named, "first_id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "first_id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "first_id")).alias("kept"),
    )
