"""Which fundings share their buyers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import SCORE_DECIMALS, rank_key
from ..operators.topk import top_k_per_group
from ..session import shared_dir
from ..sources.tables import Tables
from .catalog import candidate_ids

# Purchases of either side that meet in one task.  The first side is copied once per block of the second, and the other way round.
ROWS_PER_SIDE = 2_000_000
PARTNERS_PER_SIDE = 6_000_000
# Buyers of more fundings than this are added to a funding's counts one by one, all others together.
BUSY_BUYER = 200
COUNTED_AT_ONCE = 4_000_000

SHARED = "a long, b long, shared long, n_a long, n_b long"


def _groups(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, where the values of each start (with the end of the last), and all values in that order."""
    order = np.lexsort((values, keys))
    names, starts = np.unique(keys[order], return_index=True)
    return names, np.append(starts, len(keys)), values[order]


def _add_shared(counts: np.ndarray, buyers: np.ndarray, starts: np.ndarray, bought: np.ndarray) -> None:
    """Add 1 to the count of every funding that each of ``buyers`` bought."""
    sizes = starts[buyers + 1] - starts[buyers]
    busy = sizes > BUSY_BUYER
    for buyer in buyers[busy]:
        counts[bought[starts[buyer] : starts[buyer + 1]]] += 1
    buyers, sizes = buyers[~busy], sizes[~busy]
    step = max(1, COUNTED_AT_ONCE // max(1, BUSY_BUYER))
    for low in range(0, len(buyers), step):
        some, size = buyers[low : low + step], sizes[low : low + step]
        at = np.arange(size.sum()) + np.repeat(starts[some] - np.cumsum(size) + size, size)
        np.add.at(counts, bought[at], 1)


def shared_buyers(bought: DataFrame, k: int) -> DataFrame:
    """:data:`SHARED`: fundings with common buyers, the ``k`` closest ``b`` of each ``a`` and more.

    ``bought`` has every pair of ``user_id`` and ``funding_id`` once.  Fundings
    are dealt to blocks with all their buyers, and two blocks meet in one task.
    It counts the common buyers of one funding after the other, so the pairs of
    fundings, as many as the square of what a buyer bought, are never rows.
    """
    rows, parallel = bought.count(), bought.sparkSession.sparkContext.defaultParallelism
    partner_blocks = max(1, -(-rows // PARTNERS_PER_SIDE))
    blocks = max(-(-2 * parallel // partner_blocks), -(-rows // ROWS_PER_SIDE))
    block = lambda n: F.pmod(F.xxhash64("funding_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = bought.withColumn("ab", block(blocks)).withColumn("bb", every(partner_blocks))
    # Fresh column identities keep the two sides of the self-pairing apart.
    right = bought.select(*(F.col(c).alias(c) for c in bought.columns))
    right = right.withColumn("bb", block(partner_blocks)).withColumn("ab", every(blocks))

    def count(asking: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if asking.num_rows and others.num_rows:
            partners, place, n_b = np.unique(others["funding_id"].to_numpy(), return_inverse=True, return_counts=True)
            users, starts, theirs = _groups(others["user_id"].to_numpy(), place)
            fundings, ends, buyers = _groups(asking["funding_id"].to_numpy(), asking["user_id"].to_numpy())
            at = np.minimum(np.searchsorted(users, buyers), len(users) - 1)
            known = users[at] == buyers
            counts = np.zeros(len(partners), np.int32)
            for funding, low, high in zip(fundings, ends, ends[1:]):
                _add_shared(counts, at[low:high][known[low:high]], starts, theirs)
                near = np.flatnonzero(counts)
                shared = counts[near].astype(np.int64)
                counts[near] = 0
                near, shared = near[partners[near] != funding], shared[partners[near] != funding]
                close = np.floor(shared / np.sqrt((high - low) * n_b[near]) * 10.0**SCORE_DECIMALS + 0.5)
                if len(near) > k:
                    some = np.flatnonzero(close >= np.partition(close, len(near) - k)[len(near) - k])
                    # Partners are in the order of their ids, so a stable sort settles ties by the smaller id.
                    some = some[np.argsort(-close[some], kind="stable")[:k]]
                    near, shared = near[some], shared[some]
                whole = np.full(len(near), funding), partners[near], shared, np.full(len(near), high - low), n_b[near]
                found.append(np.array(whole, np.int64))
        return pa.table(list(np.concatenate(found, axis=1)), names=[c.split()[0] for c in SHARED.split(", ")])

    return left.groupBy("ab", "bb").cogroup(right.groupBy("ab", "bb")).applyInArrow(count, SHARED)


def also_bought(t: Tables, k: int = 10) -> DataFrame:
    """For each candidate, the ``k`` others whose buyers overlap most: ``shared / sqrt(buyers * buyers)``."""
    shared_dir(t.spark)
    bought = (
        t.purchases.select("user_id", "funding_id").join(candidate_ids(t), "funding_id", "left_semi").distinct().checkpoint()
    )
    found = shared_buyers(bought, k).withColumn("similarity", F.col("shared") / F.sqrt(F.col("n_a") * F.col("n_b")))
    top = top_k_per_group(found, ["a"], [rank_key(F.col("similarity")).desc(), F.col("b").asc()], k)
    return top.select(
        F.col("a").alias("funding_id"), F.col("rank").cast("int").alias("rank"), F.col("b").alias("other_id"),
        F.col("shared").alias("shared_buyers"), "similarity",
    )
