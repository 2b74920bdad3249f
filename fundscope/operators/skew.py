"""A join that deals the rows of very frequent keys to several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent when it holds more than this fraction of the rows, so there are fewer frequent keys than this.
SHARES = 1000


def split_join(
    many: DataFrame,
    few: DataFrame,
    key: str,
    spread: str,
    how: str = "inner",
    shares: int = SHARES,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``many`` joined with ``few`` on ``key``, where one key may hold most rows of ``many``.

    A key with more than ``1 / shares`` of the rows of ``many`` is cut into
    parts by the hash of ``spread``, a column whose values differ between the
    rows of one key; its rows of ``few`` are copied once per part.  Counting
    aggregates before its shuffle, and the fewer than ``shares`` frequent keys
    are small enough to broadcast at any size.  ``how`` is ``inner`` or ``left``.
    Where ``many`` is costly to compute twice, ``counted`` is a stored table with the same keys.
    """
    counted = many if counted is None else counted
    sizes = counted.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counted.agg(F.count(F.lit(1)).alias("n")).scalar()
    frequent = sizes.where(F.col("_rows") * shares > total).select(
        key, F.ceil(F.col("_rows") * shares / total).cast("int").alias("_parts")
    )
    frequent = F.broadcast(frequent)
    parts = F.coalesce("_parts", F.lit(1))
    left = many.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("_parts")
    right = few.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return left.join(right, [key, "_part"], how).drop("_part")
