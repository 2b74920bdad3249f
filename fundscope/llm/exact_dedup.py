"""Exact duplicates by grouping text digests in rounds.

Every row's text is reduced to a digest, and rows are spread over many runs.
Each round groups a few neighbouring runs into one that holds one entry per
distinct text, until a single run is left.  A text that fills a third of the
table has therefore shrunk to one entry per run before runs meet.  Everything
is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["digest", "check"]


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "largest",
    runs: int = 64,
    fan_in: int = 8,
) -> DataFrame:
    """One row per input row: ``(id, keep_id, group_size, kept, text_sha256)``.

    Texts are equal when their bytes are; NULL counts as the empty text.  Of
    equal texts, the row with the ``keep`` ("largest" or "smallest") id stays.
    A digest match is confirmed by the length and a second, independent hash.
    Rows that repeat an id with the same text are all kept.  Columns other than
    the two named are not read.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.sha2(text, 256).alias("digest"),
        F.struct(F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("hash")).alias("check"),
    )
    level = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"), F.lit(1).cast("long").alias("size"))
    while True:
        level = level.groupBy("run", *KEY).agg(best("id").alias("id"), F.sum("size").alias("size"))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in))
    groups = level.select(*KEY, F.col("id").alias("keep_id"), F.col("size").alias("group_size"))
    return rows.join(groups, KEY).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
