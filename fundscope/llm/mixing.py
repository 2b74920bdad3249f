"""Mix sources to target weights with a low-discrepancy schedule.

The words of each source, in shuffled document order, form one stream that is
cut into blocks of equal length.  The mix is a sequence of places.  The points
of the golden-ratio sequence, mapped through the cumulative weights of the
sources, say which source fills a place, so that every stretch keeps the wanted
proportions.  A source's places, ranked, take its blocks in turn.  It has as many
as its target needs, the last one shorter, so that even a source smaller than a
block gets its share.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD

# Golden-ratio steps in whole numbers: CELLS is prime, and STEP / CELLS is nearest to 0.6180339887.
CELLS = 2_147_483_647
STEP = 1_327_217_884
STRETCH = 65_536  # places that one row lists
BROADCAST_SOURCES = 100_000  # beyond it, rows meet their source in a shuffle
ZONES = 4_096  # parts of the range of points


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """``(source_no, source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``total_share`` of all words.  No source gets more than ``max_repeats``
    times its own words; what it can't use goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("*", number.alias("source_no"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    )
    # Sources reach their limits in this order as the level (words per unit of weight) rises.
    order = [F.col("limit") / F.col("weight"), F.col("source_no")]
    before = everything.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = everything.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", level)
    # Past the last source that is full, levels only fall again: the highest one in reach is the common level.
    free = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(free * F.col("weight"), F.col("limit")))
    return levels.select("source_no", "source", "source_size", target.alias("target"))


def numbered(rows: DataFrame, group: str, slice_col: str, order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``start``: the total ``amount`` before each row of its group, in slice and row order.

    Rows are few bytes each, so Spark may take them for the side to broadcast; the merge hints here and below prevent it.
    Totals are taken per slice first, so no task sorts a whole group.
    """
    rows = rows.withColumn("amount", amount)
    totals = rows.groupBy(group, slice_col).agg(F.sum("amount").alias("slice_amount"))
    earlier = Window.partitionBy(group).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, slice_col, F.coalesce(F.sum("slice_amount").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(group, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("start", F.coalesce(F.sum("amount").over(within), F.lit(0)))
        .join(starts.hint("merge"), [group, slice_col])
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("amount", "offset")
    )


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The mix as ``(source_no, turn, block_no, words, place)``: in order of ``place``, the blocks of words to take.

    Every place has a point of the golden-ratio sequence.  The sources share the
    range of the points by the slots they need, and a place belongs to the source
    whose interval holds its point.  ``turn`` ranks the places of a source from 0;
    once its blocks run out, they start again.  The points miss a source's number
    of slots by a few: places beyond it are left out, and missing ones follow at
    the end.  A slot takes the first ``words`` of its block: all of them, but in
    the last slot only what the target still lacks.
    """
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    left = wanted % size
    slots = F.floor(wanted / size) * F.ceil(size / block) + F.ceil(left / block)
    details = F.struct("source_size", F.ceil(size / block).alias("blocks"), slots.alias("slots"), left.alias("left"))
    everything = Window.partitionBy(F.lit(0))
    so_far = F.sum("slots").over(everything.orderBy("source_no"))
    all_slots = F.sum("slots").over(everything)
    sources = (
        targets.where("source_size > 0 and round(target) > 0")
        .select("source_no", details.alias("source"), slots.alias("slots"))
        .select(
            "*",
            all_slots.alias("all_slots"),
            F.round((so_far - F.col("slots")) / all_slots * CELLS).cast("long").alias("low"),
            F.round(so_far / all_slots * CELLS).cast("long").alias("high"),
        )
    )
    # In two steps, so that no task lists all places.
    stretches = sources.agg(F.max("all_slots").alias("all_slots")).withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), F.floor((F.col("all_slots") - 1) / STRETCH)))
    )
    last = F.least(F.col("all_slots"), (F.col("stretch") + 1) * STRETCH) - 1
    places = stretches.repartition("stretch").select("stretch", F.explode(F.sequence(F.col("stretch") * STRETCH, last)).alias("place"))
    points = places.withColumn("point", F.col("place") % CELLS * STEP % CELLS)
    # Points and intervals meet by zone, so that a place is compared only with the sources near its point.
    zone = lambda point: F.floor(point * ZONES / CELLS)
    intervals = sources.where("low < high").select(
        "source_no", "source", "low", "high", F.explode(F.sequence(zone(F.col("low")), zone(F.col("high") - 1))).alias("zone")
    )
    drawn = (
        points.withColumn("zone", zone(F.col("point")))
        .join(intervals.hint("merge"), "zone")
        .where("low <= point and point < high")
        .select("source_no", "source", "stretch", "place")
    )
    ranked = numbered(drawn, "source_no", "stretch", ["place"], F.lit(1)).withColumnRenamed("start", "turn")
    counts = drawn.groupBy("source_no").agg(F.count("*").alias("drawn"))
    first = F.coalesce("drawn", F.lit(0))
    missing = (
        sources.join(counts, "source_no", "left")
        .where(first < F.col("slots"))
        .select("source_no", "source", "all_slots", F.explode(F.sequence(first, F.col("slots") - 1)).alias("turn"))
        .withColumn("place", F.col("all_slots") + F.col("turn"))
    )
    columns = ["source_no", "source.*", "turn", "place"]
    block_no = F.col("turn") % F.col("blocks")
    stop = F.when((F.col("turn") == F.col("slots") - 1) & (F.col("left") > 0), F.col("left")).otherwise(size)
    return (
        ranked.select(*columns)
        .unionByName(missing.select(*columns))
        .where("turn < slots")
        .select("source_no", "turn", block_no.alias("block_no"), F.least(F.lit(block), stop - block_no * block).alias("words"), "place")
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block: int = 64,
    slices: int = 1024,
    max_repeats: int = 2,
) -> DataFrame:
    """``(id, size, source_size, target, taken)`` for every row: how many of its words the mix takes.

    A size is a number of words, 0 for NULL and empty texts, of which nothing
    is taken.  Repeats count: no row gives more than ``max_repeats`` times its
    size.  The result is the same on every run.  Rows that repeat an id count each.
    Columns other than the three named are not read.
    """
    placed, parts = _scheduled(docs, id_col, text_col, source_col, block, slices, max_repeats)
    row = ["id", "source_no", "start", "size"]
    taken = parts.groupBy(*row).agg(F.sum("words").alias("taken"))
    return placed.join(taken.hint("merge"), row, "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_sequence(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block: int = 64,
    slices: int = 1024,
    max_repeats: int = 2,
) -> DataFrame:
    """The order of the mix as ``(place, source, id, first_word, words)``: which words of which row stand at each place.

    Words of a row count from 0.  Rows that share a place follow each other in the block that the place takes.
    """
    parts = _scheduled(docs, id_col, text_col, source_col, block, slices, max_repeats)[1]
    return parts.select("place", "source", F.col("id").alias(id_col), "first_word", "words")


def _scheduled(docs, id_col, text_col, source_col, block, slices, max_repeats) -> tuple[DataFrame, DataFrame]:
    """All rows with their start in the stream of their source, and the parts of them that the mix takes."""
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    targets = source_targets(sized, max_repeats=max_repeats).checkpoint()
    near = F.broadcast(targets) if targets.count() <= BROADCAST_SOURCES else targets
    h = F.xxhash64("id")
    rows = (
        sized.join(near, sized["source"].eqNullSafe(near["source"]))
        .select("id", "size", "source_no", sized["source"], "source_size", "target", h.alias("h"), F.pmod(h, F.lit(slices)).alias("slice"))
    )
    placed = numbered(rows, "source_no", "slice", ["h", "id"], F.col("size"))
    end = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").select(
        "id",
        "source_no",
        "source",
        "start",
        "size",
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block_no"),
    )
    first = F.col("block_no") * block
    begin = F.greatest("start", first)
    parts = (
        pieces.join(schedule(targets, block).withColumnRenamed("words", "block_words").hint("merge"), ["source_no", "block_no"])
        .withColumn("words", F.least(end, first + F.col("block_words")) - begin)
        .where("words > 0")
        .select("place", "source_no", "source", "id", "start", "size", (begin - F.col("start")).alias("first_word"), "words")
    )
    return placed, parts


def first_words(text: str | None, count: int | None) -> str | None:
    """``text`` up to the end of its word number ``count``; NULL stays NULL."""
    for n, word in enumerate(re.finditer(WORD, text or ""), 1):
        if n == count:
            return text[: word.end()]
    return text


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as it is taken.

    The document at which a source's share ends gives only its first words.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    taken = mix(docs, **options).where("taken > 0").select(
        F.col(id_col).alias("mixed_id"),
        F.floor(F.col("taken") / F.col("size")).cast("int").alias("mixed_turns"),
        (F.col("taken") % F.col("size")).cast("int").alias("mixed_words"),
    ).dropDuplicates(["mixed_id"])
    # One entry per copy: NULL for a whole document, the number of words for the one that is cut.
    whole = F.array_repeat(F.lit(None).cast("int"), F.col("mixed_turns"))
    cut = F.filter(F.array("mixed_words"), lambda words: words > 0)
    rows = docs.join(taken, docs[id_col] == taken["mixed_id"]).withColumn("mixed_words", F.explode(F.concat(whole, cut)))
    to_cut = F.when(F.col("mixed_words").isNotNull(), F.col(text_col))
    text = F.coalesce(F.udf(first_words, "string", useArrow=True)(to_cut, "mixed_words"), text_col)
    return rows.withColumn(text_col, text).select(*docs.columns)
