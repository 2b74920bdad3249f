"""Structured Streaming jobs over arriving order and review rows.

Every job takes a streaming DataFrame of raw rows (any source: files, Kafka,
...), the static tables it joins, an output folder and a checkpoint folder,
and returns the started query.  Exactly-once results come from Spark's
checkpointed offsets and state plus idempotent sinks: the Parquet file
sink, or per-batch partitions (:mod:`.tables`) that a replayed batch
rewrites.  Copies of a row are dropped by key with the key kept in state,
so a copy arriving in a later batch or after a restart is still dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans import catalog, checks, recommend, summaries
from ..sources.tables import SCHEMAS, Tables
from . import tables as bt

# Order rows may arrive this late after their order time and still count in their hour.
LATENESS = "10 days"

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Store what a batch changed, not all files of the state, and don't look every key up just to count them.
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _prepare(spark: SparkSession) -> None:
    """Keep large keyed state in RocksDB (off-heap, spilled to local disk, checkpointed), where nothing else is set."""
    for key, value in STATE_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` arriving as Parquet files in ``folder``, with the declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _foreach(df: DataFrame, checkpoint: str, mode: str, fn: Callable[[DataFrame, int], None], trigger) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return _start(w, trigger)


# ---------------------------------------------------------------- orders


def purchase_dedup(orders: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append every order once to a Parquet table, dropping copies across batches and restarts."""
    _prepare(orders.sparkSession)
    w = (
        orders.dropDuplicates(["order_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(w, trigger)


def user_tag_weights(orders: DataFrame, static: Tables, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep each user's purchased quantity per exact tag name current; changed rows per batch."""
    _prepare(orders.sparkSession)
    links = catalog.funding_tag_counts(static).where(F.col("tag_name").isNotNull())
    weights = (
        orders.dropDuplicates(["order_id"])
        .join(links, "funding_id", "inner")
        .groupBy("user_id", "tag_name")
        .agg(F.sum(F.coalesce(F.col("qty"), F.lit(0)) * F.col("links")).cast("bigint").alias("qty"))
    )
    return _foreach(weights, checkpoint, "update", lambda df, b: bt.write_batch(df, out_path, b), trigger)


def read_user_tag_weights(spark: SparkSession, out_path: str) -> DataFrame:
    return bt.read_latest(spark, out_path, ["user_id", "tag_name"]).select("user_id", "tag_name", "qty")


def hourly_funding_orders(orders: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Orders and units per funding and hour, late rows (up to 10 days) updating their hour."""
    _prepare(orders.sparkSession)
    # Watermarks need an instant; the stored wall-clock time is read as UTC so
    # that hour windows do not depend on the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("ordered_at")))
    hourly = (
        orders.withColumn("event_time", event)
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(["order_id"])
        .groupBy("funding_id", F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast("bigint").alias("units"),
        )
        .select(
            "funding_id",
            F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), epoch).alias("window_start"),
            "orders",
            "units",
        )
    )
    return _foreach(hourly, checkpoint, "update", lambda df, b: bt.write_batch(df, out_path, b), trigger)


def read_hourly_funding_orders(spark: SparkSession, out_path: str) -> DataFrame:
    return bt.read_latest(spark, out_path, ["funding_id", "window_start"]).select(
        "funding_id", "window_start", "orders", "units"
    )


def recommendation_refresh(
    orders: DataFrame, static: Tables, out_path: str, history_path: str, checkpoint: str, as_of=None, trigger=None
) -> StreamingQuery:
    """Recompute the recommendations of users with new orders after each batch.

    New distinct orders are appended to the job's own order history, which is
    stored in parts by user; the users they name are recomputed over their
    parts of that history and their rows replace earlier rows.  A user's recommendations depend only on the user's own
    orders, so untouched users keep correct rows.  Users without orders are
    written once, before the first batch, from an empty history.
    """
    spark = orders.sparkSession
    _prepare(spark)

    def tables_with(purchases: DataFrame) -> Tables:
        frames = {name: static.table(name) for name in
                  ("users", "stores", "products", "fundings", "tags", "funding_tags", "funding_images", "reviews")}
        return Tables.from_frames(spark, purchases=purchases, **frames)

    if not bt.exists(spark, out_path):
        empty = spark.createDataFrame([], SCHEMAS["purchases"])
        bt.write_batch(recommend.recommendations(tables_with(empty), as_of), out_path, -1)

    def fn(batch: DataFrame, batch_id: int) -> None:
        stored = bt.append_history(batch, history_path, batch_id, "user_id", spark)
        touched = stored.select("user_id").distinct().checkpoint()
        history = stored if touched.isEmpty() else bt.read_history(touched, history_path, "user_id")
        recs = recommend.recommendations(tables_with(history), as_of, user_ids=touched).checkpoint()
        # A row with nothing but the user says that no recommendation is left.
        without = touched.toDF("userId").join(recs, "userId", "left_anti")
        bt.write_batch(recs.unionByName(without, allowMissingColumns=True), out_path, batch_id)

    return _foreach(orders.dropDuplicates(["order_id"]), checkpoint, "append", fn, trigger)


def read_recommendations(spark: SparkSession, out_path: str) -> DataFrame:
    return bt.read_latest_groups(spark, out_path, ["userId"])


# ---------------------------------------------------------------- reviews


def rating_stats(reviews: DataFrame, static: Tables, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep each known product's mean rating and review count current."""
    _prepare(reviews.sparkSession)
    products = static.products.select("product_id").distinct()
    stats = (
        reviews.dropDuplicates(["review_id"])
        .join(products, "product_id", "inner")
        .groupBy("product_id")
        .agg(
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
            F.count(F.lit(1)).alias("review_cnt"),
        )
        .select(
            "product_id",
            F.try_divide(F.col("rating_sum"), F.col("rated")).alias("avg_rating"),
            "review_cnt",
        )
    )
    return _foreach(stats, checkpoint, "update", lambda df, b: bt.write_batch(df, out_path, b), trigger)


def read_rating_stats(spark: SparkSession, out_path: str) -> DataFrame:
    return bt.read_latest(spark, out_path, ["product_id"]).select("product_id", "avg_rating", "review_cnt")


LATEST_FIELDS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("content", T.StringType()),
        T.StructField("created_us", T.LongType()),
    ]
)
LATEST_STATE = T.StructType(
    [
        T.StructField("review_ids", T.ArrayType(T.LongType())),
        T.StructField("ratings", T.ArrayType(T.DoubleType())),
        T.StructField("contents", T.ArrayType(T.StringType())),
        T.StructField("created_us", T.ArrayType(T.LongType())),
    ]
)


def _window_merge(n: int):
    """Merge a product's kept window (state) with its new reviews; emit the new window."""

    fields = ["review_id", "rating", "content", "created_us"]
    # NULL times first, then the newest; of the same time, the larger id.
    place = lambda row: (row[3] is not None, -(row[3] or 0), -row[0])
    plain = lambda values, kind: [None if v is None or v != v else kind(v) for v in values]

    def fn(key, pdfs, state):
        import pandas as pd

        # A product has few new reviews at a time, so plain lists are merged much faster than data frames.
        rows = {}
        for pdf in pdfs:
            ids, ratings, contents, created = (pdf[c].tolist() for c in fields)
            for row in zip(ids, plain(ratings, float), contents, plain(created, int)):
                rows.setdefault(row[0], row)
        for row in zip(*state.get) if state.exists else ():
            rows.setdefault(row[0], row)
        ids, ratings, contents, created = (list(c) for c in zip(*sorted(rows.values(), key=place)[:n]))
        state.update((ids, ratings, contents, created))
        yield pd.DataFrame(
            {
                "product_id": [key[0]] * len(ids),
                "rank": range(1, len(ids) + 1),
                "review_id": ids,
                "rating": ratings,
                "content": contents,
                "created_us": pd.array(created, dtype="Int64") if None in created else created,
            }
        )

    return fn


def latest_reviews(reviews: DataFrame, out_path: str, checkpoint: str, n: int = summaries.LATEST_REVIEWS,
                   trigger=None) -> StreamingQuery:
    """Keep each product's ``n`` newest reviews in keyed state; touched products get their window rewritten.

    The state of a product is its current window (at most ``n`` reviews), so
    it stays bounded however many reviews the product receives.  A new review
    enters only if it is newer than the oldest kept one; a copy of a kept
    review is merged away by its id, and a copy of a displaced review is as
    old as the original, so it stays out.
    """
    spark = reviews.sparkSession
    _prepare(spark)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = reviews.select(
        "product_id",
        "review_id",
        "rating",
        "content",
        F.timestamp_diff("MICROSECOND", epoch, F.col("created_at")).alias("created_us"),
    )
    windows = rows.groupBy("product_id").applyInPandasWithState(
        _window_merge(n), LATEST_FIELDS, LATEST_STATE, "update", "NoTimeout"
    )

    def fn(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "product_id",
            "rank",
            "review_id",
            "rating",
            "content",
            F.timestamp_add("MICROSECOND", F.col("created_us"), epoch).alias("created_at"),
        )
        bt.write_batch(out, out_path, batch_id)

    return _foreach(windows, checkpoint, "update", fn, trigger)


def read_latest_reviews(spark: SparkSession, out_path: str) -> DataFrame:
    return bt.read_latest_groups(spark, out_path, ["product_id"]).select(
        "product_id", "rank", "review_id", "rating", "content", "created_at"
    )


def review_quarantine(reviews: DataFrame, static: Tables, clean_path: str, quarantine_path: str, checkpoint: str,
                      trigger=None) -> StreamingQuery:
    """Validate distinct reviews as they arrive; clean ones and problem ones go to separate tables."""
    spark = reviews.sparkSession
    _prepare(spark)
    distinct = reviews.dropDuplicates(["review_id"])
    cols = [f.name for f in SCHEMAS["reviews"].fields]

    def fn(batch: DataFrame, batch_id: int) -> None:
        p = checks.review_problems(batch, static.products, static.users).persist()
        bt.write_batch(p.where(F.size("problems") == 0).select(*cols), clean_path, batch_id)
        bt.write_batch(p.where(F.size("problems") > 0).select(*cols, "problems"), quarantine_path, batch_id)
        p.unpersist()

    return _foreach(distinct, checkpoint, "append", fn, trigger)


def read_quarantine_problems(spark: SparkSession, quarantine_path: str) -> DataFrame:
    q = bt.read_all(spark, quarantine_path)
    return q.select("review_id", F.explode("problems").alias("problem"))


def review_summary_refresh(reviews: DataFrame, out_path: str, history_path: str, checkpoint: str,
                           trigger=None) -> StreamingQuery:
    """Recompute the summaries of products with new distinct reviews and replace their rows."""
    spark = reviews.sparkSession
    _prepare(spark)

    def fn(batch: DataFrame, batch_id: int) -> None:
        stored = bt.append_history(batch, history_path, batch_id, "product_id", spark)
        touched = stored.select("product_id").distinct()
        history = stored if touched.isEmpty() else bt.read_history(touched, history_path, "product_id")
        t = Tables.from_frames(spark, reviews=history)
        bt.write_batch(summaries.review_summaries(t, product_ids=touched), out_path, batch_id)

    return _foreach(reviews.dropDuplicates(["review_id"]), checkpoint, "append", fn, trigger)


def read_review_summaries(spark: SparkSession, out_path: str) -> DataFrame:
    return bt.read_latest(spark, out_path, ["product_id"]).select("product_id", "positive", "negative")


__all__ = [
    "purchase_dedup",
    "user_tag_weights",
    "hourly_funding_orders",
    "recommendation_refresh",
    "rating_stats",
    "latest_reviews",
    "review_quarantine",
    "review_summary_refresh",
]
