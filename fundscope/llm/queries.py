"""The corpus operators applied to a folder of tables, as functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import exact_dedup, language, mixing, near_dedup, packing, substring_dedup, topk_search, toxicity, warc
from .common import default_tokenizer, held_out, read_table
from .hard_negatives import hard_negatives
from .set_join import similar_set_groups
from .whitening import whiten


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third of the labels."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    model = toxicity.fit(documents, labels)
    return toxicity.score(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out third of them."""
    documents = read_table(spark, base_dir, "documents")
    model = language.fit(documents.where(~held_out("doc_id")))
    found = language.identify(documents, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts: the largest id."""
    return exact_dedup.duplicate_groups(read_table(spark, base_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.mix(read_table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back from them."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies, linked at a similarity of 0.75."""
    return near_dedup.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens beside their lexical neighbours."""
    return packing.pack(read_table(spark, base_dir, "documents"), tokenizer_file or default_tokenizer())


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    return topk_search.top_scores(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document goes when strings of 100 bytes that occur earlier are removed."""
    return substring_dedup.remove_repeats(read_table(spark, base_dir, "documents")).drop("kept")


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hundredth vector and its nearest of the same label, those of other labels that score almost as high.

    Every seventh label is moved on by one first, which stands for the labelling errors that mining has to cope with.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings along their four main components, scaled to unit variance."""
    return whiten(read_table(spark, base_dir, "embeddings"))


def similar_shingle_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of documents whose four-word shingles agree to 85%."""
    return similar_set_groups(read_table(spark, base_dir, "documents"))
