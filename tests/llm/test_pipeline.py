"""Every stage of the corpus pipeline, on made-up documents with odd rows, rows stored twice and none at all."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from fundscope.llm.common import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    prepare(spark)
    rng = random.Random(4)
    words = ["river", "stone", "lamp", "green", "seven", "paper", "cloud", "train", "salt", "window", "early", "north"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(60) + (" grobnik vexwort" * 4 if i % 5 == 0 else ""), "en", "ab"[i % 2], 0) for i in range(200)]
    long = text(300)
    rows += [(300, long, "en", "a", 0), (301, long, "en", "b", 0), (302, long + " ending", None, None, 0)]
    rows += [(400, None, None, None, None), (401, "", "en", "a", 0), (402, "x", None, "b", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(200)] + [(401, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_stages_take_effect(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, base)
    assert set(ids(docs)) - set(ids(clean)) == set(range(0, 200, 5))
    single = corpus_pipeline.drop_copies(spark, docs, base)
    # NULL counts as an empty text.
    assert set(ids(docs)) - set(ids(single)) == {300, 400}
    apart = corpus_pipeline.drop_near_copies(spark, docs, base)
    assert set(ids(docs)) - set(ids(apart)) == {301, 302}
    mixed = corpus_pipeline.mix_sources(spark, docs, base)
    assert set(ids(mixed)) <= set(ids(docs)) - {400, 401} and max(ids(mixed).values()) == 2
    for stage in (clean, single, apart, mixed):
        assert stage.columns == docs.columns


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_odd_tables(spark, base, name, stage):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert stage(spark, docs.limit(0), base).count() == 0
    twice = docs.where("doc_id >= 300").unionByName(docs.where("doc_id >= 300"))
    assert set(ids(stage(spark, twice, base))) <= set(ids(twice))


def test_whole_run(spark, base):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    left = set(ids(corpus_pipeline.run(spark, base)))
    assert left and not left & {*range(0, 200, 5), 300, 400, 401}
