import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundscope.llm.common import default_tokenizer, prepare
from fundscope.llm.mixing import mix, mixed_documents, mixed_sequence
from fundscope.llm.packing import pack
from fundscope.llm.topk_search import top_scores
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of 0 to 900 words from sources of very different size, one of them NULL."""
    prepare(spark)
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("aeinrst"), rng.integers(1, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.integers(0, 900))), [None, "a", "b", "b", "b", "c"][i % 6], 1) for i in range(240)]
    rows += [(900, None, "a", 1), (901, "", None, 1), (902, "x   y \n\n\n z<|endoftext|> é  ", "b", 1), (903, "w " * 9000, "c", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_reaches_targets(docs):
    got = mix(docs, block=16).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == 244
    by_source = defaultdict(list)
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source[r["source"]].append(r)
    weights, targets = {"a": 5, "b": 2, "c": 1, None: 5}, {}
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    left, free = 1.5 * sum(sizes.values()), dict(weights)
    while free:  # fill the sources that reach their limit, then share the rest again
        level = left / sum(free.values())
        full = [s for s, w in free.items() if level * w > 2 * sizes[s]]
        for s in full or list(free):
            targets[s] = min(2 * sizes[s], level * free[s])
            left -= targets[s]
            del free[s]
    for s, rs in by_source.items():
        assert rs[0]["target"] == pytest.approx(targets[s])
        assert sum(r["taken"] for r in rs) == pytest.approx(targets[s], rel=0.02)
    again = {(r["doc_id"], r["taken"]) for r in mix(docs.repartition(7), block=16).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in got}
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in mixed_documents(docs, block=16).collect())
    assert words == sum(r["taken"] for r in got)


def test_every_stretch_of_the_mix_keeps_its_proportions(docs):
    parts = mixed_sequence(docs, block=16).collect()
    taken, total = defaultdict(int), defaultdict(int)
    for r in parts:
        taken[r["doc_id"]] += r["words"]
        total[r["source"]] += r["words"]
    assert taken == {r["doc_id"]: r["taken"] for r in mix(docs, block=16).collect() if r["taken"]}
    places = sorted({r["place"] for r in parts})
    share = {source: words / sum(total.values()) for source, words in total.items()}
    for start in range(0, len(places) - 500, 500):
        within = defaultdict(int)
        for r in parts:
            if places[start] <= r["place"] < places[start + 500]:
                within[r["source"]] += r["words"]
        for source, wanted in share.items():
            assert within[source] / sum(within.values()) == pytest.approx(wanted, abs=0.02)


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "w " * 3000, "large", 1) for i in range(20)] + [(100 + i, "w " * (5 + i % 50), f"s{i:03}", 1) for i in range(200)]
    for r in mix(spark.createDataFrame(rows, SCHEMA)).where("source_size < 3000").collect():
        assert r["taken"] == round(r["target"])


def test_packing_holds_every_token_once(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    plain = Tokenizer.from_file(default_tokenizer())
    ids = {r["doc_id"]: np.array(plain.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4") for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, default_tokenizer(), shard=50).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (r["doc_tokens"], r["ids_crc32"]) == (len(ids[r["doc_id"]]), zlib.crc32(part.tobytes()))
    for doc, own in pieces.items():
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:n]) for n in range(len(own))]
        assert sum(r["length"] for r in own) == len(ids[doc])
    assert set(pieces) == set(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:n]) for n in range(len(own))]
        total = sum(r["length"] for r in own)
        assert total <= 1024 and total & (total - 1) == 0
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


def test_top_scores_equal_a_full_comparison(spark):
    rng = np.random.default_rng(8)
    vectors = [v.tolist() for v in np.vstack([rng.normal(size=(400, 6)), np.repeat(rng.normal(size=(3, 6)), 60, axis=0)])]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, score long")
    got = top_scores(table, F.col("vec_id") % 10 == 0, k=4, data_block=150, query_block=20)
    whole = np.floor(1024 * np.array(vectors, np.float32).astype(float))
    want = set()
    for q in range(0, len(vectors), 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:4]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    assert top_scores(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_packing_brings_related_documents_together(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up texts on eight topics with words of their own, stored in turn.
    rng = np.random.default_rng(3)
    words = [["".join(rng.choice(list("abcdefghiklmnoprstuw"), 6)) for _ in range(40)] for _ in range(8)]
    rows = [(i, " ".join(rng.choice(words[i % 8], 60))) for i in range(1600)]
    table = prepare(spark).createDataFrame(rows, "doc_id long, text string").repartition(16)
    topics = defaultdict(list)
    for r in pack(table, default_tokenizer(), shard=200).collect():
        topics[r["sequence_id"]].append(r["doc_id"] % 8)
    pairs = [a == b for own in topics.values() for a, b in zip(own, own[1:])]
    assert sum(pairs) >= 0.9 * len(pairs)


def test_long_documents_are_matched_by_their_whole_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up texts: the long one is about the first topic, but ends in one word of the second.
    rng = np.random.default_rng(4)
    words = [["".join(rng.choice(list("abcdefghiklmnoprstuw"), 6)) for _ in range(20)] for _ in range(5)]
    plain = Tokenizer.from_file(default_tokenizer())
    text = " ".join(words[0])
    while len(plain.encode(text).ids) < 1024:
        text += " " + " ".join(words[0])
    rows = [(0, text + f" {words[1][0]}" * 90)] + [(i, " ".join(words[i % 5])) for i in range(5, 55)]
    got = pack(prepare(spark).createDataFrame(rows, "doc_id long, text string"), default_tokenizer()).collect()
    end = next(r for r in got if r["doc_id"] == 0 and r["start"] == 1024)
    after = [r for r in got if r["sequence_id"] == end["sequence_id"] and r["offset"] == end["offset"] + end["length"]]
    assert [r["doc_id"] % 5 for r in after] == [0]


def test_small_sources_reach_their_targets(spark):
    # Made-up texts: one large source and many that are smaller than a block.
    rows = [(i, "w " * 500, "large") for i in range(40)] + [(100 + i, "w " * (5 + i), f"s{i:02}") for i in range(58)]
    got = mix(prepare(spark).createDataFrame(rows, "doc_id long, text string, source string")).collect()
    small = [r for r in got if r["doc_id"] >= 100]
    assert len(small) == 58 and all(abs(r["taken"] - r["target"]) <= 0.5 for r in small)
    large = [r for r in got if r["doc_id"] < 100]
    assert abs(sum(r["taken"] for r in large) - large[0]["target"]) <= 0.5


def test_ties_below_zero_and_vectors_of_different_length(spark):
    """All scores of the query are equal and negative, so only the smallest ids may come back."""
    rows = [(0, [-1.0, 0.0])] + [(i, [1.0] if i % 2 else [1.0, 0.0]) for i in range(1, 1500)]
    got = top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got.collect()) == [(n, n, -(1024**2)) for n in range(1, 11)]


def test_a_row_stored_twice_is_taken_at_most_twice_each(spark):
    rows = [(i, f"w{i} " * 60, "a") for i in range(20)] + [(3, "w3 " * 60, "a"), (4, None, "a"), (4, None, "a")]
    docs = prepare(spark).createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs, block=16).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    assert sum(r["taken"] for r in got) == pytest.approx(got[0]["target"], abs=1)


def test_copies_of_a_document_never_share_a_sequence(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i % 40, f"word{i % 40} and some more text " * (5 + i % 40)) for i in range(80)]
    got = pack(prepare(spark).createDataFrame(rows, "doc_id long, text string"), default_tokenizer()).collect()
    places = [(r["sequence_id"], r["doc_id"], r["start"]) for r in got]
    assert len(set(places)) == len(places)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append(r)
    for own in sequences.values():
        spans = sorted((r["doc_id"], r["start"], r["start"] + r["length"]) for r in own)
        assert all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(spans, spans[1:]))
