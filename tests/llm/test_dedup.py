"""Duplicate removal against brute force over small, made-up texts."""

import hashlib
import re

import numpy as np
import pytest

from fundscope.llm.common import prepare
from fundscope.llm.exact_dedup import duplicate_groups
from fundscope.llm.near_dedup import near_duplicate_groups
from fundscope.llm.set_join import similar_set_groups
from fundscope.llm.substring_dedup import remove_repeats
from fundscope.llm.suffixes import SuffixBlock, difference_cover

SCHEMA = "doc_id long, text string, id string, digest string, start int"


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, repeats inside a text, and odd ones."""
    rng = np.random.default_rng(3)
    words = lambda n: ["".join(rng.choice(list("abcdeé"), 5)) for _ in range(n)]
    passage, out = " ".join(words(60)), []
    for n in range(60):
        own = words(80)
        out += [" ".join(own), " ".join(own[:40]) + " " + passage + " " + " ".join(own[40:])]
        own[n % 80] = "Edited"
        out.append(" ".join(own).upper() if n % 2 else " ".join(own))
    return [*out, *out[:5], None, None, "", " \n", "one two", "ONE\ttwo", "a" * 500, "ab" * 40000, passage * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    prepare(spark)
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i * 7, t, "x", None, 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_exact_groups(docs, texts, keep, best):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i * 7)
    want = {
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }
    got = duplicate_groups(docs, keep=keep, runs=10, fan_in=3)
    assert rows(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def linked(texts, width, percent):
    """Size of every text's set of shingles and the first text that it is linked to, over all pairs."""
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    name = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    return [len(s) for s in sets], name


def test_near_groups(docs, texts):
    sizes, name = linked(texts, 5, 75)
    want = {(i * 7, sizes[i], name[i] * 7, name[i] == i) for i in range(len(texts))}
    assert rows(near_duplicate_groups(docs), "doc_id", "n_shingles", "component_id", "kept") == want


def test_similar_sets(docs, texts):
    sizes, name = linked(texts, 4, 85)
    assert rows(similar_set_groups(docs), "doc_id", "n_shingles", "component_id") == {
        (i * 7, sizes[i], name[i] * 7) for i in range(len(texts))
    }


def test_similar_sets_that_share_common_tokens(spark):
    """Many different texts with one sentence in common, and a chain of near copies without a centre."""
    rng = np.random.default_rng(8)
    words = lambda n: ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n)]
    sentence, chain, texts = words(30), words(100), []
    texts += [" ".join(sentence + words(6)) for _ in range(80)]
    for n in range(12):
        chain = chain[4:] + words(4)
        texts.append(" ".join(chain))
    sizes, name = linked(texts, 4, 85)
    assert len(set(name[80:])) == 1
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows(similar_set_groups(frame), "doc_id", "n_shingles", "component_id")
    assert got == {(i, sizes[i], name[i]) for i in range(len(texts))}


def test_similar_sets_with_a_repeated_id(spark):
    """Two texts under one id: each row stays, and both connect the id to their near copies."""
    one, other = " ".join("abcdefghijklmnop"), " ".join("qrstuvwxyz012345")
    frame = spark.createDataFrame([(3, one), (3, other), (3, other), (5, one), (4, other)], "doc_id long, text string")
    found = similar_set_groups(frame).collect()
    assert sorted(r["doc_id"] for r in found) == [3, 3, 3, 4, 5] and {r["component_id"] for r in found} == {3}


def test_repeated_passages(docs, texts):
    seen, want = set(), set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        change = np.zeros(len(data) + 1, int)
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                change[k] += 1
                change[k + 100] -= 1
            seen.add(part)
        gone = np.cumsum(change[:-1]) > 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.add((i * 7, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    got = rows(remove_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    assert {(*r[:5], bytes(r[5])) for r in got} == want


def test_a_row_stored_twice_does_not_repeat_itself(spark):
    rng = np.random.default_rng(6)
    own, other = ("".join(rng.choice(list("abcdefgh"), 400)) for _ in range(2))
    table = [(1, own), (1, own), (2, other + own[100:300]), (2, other + own[100:300]), (3, other)]
    frame = spark.createDataFrame(table, "doc_id long, text string")
    for parts in (1, 4):
        got = remove_repeats(frame.repartition(parts)).collect()
        assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 0), (1, 0), (2, 200), (2, 200), (3, 400)]


def test_suffix_order_with_long_ties():
    assert (difference_cover()[1] < 32).all()
    data = (b"abcab" * 60 + b"x" + b"abcab" * 50) * 2
    block = SuffixBlock(np.frombuffer(data, np.uint8), 100)
    order = block.sort(np.arange(len(data) - 100))
    parts = [data[k : k + 100] for k in order]
    assert parts == sorted(parts)
    assert block.same_as_previous(order).tolist() == [False, *(a == b for a, b in zip(parts, parts[1:]))]


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (duplicate_groups, near_duplicate_groups, remove_repeats, similar_set_groups):
        assert operator(none).count() == 0
