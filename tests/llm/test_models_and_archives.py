import hashlib
import os

import pytest

from fundscope.llm import language, queries, secrets, toxicity, warc
from fundscope.llm.common import prepare
from fundscope.session import scratch_path


@pytest.fixture(scope="module")
def odd_texts(spark):
    prepare(spark)
    return spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 34", 0.5), (4, "é" * 300_000, 0.5)], "doc_id long, text string, score double")


def test_toxicity_on_held_out_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.1")  # the smaller tables have too few toxic texts to learn from
    truth = spark.read.parquet(f"{base}/labels.parquet").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    got = queries.toxicity_scores(spark, base).where("held_out").join(truth.select("doc_id", "toxic", "lang"), "doc_id").collect()
    clean = [r["predicted"] for r in got if r["toxic"] == 0]
    english = [r["predicted"] for r in got if r["toxic"] == 1 and r["lang"] == "en"]
    others = [r["predicted"] for r in got if r["toxic"] == 1 and r["lang"] != "en"]
    assert sum(clean) <= 0.01 * len(clean)
    assert sum(english) >= 0.9 * len(english)
    assert sum(others) >= 0.8 * len(others)


def test_language_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    got = queries.language_predictions(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in got) >= 0.93 * len(got)


def test_models_without_anything_to_learn_from(odd_texts, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.score(odd_texts, toxicity.fit(odd_texts, labels)).collect()
    assert [r["predicted"] for r in got] == [0] * 4
    model = language.fit(odd_texts.selectExpr("*", "cast(null as string) lang"))
    assert {r["lang_pred"] for r in language.identify(odd_texts, model).collect()} == {"und"}


def test_secret_scan_tells_tokens_from_checksums(spark):
    # Made-up strings: digests of numbers stand for secrets and for harmless checksums.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(f"use {'token' if i % 2 else 'commit'} {digest(i)} here", digest(i), "notes", i % 2) for i in range(200)]
    model = secrets.fit(spark.createDataFrame(rows, "text string, value string, path string, is_secret int"), trees=10)
    texts = [(1, f"my token {digest(901)} and commit {digest(902)}", None), (2, None, "notes"), (3, "", "notes")]
    got = secrets.scan(spark.createDataFrame(texts, "doc_id long, text string, source string"), model).collect()
    assert [(r["doc_id"], r["start"], r["length"], r["predicted"]) for r in sorted(got, key=lambda r: r["start"])] == [(1, 9, 40, 1), (1, 61, 40, 0)]


def test_archives_round_trip(spark):
    html = ["<p>same</p>" * 20, None, "", "short", "short", "<p>same</p>" * 20, "WARC/1.1\r\n\r\n é \x1f" * 30]
    pages = spark.createDataFrame([(i, "http://x/ä\r\n" if i else None, h, "d") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    path = scratch_path(prepare(spark), "archives")
    warc.write_archives(pages, path, max_records=2)
    got = {int(r["record_id"]): r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", "0") if i == 5 else ("response", None))
        assert i == 5 or bytes(got[i]["payload"]) == data
    assert warc.damaged_ranges(spark, path).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_after_damage(packed):
    # Deliberately corrupted archives, made up for the test.
    def one(i):
        data = f"page {i} ".encode() * 50
        plain = warc.record(i, "http://x", data, hashlib.sha256(data).hexdigest(), None)
        return warc.gzip_member(plain) if packed else plain

    parts = [one(i) for i in range(5)]
    broken = bytearray(parts[1])
    broken[-30] ^= 0xFF
    found = list(warc.salvage(parts[0] + bytes(broken) + parts[2] + b"junk" + parts[3] + parts[4][:-20]))
    assert [r["record_id"] for r in found if "record_id" in r] == ["0", "2", "3"]
    gaps = [(r["position"], r["length"]) for r in found if "length" in r]
    after = len(parts[0]) + len(broken) + len(parts[2])
    assert gaps == [(len(parts[0]), len(broken)), (after, 4), (after + 4 + len(parts[3]), len(parts[4]) - 20)]


def test_damaged_revisits_are_gaps():
    # Made-up records, one with a length that is no number.
    plain = [warc.record(i, "http://x", b"page" * 30, hashlib.sha256(b"page" * 30).hexdigest(), None) for i in range(3)]
    plain[1] = warc.record(1, "http://x", b"page" * 30, "0" * 64, 0).replace(b"Payload-Length: 120", b"Payload-Length: 1x0")
    plain[2] = warc.record(2, "http://x", b"page" * 30, "0" * 64, 0)
    found = list(warc.salvage(b"".join(plain)))
    assert [r["record_id"] for r in found if "record_id" in r] == ["0", "2"]
    assert [(r["position"], r["length"]) for r in found if "length" in r] == [(len(plain[0]), len(plain[1]))]


def test_long_addresses_and_members_with_several_records():
    # Made-up records, one of them deliberately corrupted.
    plain = [warc.record(i, "ä" * 20_000, b"page", hashlib.sha256(b"page").hexdigest(), None) for i in range(3)]
    assert [r["record_id"] for r in warc.salvage(warc.gzip_member(plain[0]))] == ["0"]
    member = warc.gzip_member(plain[0] + plain[1].replace(b"\r\n\r\npage", b"\r\n\r\npage"[:-1] + b"x") + plain[2])
    found = list(warc.salvage(member))
    assert [r["record_id"] for r in found if "record_id" in r] == ["0", "2"]
    assert [(r["position"], r["length"]) for r in found if "length" in r] == [(0, len(member))]


def test_secret_candidates_of_any_form():
    # Made-up passwords and keys.
    values = lambda text: [f.value for f in secrets.candidates(text)]
    assert values("password=hunter2024") == ["hunter2024"]
    assert values("password: P@ssw0rd!Spring#24 end") == ["P@ssw0rd!Spring#24"]
    assert values('"db_password": "two words; \\"x" }') == ['two words; \\"x']
    assert values("key QwErTyUiOpAsDfGhJkLz here") == ["QwErTyUiOpAsDfGhJkLz"]
    assert values("the password is not given, an ordinary sentence") == []
