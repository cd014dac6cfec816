"""What the corpus jobs return, against plain forms of the same on small made-up corpora."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest
from helpers import PAGES, documents, prose
from marquee.llm import jobs

sha256 = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()
PASSAGE = prose(99, 80)
QUESTION = " ".join(prose(98, 40).split())
TEXTS = {
    3: None,
    4: "",
    7: prose(1, 300),
    8: prose(1, 300),
    20: f"{prose(2, 50)}{PASSAGE}{prose(3, 50)}",
    21: f"{PASSAGE}{prose(4, 90)}",
    30: "Mail a.b@example.com or +49 (30) 1234-5678 from 10.0.0.300 and 10.0.0.3, card 4111 1111 1111 1111.",
    31: f"intro {QUESTION} outro",
    40: "é" * 500,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, list(TEXTS.items())).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", "never there"), ("q3", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    urls = ["http://a.example.NET/en/x?y", "https://example.com/de/#a", "http://x.org/fr/", "nonsense", None]
    pages = [(i, u, f"<article><p>page {i % 3}</p></article>") for i, u in enumerate(urls)] + [(9, "http://b.net", None)]
    spark.createDataFrame(pages, PAGES).write.parquet(f"{folder}/pages.parquet")
    return folder


def rows(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_repeated_strings(spark, corpus):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for a in range(len(text) - 199):
            seen[text[a : a + 200]] = seen.get(text[a : a + 200], 0) + 1
    got = rows(jobs.remove_repeated_strings(spark, corpus))
    for i, text in data.items():
        gone = bytearray(len(text))
        for a in range(len(text) - 199):
            if seen[text[a : a + 200]] > 1:
                gone[a : a + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert got[i] == {"doc_id": i, "n_bytes": len(text), "n_removed": sum(gone), "n_spans": spans, "kept_sha256": sha256(kept)}


def test_fingerprints_of_edited_texts(spark, corpus):
    got, order = rows(jobs.fingerprint_documents(spark, corpus)), sorted(TEXTS, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = TEXTS[i] or "", TEXTS[after] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        row = got[i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited))
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited) == (row["near_edited"] == 1)
        assert (row["near_next"] == 1) == (text == other)


def test_contamination(spark, corpus):
    got = rows(jobs.find_contamination(spark, corpus))
    words = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", QUESTION.lower()))
    assert got[31] == {"doc_id": 31, "n_words": words + 2, "n_hit": words, "n_items": 1, "items_sha256": sha256("q1"), "contaminated": True}
    assert all(r["n_hit"] == 0 and not r["contaminated"] and r["items_sha256"] == sha256("") for i, r in got.items() if i != 31)


def test_private_data(spark, corpus):
    got, text = rows(jobs.find_private_data(spark, corpus)), TEXTS[30]
    found = {"email": "a.b@example.com", "ip": "10.0.0.3,", "card": "4111 1111 1111 1111", "phone": "+49 (30) 1234-5678"}
    spans = [f"{k}:{text.index(v)}:{text.index(v) + len(v.rstrip(','))}" for k, v in found.items()]
    row = got[30]
    assert [row[f"n_{k}"] for k in found] == [1, 1, 1, 1] and row["base_sha256"] == sha256(",".join(spans))
    assert set(spans) <= set(row["spans"].split(","))
    assert got[3]["spans"] == got[4]["spans"] == ""


def test_archived_pages(spark, corpus):
    got = rows(jobs.archive_pages(spark, corpus), "page_id")
    last = {0: 3, 1: 4, 2: 2}
    for i in range(5):
        payload = f"<article><p>page {i % 3}</p></article>".encode()
        response = last[i % 3] == i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i] == {
            "page_id": i,
            "payload_bytes": len(payload),
            "payload_digest": digest,
            "record_type": "response" if response else "revisit",
            "refers_to": None if response else last[i % 3],
        }
    assert (got[9]["payload_bytes"], got[9]["record_type"]) == (0, "response")


def test_judged_urls_and_main_text(spark, corpus):
    got = rows(jobs.judge_page_urls(spark, corpus), "page_id")
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in (0, 1, 2, 3, 4, 9)] == [
        ("a.example.net", "/en/x", "example.net/en/"),
        ("example.com", "/de/", "example.com/de/"),
        ("x.org", "/fr/", "org/fr/"),
        ("", "", None),
        ("", "", None),
        ("b.net", "", None),
    ]
    assert [got[i]["verdict"] for i in (0, 1, 2)] == ["allow", "block", "allow"]
    texts = rows(jobs.extract_main_text(spark, corpus), "page_id")
    assert {i: (r["text"], r["n_chars"]) for i, r in texts.items()} == {i: (f"page {i % 3}", 6) for i in range(5)} | {9: ("", 0)}


def test_groups_and_packing(spark, corpus):
    groups = rows(jobs.group_near_duplicates(spark, corpus))
    assert groups[3] == {"doc_id": 3, "fingerprint": "0" * 16, "component_id": 3} and groups[4]["component_id"] == 3
    assert groups[8]["component_id"] == 7 and groups[8]["fingerprint"] == groups[7]["fingerprint"]
    pieces = jobs.pack_documents(spark, corpus).toPandas()
    assert set(pieces["doc_id"]) == set(TEXTS) and (pieces.groupby("sequence_id")["length"].sum() <= 2048).all()
    assert (pieces.groupby("doc_id")["start"].min() == 0).all()
