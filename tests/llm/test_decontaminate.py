"""Benchmark phrases found by FM-index against a search of every window."""

from __future__ import annotations

import re

import numpy as np
from helpers import SCHEMA, by_id, documents, prose
from pyspark.sql import functions as F

from marquee.llm import decontaminate
from marquee.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, n=13):
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        for phrase in {tuple(theirs[i : i + n]) for i in range(max(1, len(theirs) - n + 1))} if theirs else ():
            for i in range(len(mine) - len(phrase) + 1):
                if tuple(mine[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= {str(item_id)} - {"None"}
    return len(mine), hit, sorted(found)


def test_hits_equal_brute_force(spark, monkeypatch):
    items = [(10, prose(1, 40, 30)), (2, prose(2, 14, 30)), (33, "Short item, 3 words"), (4, None), (5, "!?"), (6, prose(1, 40, 30)), (None, prose(3, 20, 30))]
    cut = " ".join(words(items[0][1])[5:30])
    texts = [None, "", prose(1, 40, 30).upper(), f"{prose(9, 50)} {cut} {prose(8, 300)}", "a short-item: 3 WORDS short item 3 words", prose(5, 4000, 30), cut, cut + " " + cut]
    docs = documents(spark, texts).withColumn("found", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [brute_force(t, items) for t in texts]
    for pass_bytes, part_bytes in ((decontaminate.PASS_BYTES, decontaminate.PART_BYTES), (decontaminate.PASS_BYTES, 100), (300, 100)):
        monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
        monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
        rows = by_id(decontaminate.find_benchmark_text(docs, benchmark))
        for i, (n, hit, found) in enumerate(want):
            got = rows[i]["found"]
            assert got["n_words"] == n
            assert {w for s in got["hit_spans"] for w in range(s["start"], s["end"])} == hit
            assert all(a["end"] < b["start"] for a, b in zip(got["hit_spans"], got["hit_spans"][1:]))
            assert got["items"] == found


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = decontaminate.find_benchmark_text(documents(spark, ["some words"]), none).collect()
    assert rows[0]["found"]["hit_spans"] == [] and rows[0]["found"]["n_words"] == 2
    assert decontaminate.find_benchmark_text(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_index_counts_and_locates():
    text = np.random.default_rng(1).integers(1, 6, 700)
    index = FMIndex(text)
    patterns = np.array([text[i : i + 3] for i in range(0, 690, 7)] + [[5, 9, 1], [1, 1, 1]])
    low, high = index.search(patterns)
    for p, a, b in zip(patterns, low, high):
        want = [i for i in range(698) if (text[i : i + 3] == p).all()]
        assert sorted(index.locate(np.arange(a, b))) == want
