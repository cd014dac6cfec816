"""Repeated byte strings against a brute-force search of all positions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from helpers import SCHEMA, documents, prose

from marquee.llm import suffix_dedup
from marquee.llm.string_order import common_prefix, deep_shallow_order

LENGTH = suffix_dedup.LENGTH


def brute_force(texts):
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + LENGTH] for b in bodies for i in range(len(b) - LENGTH + 1))
    out = []
    for b in bodies:
        hit = bytearray(len(b))
        for i in range(len(b) - LENGTH + 1):
            if counts[b[i : i + LENGTH]] > 1:
                hit[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, h in zip(b, hit) if not h)
        out.append((len(b), sum(hit), bytes(hit).replace(b"\0", b" ").count(b" \1") + hit.startswith(b"\1"), kept))
    return out


def corpus():
    rng = random.Random(5)
    shared, short = prose(1, 120), prose(2, 25)
    texts = [None, "", "x" * 199, "y" * 200, "y" * 700, prose(3, 3000)]
    for i in range(40):
        passage = shared[rng.randrange(200) : 300 + rng.randrange(300)]
        texts.append(prose(10 + i, rng.randrange(80)) + rng.choice([passage, short, ""]) + prose(90 + i, rng.randrange(80)))
    near = texts[6].split(" ")
    near[len(near) // 2 :: 40] = ["changed"] * len(near[len(near) // 2 :: 40])
    return [*texts, texts[7], texts[7], " ".join(near), prose(4, 60) * 4]


@pytest.mark.parametrize("many_segments", [suffix_dedup.MANY_SEGMENTS, 1])
def test_removed_bytes_equal_brute_force(spark, many_segments):
    """Also where each anchor's segments are cut into slices."""
    texts = corpus()
    rows = suffix_dedup.remove_repeats(documents(spark, texts).repartition(3), many_segments=many_segments).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_segments_cover_each_window_once():
    text = prose(8, 200).encode()
    anchor, start, windows = suffix_dedup.segments(text)
    assert windows.sum() == len(text) - LENGTH + 1
    assert (start[1:] == start[:-1] + windows[:-1]).all()
    assert windows.max() <= LENGTH - suffix_dedup.GRAM + 1


def test_rows_with_one_id_or_none(spark):
    text = prose(7, 100)
    docs = documents(spark, [(1, text), (1, prose(9, 100)), (None, text), (1, text)])
    got = sorted((r.doc_id or 0, r.n_removed == r.n_bytes) for r in suffix_dedup.remove_repeats(docs).collect())
    assert got == [(0, True), (1, False), (1, True), (1, True)]


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deep_shallow_order_sorts_long_common_prefixes():
    rng = random.Random(2)
    heads = [b"", b"a" * 40, b"a" * 40 + b"\0", b"b" * 33, b"a" * 300]
    strings = [rng.choice(heads) + bytes(rng.choices(b"\0ab", k=rng.randrange(6))) for _ in range(600)]
    order, shared = deep_shallow_order(strings)
    ordered = [strings[i] for i in order]
    assert sorted(order) == list(range(600))
    # Strings that differ only in closing zero bytes may tie at the shallow depth.
    assert [s.rstrip(b"\0") for s in ordered] == [s.rstrip(b"\0") for s in sorted(strings)] or ordered == sorted(strings)
    assert list(shared[1:]) == [common_prefix(a, b) for a, b in zip(ordered, ordered[1:])]
