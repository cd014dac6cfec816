"""Packed sequences: nothing lost, every capacity kept, few sequences."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from helpers import SCHEMA, documents, prose
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.jobs import VOCABULARY, read_vocabulary


def rebuilt(rows):
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == len(r.ids) // 4
    return {d: sorted(p) for d, p in docs.items()}, {s: sorted(p) for s, p in sequences.items()}


def test_tokens_survive_and_sequences_have_no_gaps(spark):
    texts = [None, "", "a  b \n c", "<|endoftext|> is text too", prose(1, 9000), *(prose(i, 7 * i % 900) for i in range(2, 120))]
    rows = packing.pack(documents(spark, texts).repartition(2), read_vocabulary()).collect()
    docs, sequences = rebuilt(rows)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    total = 0
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(want)
        at = 0
        for k, (piece, start, ids) in enumerate(docs[i]):
            assert (piece, start) == (k, at) and ids == want[at : at + len(ids)]
            assert len(ids) == packing.MAX_TOKENS or k == 0
            at += len(ids)
        assert at == len(want)
    for places in sequences.values():
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= packing.MAX_TOKENS
    assert len(sequences) <= math.ceil(total / packing.MAX_TOKENS) + 4  # two tasks, each with an open end


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_binds(score):
    capacity = packing.Capacity(tokens=100, documents=4, cost=10_000, weights=(1, 1, 1), score=score)
    packer = packing.Packer(capacity)
    rng = np.random.default_rng(1)
    placed = {}
    for _ in range(3):  # sequences stay open from one window to the next
        lengths = np.r_[rng.integers(1, 100, 200), np.ones(100, int)]
        for s, o, n in zip(*packer.place(lengths), lengths):
            placed.setdefault(int(s), []).append((int(o), int(n)))
    for pieces in placed.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert len(pieces) <= 4 and sum(n for _, n in pieces) <= 100 and sum(n * n for _, n in pieces) <= 10_000
    assert sum(map(len, placed.values())) == 900


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_sequence_with_room_is_filled_later(score):
    packer = packing.Packer(packing.Capacity(score=score))
    rng = np.random.default_rng(2)
    long = rng.integers(1_100, 1_900, 9_000)
    for window in np.split(long, 3):  # too long to share a sequence
        packer.place(window)
    assert packer.next_id == len(long)
    sequence, offset = packer.place(packing.MAX_TOKENS - long)
    assert packer.next_id == len(long) and len(set(sequence.tolist())) == len(long)
    assert sorted(offset) == sorted(long)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), read_vocabulary()).count() == 0
