"""SimHash groups against fingerprints and links computed pair by pair."""

from __future__ import annotations

import numpy as np
import xxhash
from helpers import SCHEMA, by_id, documents, prose

from marquee.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest index reachable over links, by repeated passes over all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_all_pairs(spark):
    base = prose(1, 400)
    near = [base.replace("a", "A", 30) + f" end{i}" for i in range(12)]
    texts = [None, "", " \t", "one", "ONE", "one two", base, *near, *(prose(i, 30 + i) for i in range(2, 40)), base, "word " * 5000]
    rows = by_id(simhash.near_duplicate_groups(documents(spark, texts)))
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == plain_groups(prints, 3)
    assert len({rows[i].component_id for i in range(6, 19)}) < 13


def chained_prints():
    """Random fingerprints, and chains that change up to three bits at a time."""
    rng = np.random.default_rng(3)
    out = []
    for _ in range(20):
        at = int(rng.integers(0, 2**63))
        for _ in range(12):
            out.append(at)
            for bit in rng.integers(0, 64, rng.integers(1, 6)):
                at ^= 1 << int(bit)
    return sorted(set(out))


def test_links_connect_what_all_pairs_connect(spark):
    prints = chained_prints()
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "fingerprint long")
    for cell_size in (simhash.CELL_SIZE, 2):
        links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(df, 3, cell_size).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        group = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert [prints.index(group[p]) for p in prints] == plain_groups(prints, 3)


def test_missing_ids_and_empty_table(spark):
    rows = simhash.near_duplicate_groups(documents(spark, [(None, "a b c"), (4, "a b c"), (None, "quite other words here")]))
    assert sorted((r.doc_id is None, r.component_id) for r in rows.collect() if r.component_id) == [(False, 4), (True, 4)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
