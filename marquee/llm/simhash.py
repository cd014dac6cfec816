"""SimHash near-duplicates, found with tables of distances to pivot fingerprints.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles. Two texts are linked when their fingerprints differ in at
most ``max_bits`` bits, and linked texts form groups.

Only distinct fingerprints are compared, so a text copied a million times costs
one comparison. Fingerprints are cut into ``max_bits + 2`` blocks: within the
allowed distance at least two blocks are equal, and each pair of blocks gives a
bucket key. Within a bucket, every fingerprint has a row of its Hamming
distances to fixed pivots. By the triangle inequality two fingerprints within
``max_bits`` differ by no more than that in any of these coordinates; a pair
with a larger difference is discarded, and the survivors are verified bit by
bit. A bucket yields a spanning forest of its links, never all pairs, and a
bucket above ``cell_size`` is split into cells of two slices each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import cut_lineage, with_fields
from marquee.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
CELL_SIZE = 8192
HASH_SEED = 42
# Shingles whose bits are summed at a time, so a long text needs little memory.
_BLOCK = 1 << 16
# The pivots are 24 pseudo-random fingerprints.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for null or a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1 :] or [len(joined)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(last), _BLOCK):
        digests = b"".join(
            [xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in zip(starts[i : i + _BLOCK], last[i : i + _BLOCK])]
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns of every row with ``fingerprint``, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(0)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(prints.view(np.int64))], [*keep, "fingerprint"])

    rows = docs.select(F.col(text).alias("_text"), *keep)
    return rows.mapInArrow(run, with_fields(rows.drop("_text").schema, "fingerprint long"))


def _block_masks(max_bits: int) -> list[int]:
    """For each pair of blocks, the bits that two linked fingerprints may share."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_within(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest, as two arrays of ends, of the links among ``prints``."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    rest, found, queue = np.arange(len(prints)), ([], []), []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = np.abs(table[rest] - table[at]).max(axis=1, initial=0) <= max_bits
        near[near] = np.bitwise_count(prints[rest[near]] ^ prints[at]) <= max_bits
        new = rest[near]
        if len(new):
            found[0].append(np.full(len(new), prints[at]))
            found[1].append(prints[new])
            queue.extend(new.tolist())
            rest = rest[~near]
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(found[0] or empty), np.concatenate(found[1] or empty)


def _bucket_links(max_bits: int):
    """Links of each bucket, from rows sorted by bucket and cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, prints: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
            pairs = [linked_within(prints[a:b], max_bits) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            ends = [np.concatenate([p[i] for p in pairs] or [np.zeros(0, np.uint64)]) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])

        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys = np.concatenate([held_keys, np.stack(cols[:3], axis=1)])
            prints = np.concatenate([held, cols[3].view(np.uint64)])
            cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            yield links(keys, prints, cuts)  # the last bucket may go on in the next batch
            held_keys, held = keys[cuts[-1] :], prints[cuts[-1] :]
        yield links(held_keys, held, np.array([0, len(held)]))

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_size: int = CELL_SIZE) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints linked directly or
    through others; ``prints`` has distinct values in ``fingerprint``."""
    keys = [F.struct(F.lit(i).cast("long").alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(_block_masks(max_bits))]
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("b")).select("b.i", "b.k", "fingerprint")
    sizes = rows.groupBy("i", "k").count().where("count > 1")
    slices = F.ceil(F.col("count") / cell_size)
    mine = F.pmod(F.xxhash64("fingerprint"), slices)
    cell = lambda other: F.least(mine, other) * slices + F.greatest(mine, other)
    cells = (
        rows.join(sizes, ["i", "k"])
        .select("i", "k", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), slices - 1), cell)).alias("cell"), "fingerprint")
    )
    ordered = cells.repartition("i", "k", "cell").sortWithinPartitions("i", "k", "cell")
    return ordered.mapInArrow(_bucket_links(max_bits), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among all rows whose fingerprints are
    reachable over links, the row itself included (null only if all are null).
    Repeated rows are kept and share a group; an empty table gives no rows."""
    rows = cut_lineage(fingerprints(docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_t")), "_t", ["_id"], shingle_words))
    firsts = rows.groupBy("fingerprint").agg(F.min("_id").alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    placed = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(lowest, "component").select("fingerprint", "component_id")
    return rows.join(known, "fingerprint").select(F.col("_id").alias(id_column), "fingerprint", "component_id")
