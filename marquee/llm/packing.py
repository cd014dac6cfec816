"""Documents packed into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, as attention is masked between documents). A piece goes to
the open sequence that fits under every capacity and whose residual capacities
it matches best: the largest weighted dot product of the two vectors, or the
smallest norm of what would be left.

Each task packs what it reads, a window of pieces at a time, longest first.
All sequences that are not full stay open for the next windows, so a long partition
loses no room at its window borders, and token ids are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import with_fields

MAX_TOKENS = 2048
WINDOW_TOKENS = 16 << 20
PIECES = "piece int, start long, length long, ids binary, sequence_id long, offset long"
# How the vocabulary's pre-tokenizer splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    tokens: int = MAX_TOKENS
    documents: int = MAX_TOKENS  # every document has a token, so this never binds
    cost: int = MAX_TOKENS**2  # likewise
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    score: str = "norm"  # or "dot"


def byte_level_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers JSON file, which this library encodes faster."""
    spec = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class Packer:
    """Every sequence with room, under its residual capacities.

    Sequences with the same residual capacities are equally good for any piece, so
    only the different ones are compared."""

    def __init__(self, capacity: Capacity):
        self.capacity = capacity
        self.full = (capacity.tokens, capacity.documents, capacity.cost)
        self.open: dict[tuple[int, int, int], list[int]] = {}
        self.next_id = 0

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for each length, the longest first."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        if not len(lengths):
            return sequence, offset
        shortest = int(lengths.min())
        full, weights = np.array(self.full, float)[:, None], np.array(self.capacity.weights)

        def takes_some(left: tuple[int, int, int]) -> bool:
            return left[0] >= shortest and left[1] >= 1 and left[2] >= shortest**2

        # The residual capacities that have room for any of these pieces, one a column.
        groups = [left for left in self.open if takes_some(left)]
        table = np.zeros((3, len(groups) + len(lengths)))
        if groups:
            table[:, : len(groups)] = np.array(groups, float).T
        for i in np.argsort(-lengths, kind="stable"):
            n = int(lengths[i])
            tokens, documents, cost = table[:, : len(groups)]
            fits = np.flatnonzero((tokens >= n) & (documents >= 1) & (cost >= n * n))
            if len(fits):
                share, want = table[:, fits] / full, np.array([[n], [1], [n * n]]) / full
                if self.capacity.score == "dot":
                    best = int(fits[np.argmax((weights * want[:, 0]) @ share)])
                else:
                    best = int(fits[np.argmin(weights @ (share - want) ** 2)])
                left = groups[best]
                at = self.open[left].pop()
                if not self.open[left]:
                    del self.open[left]
                    table[:, best] = table[:, len(groups) - 1]
                    groups[best] = groups[-1]
                    groups.pop()
            else:
                left, at = self.full, self.next_id
                self.next_id += 1
            sequence[i], offset[i] = at, self.full[0] - left[0]
            left = (left[0] - n, left[1] - 1, left[2] - n * n)
            if min(left) > 0:
                if left not in self.open:
                    self.open[left] = []
                    if takes_some(left):
                        table[:, len(groups)] = left
                        groups.append(left)
                self.open[left].append(at)
        return sequence, offset


def pieces_of(n_tokens: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece: whole if it fits, else full pieces after a shorter first one."""
    first = n_tokens % most or most
    return [(0, first), *((s, most) for s in range(first, n_tokens, most))]


def pack(docs: DataFrame, vocabulary: bytes, end_id: int = 0, text: str = "text", keep: tuple[str, ...] = ("doc_id",), capacity: Capacity = Capacity()) -> DataFrame:
    """The ``keep`` columns of every document with each of its pieces' place.

    A document's tokens are its text's, then ``end_id``; a null text is empty, so
    each row gives at least one piece. Longer documents than a sequence are cut.
    ``ids`` holds the piece's token ids (little-endian unsigned 32-bit);
    ``sequence_id`` and ``offset`` say where it goes. Offsets in a sequence run
    from 0 without gaps. Repeated rows are packed each; no rows give no pieces."""
    if capacity.cost < capacity.tokens**2:
        raise ValueError("a full piece must fit into an empty sequence")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [f"k{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = byte_level_encoding(shared.value), Packer(capacity)
        first_id = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        kept: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            lengths = np.array([p[3] for p in held], np.int64)
            sequence, offset = packer.place(lengths)
            rows = pa.Table.from_batches(kept).take(pa.array([p[0] for p in held], pa.int64())).combine_chunks()
            columns = [
                *[c.chunk(0) for c in rows.columns],
                pa.array([p[1] for p in held], pa.int32()),
                pa.array([p[2] for p in held], pa.int64()),
                pa.array(lengths),
                pa.array([p[4] for p in held], pa.binary()),
                pa.array(sequence + first_id),
                pa.array(offset),
            ]
            out = pa.RecordBatch.from_arrays(columns, [*names, "piece", "start", "length", "ids", "sequence_id", "offset"])
            for i in range(0, len(out), 2000):
                yield out.slice(i, 2000)

        n_rows = n_tokens = 0
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                kept.append(part.select(names))
                for t in part.column("_text"):
                    ids = np.array([*encoding.encode(t.as_py() or "", allowed_special="all"), end_id], "<u4").tobytes()
                    for k, (start, length) in enumerate(pieces_of(len(ids) // 4, capacity.tokens)):
                        held.append((n_rows, k, start, length, ids[4 * start : 4 * (start + length)]))
                    n_rows, n_tokens = n_rows + 1, n_tokens + len(ids) // 4
                if n_tokens >= WINDOW_TOKENS:
                    yield from flush()
                    held.clear(), kept.clear()
                    n_rows = n_tokens = 0
        if held:
            yield from flush()

    rows = docs.select(*[F.col(k).alias(n) for k, n in zip(keep, names)], F.col(text).alias("_text"))
    packed = rows.mapInArrow(run, with_fields(rows.drop("_text").schema, PIECES))
    return packed.select(*[F.col(n).alias(k) for k, n in zip(keep, names)], "piece", "start", "length", "ids", "sequence_id", "offset")

