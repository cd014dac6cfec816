"""Benchmark passages in training text, found with an FM-index per shard.

Every task reads its documents in shards, builds an FM-index of each shard's
words and searches all benchmark phrases in it backwards. Occurrences are
located by sampled suffix positions and merged into spans of words to remove.

A phrase is ``window_words`` consecutive words of a benchmark item, or the
whole item where it is shorter. Only runs of words that occur in the benchmark
and are long enough for the shortest phrase enter the index, which loses no
match: every word of an occurrence is a benchmark word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import cut_lineage, with_fields
from marquee.llm.fm_index import FMIndex

WINDOW_WORDS = 13
# Text that one index covers.
SHARD_BYTES = 32 << 20
# Benchmark text that one pass over the documents searches, and that a task turns into
# phrases at a time.
PASS_BYTES = 64 << 20
PART_BYTES = 4 << 20
FOUND = "_found struct<n_words: bigint, hit_spans: array<struct<start: int, end: int>>, items: array<string>>"

# Bytes that separate words become spaces: all ASCII but digits and letters; A-Z are lower-cased.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """The distinct phrases of some benchmark items, as word numbers from 2 up.

    ``groups`` holds, for each phrase length, the phrases and the items of each: those of
    phrase k are ``items[ends[k]:ends[k + 1]]``."""

    def __init__(self, items: list[tuple], window_words: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [None if item_id is None else str(item_id) for item_id, _ in items]
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (_, text) in enumerate(items):
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 2) for w in words_of(text)], np.int32)
            if len(words):
                by_length.setdefault(min(len(words), window_words), []).append((item, words))
        self.groups = [self._distinct(length, texts) for length, texts in by_length.items()]
        self.shortest = min(by_length, default=0)

    @staticmethod
    def _distinct(length: int, texts: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = np.concatenate([sliding_window_view(words, length) for _, words in texts])
        owners = np.repeat([item for item, _ in texts], [len(words) - length + 1 for _, words in texts])
        # Rows are compared as plain bytes: only equality matters.
        _, first, phrase = np.unique(windows.view(np.dtype((np.void, windows.itemsize * length))).ravel(), return_index=True, return_inverse=True)
        ends = np.r_[0, np.cumsum(np.bincount(phrase))]
        return windows[first], owners[np.argsort(phrase, kind="stable")], ends


def _runs(numbers: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the benchmark words in runs of at least ``shortest``."""
    edges = np.flatnonzero(np.diff(np.r_[0, numbers > 0, 0]))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    return np.concatenate([np.arange(a, b) for a, b in runs] or [np.zeros(0, np.int64)])


def search_shard(texts: list[str | None], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """For each text its number of words, the merged spans of hit words, and the items found."""
    n_words, places, owners, symbols = [], [], [], []
    for i, text in enumerate(texts):
        words = words_of(text)
        n_words.append(len(words))
        if phrases.shortest:
            numbers = np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words))
            at = _runs(numbers, phrases.shortest)
            if len(at):
                # Symbol 1 stands before each run, so no match crosses runs or texts.
                starts = np.flatnonzero(np.diff(np.r_[-2, at]) != 1)
                symbols.append(np.insert(numbers[at], starts, 1))
                places.append(np.insert(at, starts, -1))
                owners.append(np.full(len(places[-1]), i))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    if symbols:
        index, place, owner = FMIndex(np.concatenate(symbols)), np.concatenate(places), np.concatenate(owners)
        ends = np.zeros(len(place), np.int64)  # the longest phrase that begins at each place
        for patterns, found_in, bounds in phrases.groups:
            low, high = index.search(patterns)
            count = high - low
            pattern = np.repeat(np.arange(len(patterns)), count)
            at = index.locate(np.arange(len(pattern)) - np.repeat(np.cumsum(count) - count - low, count))
            ends[at] = np.maximum(ends[at], patterns.shape[1])
            for doc, k in np.unique(np.stack([owner[at], pattern], axis=1), axis=0).tolist():
                items[doc].update(phrases.names[i] for i in found_in[bounds[k] : bounds[k + 1]])
        for at in np.flatnonzero(ends).tolist():
            spans[owner[at]].append((int(place[at]), int(place[at] + ends[at])))
    return [(n, merge_spans(s), i - {None}) for n, s, i in zip(n_words, spans, items)]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _shards(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows cut into shards of about SHARD_BYTES."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(text)])
        cuts = np.flatnonzero(np.diff(sizes // SHARD_BYTES)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            yield batch.slice(a, b - a)


def _parts(items: list[tuple], part_bytes: int) -> list[list[tuple]]:
    """``items`` in parts of about ``part_bytes`` of text; at least one part."""
    parts, size = [[]], 0
    for item in items:
        if size >= part_bytes:
            parts, size = [*parts, []], 0
        parts[-1].append(item)
        size += len(item[1] or "")
    return parts


def _search_pass(docs: DataFrame, text: str, items: list[tuple], window_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(_parts(items, PART_BYTES))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = pa.struct([("n_words", pa.int64()), ("hit_spans", spans), ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The phrases of one part are in memory at a time.
        parts, phrases, held = shared.value, None, None
        for shard in _shards(batches, text):
            texts = shard.column(text).to_pylist()
            found: list[tuple[int, list, set]] = [(0, [], set()) for _ in texts]
            for k, part in enumerate(parts):
                if held != k:
                    phrases = None
                    phrases, held = Phrases(part, window_words), k
                found = [(n, [*s, *t], i | j) for (_, s, i), (n, t, j) in zip(found, search_shard(texts, phrases))]
            rows = [{"n_words": n, "hit_spans": [{"start": a, "end": b} for a, b in merge_spans(s)], "items": sorted(i)} for n, s, i in found]
            yield pa.RecordBatch.from_arrays([*shard.columns, pa.array(rows, kind)], [*shard.schema.names, "_found"])

    return docs.mapInArrow(run, with_fields(docs.schema, FOUND))


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with ``found``: its number of words, the merged spans of words that
    lie in an occurrence of a phrase (end exclusive), and the items found, sorted.

    Benchmark items are searched in passes of PASS_BYTES of their text, one after the
    other, so what the driver and a task hold of them is bounded. An item without id counts, but is not listed. Null texts have no words and match nothing; so
    do items without words. Any other columns of ``docs`` are kept, but for one
    named ``found``, which is replaced."""
    docs = docs.drop("found")
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = names[docs.columns.index(text)]
    rows = docs.toDF(*names)
    items = benchmark.select(F.col(item_id).alias("i"), F.col(item_text).alias("t")).distinct()
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    n_passes = int(size // PASS_BYTES) + 1
    found = None
    for k in range(n_passes):
        if k:  # the pass before is finished, and its phrases are gone, when this one runs
            rows = cut_lineage(rows)
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n_passes)) == k).collect()]
        rows = _search_pass(rows, at, part, window_words).withColumnRenamed("_found", f"f{k}")
        found = F.col("f0") if found is None else _merged(found, F.col(f"f{k}"))
    return rows.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)], found.alias("found"))


def _merged(a, b):
    """The union of what two passes found in a document."""
    spans = F.array_sort(F.concat(a["hit_spans"], b["hit_spans"]))
    joined = F.aggregate(
        spans,
        F.array().cast("array<struct<start: int, end: int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return F.struct(a["n_words"].alias("n_words"), joined.alias("hit_spans"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def hit_words(found) -> F.Column:
    return F.aggregate(found["hit_spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found) -> F.Column:
    """At least a twentieth of the words lie in benchmark phrases."""
    return (hit_words(found) > 0) & (hit_words(found) * 20 >= found["n_words"])
