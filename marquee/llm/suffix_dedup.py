"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same text or another one. Finding these strings is a
suffix-array job: sort the text positions by what follows, and compare
neighbours. To share that sort among tasks, positions are grouped by content:

1. Each window of LENGTH bytes is filed under its anchor, the run of GRAM bytes
   in it with the smallest hash. Equal windows have equal anchors at the same
   place. Consecutive windows with one anchor form a segment of text.
2. Segments whose anchor occurs once hold no repeated window and are dropped.
   Equal segments are counted and stand for one.
3. Tasks get the distinct segments by anchor and order them, read forwards from
   the anchor and backwards from it, by deep-shallow sorting. Two windows are
   equal exactly if they share enough with each other on both sides, which the
   two orders show for all windows at once.
4. Repeated windows go back to every document that holds their segment.

An anchor found everywhere does not gather its rows in one task: rows whose
anchor already repeats among a task's own documents are spread out, and only one
witness per task goes to the anchor's place. Likewise segments of an anchor with
very many distinct surroundings are cut into slices of a few windows, filed
under the text that all windows of a slice share.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import cut_lineage
from marquee.llm.string_order import deep_shallow_order

LENGTH = 200
GRAM = 32
# Windows handled at a time in a long text; places in a block need 24 bits.
BLOCK = 1 << 23
# Distinct segments of one anchor from which they are cut into slices of SLICE windows.
MANY_SEGMENTS = 512
SLICE = 8
# Segments sorted together in a task.
SORTED_TOGETHER = 100_000

_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[:-step], out[step:])
        span += step
    return out


def _gram_hashes(text: bytes) -> np.ndarray:
    n = len(text) - GRAM + 1
    padded = np.frombuffer(text, np.uint8)
    words = as_strided(padded[:8].view("<u8"), (len(text) - 7,), (1,))
    out = np.zeros(n, np.uint64)
    for at in range(0, GRAM, 8):
        out = (out ^ words[at : at + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor hash, first window, number of windows`` for each segment of a text."""
    found = []
    for begin in range(0, max(0, len(text) - LENGTH + 1), BLOCK):
        hashes = _gram_hashes(text[begin : begin + BLOCK + LENGTH - 1])
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_sliding_min(keys, LENGTH - GRAM + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        found.append((hashes[anchor[starts]], starts + begin, np.diff(np.r_[starts, len(anchor)])))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


def _column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


SEGMENTS = "place long, sure boolean, anchor long, segment long, id long, crc long, start long, windows int"


def _file_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every segment of every text, with the place where its anchor is looked up."""
    for batch in batches:
        parts = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            body = text.as_buffer().to_pybytes() if text.is_valid else b""
            if len(body) < LENGTH:
                continue
            anchor, start, windows = segments(body)
            digest = xxhash.xxh3_64_intdigest
            own = np.array([digest(body[a:b]) for a, b in zip(start.tolist(), (start + windows + LENGTH - 1).tolist())], np.uint64)
            parts.append((anchor, own, np.full(len(own), id_), np.full(len(own), crc32(body)), start, windows))
        if not parts:
            continue
        anchor, own, ids, crcs, start, windows = (np.concatenate(x) for x in zip(*parts))
        names, first, at, count = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
        sure = count[at] > 1
        place = np.where(sure, (own ^ start.astype(np.uint64)) * _MIX, anchor)
        witness = names[count > 1]
        n, none = len(witness), np.zeros(len(witness), np.int64)
        columns = [
            _column(np.r_[place, witness]),
            pa.array(np.r_[sure, np.zeros(n, bool)]),
            _column(np.r_[anchor, witness]),
            _column(np.r_[own, none.view(np.uint64)]),
            pa.array(np.r_[ids, none]),
            pa.array(np.r_[crcs, none]),
            pa.array(np.r_[start, none]),
            pa.array(np.r_[windows, none].astype(np.int32)),  # a witness has no windows
        ]
        out = pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SEGMENTS.split(", ")])
        for i in range(0, len(out), 100_000):
            yield out.slice(i, 100_000)


def _repeated_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``sure`` and ``place``: those whose anchor is known to repeat."""
    held, held_repeats = None, False
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not len(rows):
            continue
        sure, place = rows.column("sure").to_numpy(zero_copy_only=False), rows.column("place").to_numpy()
        same = (place[1:] == place[:-1]) & ~sure[1:]
        keep = sure | np.r_[held_repeats, same] | np.r_[same, False]
        windows = rows.column("windows").to_numpy()
        held, held_repeats = rows.slice(len(rows) - 1), bool(keep[-1])  # the next batch may repeat the last row
        yield rows.slice(0, len(rows) - 1).filter(pa.array((keep & (windows > 0))[:-1]))
    if held is not None and held_repeats and held.column("windows")[0].as_py():
        yield held


TEXTS = "place long, anchor long, segment long, first int, windows int, at int, copies long, sure boolean, text binary"


def _cut_texts(many_segments: int):
    """The text of each requested segment, or of its slices where its anchor has very many.

    ``at`` is the anchor's place in the row's text. A slice whose text repeats among
    the task's own rows needs no comparison; one witness of it goes on."""
    names = [f.split()[0] for f in TEXTS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]

    def slices(row: dict, text: bytes, at: int) -> Iterator[tuple]:
        # Windows begin 0 to LENGTH - GRAM bytes before the anchor; slices are aligned to it.
        for low in range((at - row["windows"] + 1) // SLICE * SLICE, at + 1, SLICE):
            first, end = max(0, at - low - SLICE + 1), min(row["windows"], at - low + 1)
            shared = text[at - low : at - low - SLICE + 1 + LENGTH]
            yield xxhash.xxh3_64_intdigest(shared, low) - (1 << 63), first, end - first, at - first, text[first : end + LENGTH - 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cut, total = [], [], {}
            for body, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                body = body.as_buffer().to_pybytes()
                for row in wanted:
                    text = body[row["start"] : row["start"] + row["windows"] + LENGTH - 1]
                    hashes = _gram_hashes(text)
                    at = int(((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)).argmin())
                    if row["segments"] <= many_segments:
                        rows.append((row["anchor"], row["anchor"], row["segment"], 0, row["windows"], at, row["copies"], False, text))
                        continue
                    for place, first, windows, at_, part in slices(row, text, at):
                        cut.append((place, row["anchor"], row["segment"], first, windows, at_, part))
                        total[place, part] = total.get((place, part), 0) + row["copies"]
            for place, anchor, segment, first, windows, at, part in cut:
                copies = total[place, part]
                if copies:  # the first of equal slices goes to the others' place, as witness for all
                    rows.append((place, anchor, segment, first, windows, at, copies, False, part))
                    total[place, part] = 0 if copies > 1 else 1
                else:
                    rows.append((segment ^ first, anchor, segment, first, windows, at, 2, True, b""))
            for i in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i : i + 20_000]), kinds)], names)

    return run


def repeated_windows(texts: list[bytes], at: np.ndarray, windows: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each text a row of flags: which of its windows occur more than once.

    Windows are compared at equal distance before the anchor, by the order of the
    texts from the anchor on and of the texts before it, reversed."""
    after, after_shared = deep_shallow_order([t[a:] for t, a in zip(texts, at.tolist())])
    before, before_shared = deep_shallow_order([t[:a][::-1] for t, a in zip(texts, at.tolist())])
    out = np.zeros((len(texts), int(windows.max(initial=0))), bool)
    group_after, group_before = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    for back in range(int(at.max(initial=0)) + 1):
        has = np.flatnonzero((at >= back) & (at - back < windows))
        if not len(has):
            continue
        group_after[after] = np.cumsum(after_shared < LENGTH - back)
        group_before[before] = np.cumsum(before_shared < back)
        _, same = np.unique(group_after[has] * (len(texts) + 1) + group_before[has], return_inverse=True)
        out[has, at[has] - back] = np.bincount(same, copies[has])[same] > 1
    return out


REPEATS = "anchor long, segment long, start int, end int"


def _sort_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of each segment, from rows sorted by place."""

    def judge(rows: pa.RecordBatch) -> pa.RecordBatch:
        anchor, segment, first, windows, at, copies = (rows.column(c).to_numpy() for c in ("anchor", "segment", "first", "windows", "at", "copies"))
        sure = rows.column("sure").to_numpy(zero_copy_only=False)
        flags = np.arange(windows.max(initial=0)) < windows[:, None]
        open_ = np.flatnonzero(~sure)
        found = repeated_windows(rows.column("text").take(pa.array(open_)).to_pylist(), at[open_], windows[open_], copies[open_])
        flags[open_, : found.shape[1]] &= found
        flags[open_, found.shape[1] :] = False
        edges = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        columns = [anchor[row], segment[row], (first[row] + start).astype(np.int32), (first[row] + end + LENGTH - 1).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "segment", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SORTED_TOGETHER:
            rows = pa.concat_batches(held)
            place = rows.column("place").to_numpy()
            borders = np.flatnonzero(place[1:] != place[:-1]) + 1
            if len(borders):  # the last place may go on
                yield judge(rows.slice(0, borders[-1]))
                rows = rows.slice(borders[-1])
            held = [rows]
    if held:
        yield judge(pa.concat_batches(held))


def find_repeats(docs: DataFrame, many_segments: int = MANY_SEGMENTS) -> DataFrame:
    """``id, crc, spans`` for documents with repeated strings; ``docs`` has ``id`` and ``text``.

    Spans are byte ranges, end exclusive, and may overlap. A document is named by
    its id and the CRC-32 of its text, so rows that share an id stay apart."""
    filed = docs.mapInArrow(_file_segments, SEGMENTS)
    repeated = cut_lineage(
        filed.repartition("place").sortWithinPartitions("sure", "place").mapInArrow(_repeated_places, SEGMENTS).drop("place", "sure")
    )
    where = F.struct("id", "crc", "start")
    distinct = repeated.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(where).alias("from"), F.first("windows").alias("windows"))
    known = distinct.join(distinct.groupBy("anchor").agg(F.count("*").alias("segments")), "anchor")
    # An anchor with one distinct segment has nothing to compare: all copies are equal.
    alone = known.where("segments = 1").select("anchor", "segment", F.lit(0).alias("start"), (F.col("windows") + LENGTH - 1).alias("end"))
    wanted = (
        known.where("segments > 1")
        .groupBy(F.col("from.id").alias("id"), F.col("from.crc").alias("crc"))
        .agg(F.collect_list(F.struct("anchor", "segment", F.col("from.start").alias("start"), "windows", "copies", "segments")).alias("wanted"))
    )
    texts = docs.withColumn("crc", F.crc32("text")).join(wanted, ["id", "crc"]).select(F.col("text").cast("binary"), "wanted").mapInArrow(_cut_texts(many_segments), TEXTS)
    compared = texts.repartition("place").sortWithinPartitions("place").mapInArrow(_sort_texts, REPEATS)
    spans = repeated.withColumnRenamed("start", "at").join(alone.unionByName(compared), ["anchor", "segment"])
    return spans.groupBy("id", "crc").agg(F.collect_set(F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """The spans' union as maximal runs."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", many_segments: int = MANY_SEGMENTS) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` holds the remaining bytes (a cut may split a character). Null texts
    are empty; rows with null ids and repeated rows are judged like others. An
    empty table gives no rows."""
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(id_column), F.lit(lowest)).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = find_repeats(rows, many_segments)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, found in zip(batch.column(1), batch.column(2).to_pylist()):
                body = body.as_buffer().to_pybytes()
                runs = merged(found or [])
                kept = b"".join(body[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(body)]))
                out.append((len(body), len(body) - len(kept), len(runs), kept))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.withColumn("crc", F.crc32("text")).join(spans, ["id", "crc"], "left").select("id", F.col("text").cast("binary"), "spans")
    done = joined.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.select(F.when(F.col("id") != lowest, F.col("id")).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
