"""SentencePiece BPE: texts to piece ids and back.

Merging pieces by score gives every prefix of a word one last token that does not
depend on what follows. So a word is read once from left to right: an automaton
names the pieces that end at each position, and the last token there is the one
whose neighbour, the last token of what stands before it, stays apart from it when
both are merged alone. The tokens are then read off backwards. This takes time in
proportion to the text, also for very long words.

Pieces never reach from a word into the next one's leading space, nor over a
character that only occurs by itself, so texts are cut there and each distinct
word is worked out once per Python process.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Words and pairs of tokens remembered by a Python process; what no longer fits is worked out again.
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64


class _Remembered(dict):
    """What ``work_out`` gives for each key, worked out when first asked for."""

    def __init__(self, work_out: Callable):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key):
        found = self.work_out(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class Borders(NamedTuple):
    """The parts at a token's start and end, each with the score since and until which it was there."""

    first: list[tuple[str, float, float]]
    last: list[tuple[str, float, float]]
    falling: bool  # whether every merge scored no better than the one before it


class PieceEncoder:
    def __init__(self, model: bytes):
        self.library = sp = SentencePieceProcessor(model_proto=model)
        special = lambda i: sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) or sp.is_unused(i)
        self.ids = {sp.id_to_piece(i): i for i in range(sp.vocab_size()) if not special(i)}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.unknown = sp.unk_id()
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        merged = [piece for piece in self.ids if len(piece) > 1]
        for piece in merged:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.known_borders: dict[str, Borders | None] = {}
        self.apart = _Remembered(self.stay_apart)
        self.words = _Remembered(lambda word: np.array(self.encode_word(word), "<i4").tobytes())
        joined = "".join(map(re.escape, sorted({c for piece in merged for c in piece} - {SPACE})))
        if any(SPACE in piece.lstrip(SPACE) for piece in merged):  # pieces of several words
            self.cut = re.compile(f"[{SPACE}{joined}]+|[^{SPACE}{joined}]")
        else:
            self.cut = re.compile(f"{SPACE}+[{joined}]*|[{joined}]+|[^{SPACE}{joined}]")

    def merges(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """Merges the neighbours with the best joint score, the leftmost of equal ones, to
        the end: each merge's score and what the text then consists of."""
        parts = list(text)
        yield inf, parts
        while True:
            joint = [self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
            best = max(joint, default=-inf)
            if best == -inf:
                return
            i = joint.index(best)
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
            yield best, parts

    def borders(self, token: str) -> Borders | None:
        """What stood at both ends of a token while it was merged; None for one that
        merging never gives."""
        if token not in self.known_borders:
            steps = list(self.merges(token))
            ends = []
            for end in (0, -1):
                seen = [(score, parts[end]) for score, parts in steps]
                seen = [s for i, s in enumerate(seen) if i == 0 or s[1] != seen[i - 1][1]]
                gone = [score for score, _ in seen[1:]] + [-inf]
                ends.append([(part, score, until) for (score, part), until in zip(seen, gone)])
            scores = [score for score, _ in steps]
            falling = all(a >= b for a, b in zip(scores, scores[1:]))
            self.known_borders[token] = Borders(*ends, falling) if steps[-1][1] == [token] else None
        return self.known_borders[token]

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging both texts together ends in just these two tokens (or in
        ``right`` alone, where nothing stands before it).

        They do not if two parts that meet at the border join before either is merged
        within its own token. Of merges with equal scores the left one comes first."""
        left, right = pair
        b = self.borders(right)
        if b is None or not left:
            return b is not None
        a = self.borders(left)
        if a is None:
            return False
        if not (a.falling and b.falling):
            return list(self.merges(left + right))[-1][1] == [left, right]
        for x, x_since, x_until in a.last:
            for y, y_since, y_until in b.first:
                joined = min(self.scores.get(x + y, -inf), x_since, y_since)
                if joined > x_until and joined >= y_until and joined > -inf:
                    return False
        return True

    def tokens(self, word: str) -> list[str]:
        """The word's tokens; a character without piece is one too."""
        last = ["", *word]  # each prefix's last token
        apart = self.apart
        for end, piece in self.automaton.iter(word):
            end += 1
            if len(last[end]) == 1 and apart[last[end - len(piece)], piece]:
                last[end] = piece
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for token in self.tokens(word):
            known = self.ids.get(token)
            if known is not None:
                ids.append(known)
            elif self.byte_ids[0] != self.unknown:
                ids += [self.byte_ids[b] for b in token.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        return b"".join(map(self.words.__getitem__, self.cut.findall(self.library.normalize(text))))


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode(text: Column, model: bytes) -> Column:
    """The piece ids of a text (array of int) by the BPE model whose file holds ``model``.

    The whole text is encoded, without begin or end ids. A null or empty text has none;
    text that looks like a special piece is ordinary text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        found = [encoder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids(text)


def id_lists(lists: pa.ListArray) -> Iterator[list[int]]:
    """The lists of an array without nulls. Arrow itself would make an object of its own for every id."""
    ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    start = 0
    for end in ends:
        yield ids[start:end].tolist()
        start = end


def decode(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for. Null and empty lists give an empty text."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        library = _encoder(model).library
        return pa.array([library.decode(i) if i else "" for i in id_lists(lists)], pa.string())

    # Spark would run two functions that follow each other directly as one, and ids twice
    # where they are needed by themselves too.
    return texts(F.coalesce(ids, F.array().cast("array<int>")))
