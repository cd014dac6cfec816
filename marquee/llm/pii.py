"""Personal data in text, found by labelers that vote.

Patterns propose spans of four kinds: e-mail addresses, IP addresses, payment
card numbers and phone numbers. A span that meets its kind's full rule is
personal data in any case. The looser candidates around these rules (a card or
phone number that the rule merges with the number after it, a card number with a
wrong check digit, a phone number without country code) are judged by weak supervision: three labelers look at a candidate's form, at known
number ranges and domains, and at the words around it, and each votes yes, no
or abstains. Expectation maximisation over the votes on all documents estimates
how reliable each labeler is, without any labelled text, and a logistic span
classifier is trained on the resulting probabilities.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import with_fields

KINDS = ("email", "ip", "card", "phone")
SPANS = "pii array<struct<kind: int, start: int, end: int, base: boolean>>"

# Possessive repeats keep long runs linear; a match that starts inside a run of
# digits could only fail the way the one from its start did.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A card number as printed, for where the rule's match runs on into a neighbouring number.
_PRINTED_CARD = re.compile(r"(?<![0-9.-])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{13,19})(?![0-9-])")
# North American style numbers without country code.
_LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile("[^0-9]")

# Gazetteer: common mail domains' last labels, first digits of card networks, country calling codes.
_TOP_DOMAINS = frozenset("com net org edu gov info io eu de fr es uk it nl ch at be us ca".split())
_CARD_NETWORKS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
_CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "4", "5", "6", "8", "9")
# Context: words that announce personal data, and words that announce other numbers.
_FOR = re.compile(r"\b(?:e-?mail|contact|write|call|phone|tel|mobile|fax|ip|address|host|card|visa|pay|account)\b", re.I)
_AGAINST = re.compile(r"\b(?:version|release|order|invoice|isbn|issn|doi|serial|section|id|ref|no|token|hash)\b", re.I)
_CONTEXT = 30
# How likely a span must be that does not meet its kind's full rule.
LEAST_PROBABILITY = 0.9


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    ordered = [int(d) for d in reversed(digits)]
    return (sum(ordered[::2]) + sum(sum(divmod(2 * d, 10)) for d in ordered[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def _cards(text: str) -> Iterator[tuple[int, int, bool]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 13:
            continue
        digits = _NOT_DIGIT.sub("", m[0])
        fits = 13 <= len(digits) <= 19
        if fits and luhn(digits):
            yield *m.span(), True
        elif inside := [c.span() for c in _PRINTED_CARD.finditer(text, *m.span()) if luhn(_NOT_DIGIT.sub("", c[0]))]:
            yield from ((a, b, False) for a, b in inside)
        elif fits:
            yield *m.span(), False


def _phones(text: str, others: list[int]) -> Iterator[tuple[int, int, bool]]:
    """``others``: where spans of other kinds start, in order; a number that is too long ends there."""
    for m in _PHONE.finditer(text):
        base, end = 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15, m.end()
        if not base and (next_one := bisect_right(others, m.start())) < len(others):
            end = min(end, others[next_one])
        yield m.start(), m.start() + len(text[m.start() : end].rstrip(" ().-")), base


def candidates(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """``kind, start, end, base`` by kind, then place. ``base``: the full rule holds."""
    if "@" in text:
        yield from ((0, a, b, True) for a, b in _emails(text))
    ips = [(*m.span(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))) for m in _IP.finditer(text)]
    yield from ((1, *s) for s in ips)
    cards = list(_cards(text))
    yield from ((2, *s) for s in cards)
    phones = list(_phones(text, sorted(s[0] for s in (*ips, *cards)))) if "+" in text else []
    taken = iter([*phones, (len(text), len(text), False)])
    start, end, base = next(taken)
    for m in _LOCAL_PHONE.finditer(text):
        while end <= m.start() and start < len(text):
            yield 3, start, end, base
            start, end, base = next(taken)
        if m.end() <= start:
            yield 3, *m.span(), False
    while start < len(text):
        yield 3, start, end, base
        start, end, base = next(taken)


def votes(text: str, kind: int, start: int, end: int, base: bool) -> tuple[int, int, int]:
    """What the form, gazetteer and context labelers say: 1 yes, -1 no, 0 nothing."""
    span = text[start:end]
    alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    digits = _NOT_DIGIT.sub("", span)
    sound = base or kind == 2 and luhn(digits) or kind == 3 and span[0] == "+" and 9 <= len(digits) <= 15
    form = (1 if alone else 0) if sound else (0 if kind == 3 and alone else -1)
    if kind == 0:
        listed = span.rpartition(".")[2].lower() in _TOP_DOMAINS
    elif kind == 1:
        listed = span.partition(".")[0] not in ("0", "10", "127", "255")
    elif kind == 2:
        listed = digits.startswith(_CARD_NETWORKS)
    else:
        listed = digits.startswith(_CALLING_CODES) if span[0] == "+" else digits[0] not in "01"
    around = text[max(0, start - _CONTEXT) : start]
    context = 1 if _FOR.search(around) else -1 if _AGAINST.search(around) else 0
    return form, 1 if listed else -1, context


@dataclass
class SpanModel:
    """Reliability of each labeler per kind, and the weights of the span classifier."""

    reliability: np.ndarray
    weights: np.ndarray

    def probability(self, kind: np.ndarray, said: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(kind, said) @ self.weights, -30, 30)))


def _features(kind: np.ndarray, said: np.ndarray) -> np.ndarray:
    return np.column_stack([np.eye(len(KINDS))[kind], said == 1, said == -1]).astype(float)


def fit(kind: np.ndarray, said: np.ndarray, count: np.ndarray) -> SpanModel:
    """From how often each combination of kind and votes occurs.

    Expectation maximisation treats the truth of each combination as unknown:
    per kind, a share of true spans, and for each labeler how often it says yes,
    no or nothing about true and about false ones. It starts from the majority
    of the votes. The classifier is then fitted to the expected truth."""
    truth = np.clip(0.5 + said.sum(axis=1) * 0.2, 0.1, 0.9)
    reliability = np.zeros((len(KINDS), said.shape[1]))
    for _ in range(50):
        log_odds = np.zeros(len(kind))
        for k in range(len(KINDS)):
            at = kind == k
            yes, no = (count * truth)[at], (count * (1 - truth))[at]
            log_odds[at] = np.log((yes.sum() + 1) / (no.sum() + 1))
            for j in range(said.shape[1]):
                # Each labeler is taken to be right more often than not: two made-up votes say so.
                p_yes, p_no = (
                    np.array([w[said[at, j] == v].sum() + (2.0 if v == right else 0.5) for v in (-1, 0, 1)]) for w, right in ((yes, 1), (no, -1))
                )
                p_yes, p_no = p_yes / p_yes.sum(), p_no / p_no.sum()
                log_odds[at] += np.log(p_yes / p_no)[said[at, j] + 1]
                reliability[k, j] = (p_yes[2] + p_no[0]) / (p_yes[[0, 2]].sum() + p_no[[0, 2]].sum())
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    x, weights = _features(kind, said), np.zeros(len(KINDS) + 2 * said.shape[1])
    share = count / max(1, count.sum())
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (share * (truth - p)) - 1e-4 * weights)
    return SpanModel(reliability, weights)


def train(docs: DataFrame, text: str = "text") -> SpanModel:
    """Learns from the votes on every candidate in ``docs``. Only the counts of the
    at most 4 x 27 combinations of kind and votes reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, int] = {}
        for batch in batches:
            for t in batch.column(0):
                body = t.as_py() or ""
                for c in candidates(body):
                    key = (c[0], *votes(body, *c))
                    counts[key] = counts.get(key, 0) + 1
        rows = [[*k, n] for k, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], ["kind", "a", "b", "c", "n"])

    found = docs.select(text).mapInArrow(run, "kind long, a long, b long, c long, n long")
    rows = found.groupBy("kind", "a", "b", "c").agg(F.sum("n")).collect()
    table = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 5)
    return fit(table[:, 0], table[:, 1:4], table[:, 4].astype(float))


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``pii``: spans by kind, then start, in code points, end exclusive.

    Every span that meets its kind's full rule is there (``base``); others where
    the classifier gives them at least LEAST_PROBABILITY. Null and empty texts have no
    spans. Other columns are kept; one named ``pii`` is replaced."""
    docs = docs.drop("pii")
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = names[docs.columns.index(text)]
    said = np.array([(k, a, b, c) for k in range(len(KINDS)) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    likely = {tuple(s) for s, p in zip(said.tolist(), model.probability(said[:, 0], said[:, 1:])) if p >= LEAST_PROBABILITY}
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for t in batch.column(at):
                body = t.as_py() or ""
                kept = [c for c in candidates(body) if c[3] or (c[0], *votes(body, *c)) in likely]
                spans.append([dict(zip(("kind", "start", "end", "base"), c)) for c in kept])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*names, "pii"])

    plain = docs.toDF(*names)
    return plain.mapInArrow(run, with_fields(plain.schema, SPANS)).select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)], "pii")


def redacted(text: F.Column, pii: F.Column) -> F.Column:
    """The text with each run of overlapping spans replaced by its kind, as in ``[EMAIL]``."""
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ordered = F.array_sort(F.transform(pii, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(
        ordered,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda d, s: F.struct(
            F.when(s["start"] >= d["at"], F.concat(d["out"], F.substring(text, d["at"] + 1, s["start"] - d["at"]), F.element_at(marks, s["kind"] + 1))).otherwise(d["out"]).alias("out"),
            F.greatest(d["at"], s["end"]).alias("at"),
        ),
    )
    return F.when(F.size(pii) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
