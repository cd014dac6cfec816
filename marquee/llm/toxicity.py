"""Toxicity labels by a chain of linear classifiers.

The chain predicts one category after the other. Each category's model is a
logistic regression over the words a text contains and the probabilities that
the chain gave to the earlier categories. While training, these earlier
probabilities come from models that did not see the text (out-of-fold), so a
later model learns how reliable they really are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import with_fields

MAX_LABELLED = 12_000
MAX_WORDS = 256
FOLDS = 5
PENALTY = 1.0
# ASCII letters are lower-cased, other letters' bytes kept; the rest separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def text_words(text: str | None) -> set[bytes]:
    """The distinct words of a text; none for null."""
    return set((text or "").encode().translate(_LETTERS).split())


@dataclass
class LinearModel:
    """Probability of one category from the presence of words and the chain so far."""

    words: np.ndarray  # CRC-32 of each word, sorted
    weights: np.ndarray  # one per word, one per earlier category, then the constant

    def predict(self, seen: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_design(seen, self.words, earlier) @ self.weights)


@dataclass
class Chain:
    categories: list[str]
    models: list[LinearModel] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)

    def predict(self, seen: list[np.ndarray]) -> np.ndarray:
        """A column of probabilities per category, each fed to the next model."""
        known = np.zeros((len(seen), 0))
        for model in self.models:
            known = np.column_stack([known, model.predict(seen, known)])
        return known


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _design(seen: list[np.ndarray], words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """One row per text: presence of each word, earlier probabilities, 1."""
    x = np.zeros((len(seen), len(words) + earlier.shape[1] + 1), np.float32)
    if len(words) and len(seen):
        row = np.repeat(np.arange(len(seen)), [len(s) for s in seen])
        ids = np.concatenate(seen)
        at = np.minimum(np.searchsorted(words, ids), len(words) - 1)
        known = words[at] == ids
        x[row[known], at[known]] = 1
    x[:, len(words) : -1] = earlier
    x[:, -1] = 1
    return x


def _telling_words(seen: list[np.ndarray], y: np.ndarray, most: int) -> np.ndarray:
    """The words whose share of texts differs most, in standard errors, between the classes."""
    ids, at = np.unique(np.concatenate([*seen, np.zeros(0, np.uint32)]), return_inverse=True)
    weight = np.repeat(y, [len(s) for s in seen])
    n, pos = np.bincount(at, minlength=len(ids)), np.bincount(at, weight, minlength=len(ids))
    share = n / max(1, len(y))
    expected = n * y.mean()
    z = np.abs(pos - expected) / np.sqrt(expected * (1 - y.mean()) * (1 - share) + 1)
    return np.sort(ids[np.argsort(-z, kind="stable")[:most]])


def fit_linear(seen: list[np.ndarray], earlier: np.ndarray, y: np.ndarray, most_words: int = MAX_WORDS) -> LinearModel:
    """Ridge-penalised logistic regression by Newton steps."""
    words = _telling_words(seen, y, most_words)
    x = _design(seen, words, earlier).astype(np.float64)
    weights = np.zeros(x.shape[1])
    penalty = np.r_[np.full(x.shape[1] - 1, PENALTY), 1e-6]
    for _ in range(12):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(words, weights)


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut with the best F1 on predictions for unseen texts, midway to the next text."""
    order = np.argsort(-p, kind="stable")
    hits, n = np.cumsum(y[order]), np.arange(1, len(y) + 1)
    ends = np.r_[p[order][1:] != p[order][:-1], True]
    best = int(np.argmax(np.where(ends, 2 * hits / (n + max(1, y.sum())), -1)))
    below = p[order][best + 1] if best + 1 < len(p) else 0.0
    return float((p[order][best] + below) / 2)


def fit_chain(seen: list[np.ndarray], labels: np.ndarray, folds: np.ndarray, categories: list[str]) -> Chain:
    """Fits the chain; ``folds`` numbers the fold of each text."""
    chain, earlier = Chain(categories), np.zeros((len(seen), 0))
    for k in range(len(categories)):
        y, held_out = labels[:, k].astype(float), np.zeros(len(seen))
        for fold in range(FOLDS):
            inside, outside = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
            if len(inside) and len(outside):
                part = fit_linear([seen[i] for i in inside], earlier[inside], y[inside])
                held_out[outside] = part.predict([seen[i] for i in outside], earlier[outside])
        chain.models.append(fit_linear(seen, earlier, y))
        chain.thresholds.append(_best_threshold(held_out, y))
        earlier = np.column_stack([earlier, held_out])
    return chain


def _hashed(text: str | None) -> np.ndarray:
    return np.fromiter(map(crc32, text_words(text)), np.uint32)


def train(labelled: DataFrame, text: str, categories: dict[str, F.Column], max_labelled: int = MAX_LABELLED) -> Chain | None:
    """Fits a chain on at most ``max_labelled`` rows, chosen by a hash of their text.

    ``categories`` names each category, in chain order, with the condition that
    makes a row belong to it; rows where one is null are left out. Without any
    usable row there is no chain."""
    names = [f"y{i}" for i in range(len(categories))]
    rows = labelled.select(F.col(text).alias("t"), *[c.cast("int").alias(n) for n, c in zip(names, categories.values())]).dropna()
    rows = rows.withColumn("h", F.xxhash64("t", F.lit("order")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([_hashed(t.as_py()).tobytes() for t in batch.column("t")], pa.binary())
            yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], ["words", *batch.schema.names[1:]])

    schema = "words binary, " + ", ".join(f"{n} int" for n in names) + ", h long"
    sample = rows.mapInArrow(run, schema).orderBy("h").limit(max_labelled).collect()
    if not sample:
        return None
    seen = [np.frombuffer(r["words"], np.uint32) for r in sample]
    labels = np.array([[r[n] for n in names] for r in sample])
    return fit_chain(seen, labels, np.array([r["h"] % FOLDS for r in sample]), list(categories))


def classify(docs: DataFrame, chain: Chain | None, text: str = "text") -> DataFrame:
    """``docs`` with ``p_<category>`` and ``is_<category>`` per category of the chain.

    Null and empty texts get the probability of a text without known words. Other
    columns are kept; those named like a result are replaced. Without a chain
    (nothing was labelled) no column is added."""
    if chain is None:
        return docs
    added = [f"p_{c}" for c in chain.categories]
    docs = docs.drop(*added, *[f"is_{c}" for c in chain.categories])
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = names[docs.columns.index(text)]
    known = {int(w) for m in chain.models for w in m.words}
    model = docs.sparkSession.sparkContext.broadcast((chain, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, known = model.value
        for batch in batches:
            seen = [np.array(sorted(known.intersection(map(crc32, text_words(t.as_py())))), np.uint32) for t in batch.column(at)]
            p = chain.predict(seen)
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in p.T.copy()]], [*names, *added])

    plain = docs.toDF(*names)
    scored = plain.mapInArrow(run, with_fields(plain.schema, ", ".join(f"{c} double" for c in added)))
    flags = [(F.col(f"p_{c}") >= t).alias(f"is_{c}") for c, t in zip(chain.categories, chain.thresholds)]
    return scored.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)], *added, *flags)
