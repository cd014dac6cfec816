"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"


def prose(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Invented words, with some white space other than single spaces."""
    rng = random.Random(seed)
    words = [f"{'aeiou'[i % 5]}{chr(97 + i % 26)}{i:x}é"[: 3 + i % 4] for i in range(vocabulary)]
    return "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\n", ", ", ". ", "\t"]) for _ in range(n_words))


def documents(spark, texts):
    """One row per text; a pair sets the id too."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], SCHEMA)


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}
