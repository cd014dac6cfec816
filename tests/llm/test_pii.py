"""Personal data spans against the plain patterns. All data here is made up."""

from __future__ import annotations

import random
import re

from helpers import SCHEMA, by_id, documents, prose
from pyspark.sql import functions as F

from marquee.llm import pii

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    def holds(kind, s):
        digits = re.sub("[^0-9]", "", s)
        if kind == 1:
            return all(int(p) <= 255 for p in s.split("."))
        if kind == 2:
            odd = sum(map(int, digits[::-1][::2]))
            return 13 <= len(digits) <= 19 and (odd + sum(int(d) * 2 - 9 * (int(d) > 4) for d in digits[::-1][1::2])) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text or "") if holds(k, m[0])]


def made_up_texts():
    rng = random.Random(4)
    parts = ["a.b@c.de", "@x.y@z.com", "a@b", "a@b.c@d.e.f", "1.2.3.4", "1.2.3.4.5.6", "256.1.1.1", "001.02.3.0004", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 555-0100", "+15", "+1 2 ", "555-555-0100", "é", " ", "\n", "+", "12", "3.14", "tel ", "order no ", "４１"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", "x"]) for _ in range(rng.randrange(30))) for _ in range(400)]


def test_base_spans_equal_the_plain_patterns(spark):
    texts = [None, "", "9" * 30_000, "a" * 30_000, "1." * 20_000, prose(1, 2000), *made_up_texts()]
    docs = documents(spark, texts).withColumn("pii", F.lit("clash"))
    rows = by_id(pii.find_personal_data(docs, pii.train(docs)))
    for i, text in enumerate(texts):
        spans = [(s["kind"], s["start"], s["end"]) for s in rows[i]["pii"]]
        assert spans == sorted(spans)
        assert [(s["kind"], s["start"], s["end"]) for s in rows[i]["pii"] if s["base"]] == plain_spans(text), text


def test_numbers_beside_other_numbers_are_found(spark):
    """The plain patterns run on from one number into the next and then fail."""
    plain = ["tel +1 (555) 555-0100, card 4111111111111111, host 8.8.4.4"] * 20
    beside = [
        "x +1 (555) 555-0100 190.137.223.204 x",
        "x 4111111111111111 27.65.93.188 x",
        "x 71.129.171.132 4111 1111 1111 1111 x",
        "x +1 (555) 555-0100 4111111111111111 x",
        "x 4111111111111111 5500000000000004 x",
        'token = "5d190bd7c06284de91015a36974748794293dd8a" 9807915762804490',
    ]
    docs = documents(spark, [*beside, *plain])
    found = pii.find_personal_data(docs, pii.train(docs))
    got = by_id(found.withColumn("text", pii.redacted(F.col("text"), F.col("pii"))))
    assert [got[i].text for i in range(6)] == ["x [PHONE] [IP] x", "x [CARD] [IP] x", "x [IP] [CARD] x", "x [PHONE] [CARD] x", "x [CARD] [CARD] x", beside[5]]


def test_unreliable_labeler_is_found_out():
    rng = random.Random(1)
    counts = {}
    for _ in range(4000):
        truth = rng.random() < 0.6
        vote = lambda right: (1 if truth else -1) * (1 if rng.random() < right else -1)
        key = (2, vote(0.95), vote(0.9), vote(0.55))
        counts[key] = counts.get(key, 0) + 1
    import numpy as np

    rows = np.array([[*k, n] for k, n in counts.items()])
    model = pii.fit(rows[:, 0], rows[:, 1:4], rows[:, 4].astype(float))
    a, b, c = model.reliability[2]
    assert a > 0.85 and b > 0.8 and c < 0.65
    assert model.probability(np.array([2, 2]), np.array([[1, 1, -1], [-1, -1, 1]])).round().tolist() == [1, 0]


def test_redaction(spark):
    docs = documents(spark, ["é write a.b@c.de or +1 (555) 555-0100!", None, "nothing"])
    found = pii.find_personal_data(docs, pii.train(docs))
    got = by_id(found.withColumn("text", pii.redacted(F.col("text"), F.col("pii"))))
    assert [got[i].text for i in range(3)] == ["é write [EMAIL] or [PHONE]!", None, "nothing"]
    empty = spark.createDataFrame([], SCHEMA)
    assert pii.find_personal_data(empty, pii.train(empty)).count() == 0
