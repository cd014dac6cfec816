"""The classifier chain on made-up texts, judged on texts it has not seen."""

from __future__ import annotations

import random

from helpers import SCHEMA, documents, prose
from pyspark.sql import functions as F

from marquee.llm import toxicity

# Invented stand-ins for abusive words.
RUDE = ["zorgface", "blimwit", "snurgle"]


def corpus(spark, seed, n):
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        spam, toxic = rng.random() < 0.3, rng.random() < 0.2
        words = prose(seed * 10_000 + i, rng.randrange(20, 400)).split(" ")
        for extra in (["buynow"] if spam else []) + (rng.sample(RUDE, 2) if toxic else []):
            words.insert(rng.randrange(len(words)), extra.upper() if rng.random() < 0.3 else extra + "!")
        texts.append(" ".join(words))
        labels.append((i, int(spam), int(toxic)))
    return documents(spark, texts).join(spark.createDataFrame(labels, "doc_id long, spam int, toxic int"), "doc_id")


def test_held_out_accuracy(spark):
    categories = {"spam": F.col("spam") == 1, "toxic": F.col("toxic") == 1}
    chain = toxicity.train(corpus(spark, 1, 900), "text", categories, max_labelled=700)
    assert len(chain.models[1].weights) == len(chain.models[1].words) + 2, "the second model sees the first one's probability"
    rows = toxicity.classify(corpus(spark, 2, 500), chain).collect()
    for name in categories:
        assert sum(r[f"is_{name}"] == (r[name] == 1) for r in rows) >= 0.98 * len(rows)


def test_missing_labels_texts_and_tables(spark):
    docs = corpus(spark, 3, 200)
    categories = {"toxic": F.col("toxic") == 1}
    chain = toxicity.train(docs, "text", categories)
    odd = documents(spark, [None, "", "word " * 50_000]).withColumn("p_toxic", F.lit("clash"))
    assert [r.is_toxic for r in toxicity.classify(odd, chain).collect()] == [False] * 3
    assert toxicity.train(docs.where("false"), "text", categories) is None
    assert toxicity.classify(odd, None).count() == 3
    assert toxicity.classify(spark.createDataFrame([], SCHEMA), chain).count() == 0
