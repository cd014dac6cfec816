"""Hash trees: equality, located edits, and each document's neighbour."""

from __future__ import annotations

import pytest
from helpers import SCHEMA, documents, prose
from pyspark.sql import functions as F

from marquee.llm import merkle


def compare(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string").select(merkle.hash_tree(F.col("a")).alias("a"), merkle.hash_tree(F.col("b")).alias("b"))
    return df.select(merkle.likeness(F.col("a"), F.col("b")), merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))).first()


def test_equal_texts_and_edits(spark):
    text = prose(1, 900)
    near, one, two = compare(spark, text, text)
    assert near == 1.0 and one == two
    edited = text.replace(" ", " new ", 1)
    near, one, two = compare(spark, text, edited)
    assert 0.95 < near < 1 and one != two
    near, one, two = compare(spark, text, text + " ")
    assert near < 1 and one != two, "white space counts"
    assert compare(spark, text, prose(2, 900))[0] < 0.05
    assert compare(spark, None, "")[0] == 1.0
    assert compare(spark, "", "word")[0] == 0.0
    assert compare(spark, "x" * 100_000, "x" * 100_000 + "\n" * 500)[0] < 1


def test_an_inserted_word_changes_only_its_piece(spark):
    words = [w for w in prose(3, 1200).split()]
    for line in (" ".join(words), "\n".join(" ".join(words[i : i + 9]) for i in range(0, 1200, 9))):
        for at in (0, len(line) // 2):
            near, one, two = compare(spark, line, f"{line[:at]}inserted {line[at:]}")
            assert 0.95 < near < 1 and one != two


def test_edits_are_located(spark):
    text = prose(4, 600)
    df = spark.createDataFrame([(text, text.replace(text[2000:2010], "changed it", 1))], "a string, b string")
    trees = df.select(merkle.hash_tree(F.col("a")).alias("a"), merkle.hash_tree(F.col("b")).alias("b"))
    only = trees.select(F.array_except(merkle.edited_leaves(F.col("a"), F.col("b")), merkle.edited_leaves(F.col("b"), F.col("a"))), F.size("a.sections"))
    leaves, sections = only.first()
    assert 1 <= len(leaves) <= 3 and sections > 3


@pytest.mark.parametrize("spread", ["hashed", "outlier", "dense"])
def test_blocks_stay_small_however_ids_are_spread(spark, spread):
    n = 20_000
    ids = {"hashed": F.xxhash64("id"), "outlier": F.when(F.col("id") == 7, F.lit(1 << 62)).otherwise(F.col("id")), "dense": F.col("id")}
    rows = spark.range(n).select(ids[spread].alias("id"))
    blocks = rows.withColumn("block", merkle._block_of(rows))
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] <= 4 * merkle.BLOCK_DOCUMENTS
    assert merkle._with_lower(blocks.select("block").distinct()).where("lower >= block").isEmpty()
    falls = blocks.orderBy("id").select("block").toPandas()["block"].diff().min()
    assert falls >= 0


def test_next_document_by_descending_id(spark):
    ids = [5, 3, 900, 901, 10_000_000, 2, -7, 70_000, 255, 256, None]
    rows = merkle.with_next(documents(spark, [(i, f"text {i}") for i in ids]).repartition(4)).collect()
    order = [*sorted((i for i in ids if i is not None), reverse=True), None]
    want = {i: f"text {j}" for i, j in zip(order, [*order[1:], order[0]])}
    assert {r.doc_id: r.next_text for r in rows} == want and len(rows) == len(ids)
    assert all(r.tree.root != r.next_tree.root for r in rows)


def test_one_document_repeated_rows_and_none(spark):
    one = merkle.with_next(documents(spark, [(4, None)])).collect()
    assert [(r.text, r.next_text) for r in one] == [("", "")]
    assert merkle.with_next(documents(spark, [(4, "a"), (4, "a"), (3, "b")])).count() == 3
    assert merkle.with_next(spark.createDataFrame([], SCHEMA)).count() == 0
