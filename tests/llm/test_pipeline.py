"""The corpus pipeline drops what its stages find and keeps everything else."""

from __future__ import annotations

import corpus_pipeline
import pytest
from helpers import SCHEMA, documents
from marquee.llm import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run(spark, data_root, folder):
    corpus = f"{data_root}/{folder}"
    pieces = corpus_pipeline.run(spark, corpus).toPandas()
    kept = set(pieces["doc_id"])
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{corpus}/labels.parquet").collect()}
    contaminated = {r["doc_id"] for r in jobs.find_contamination(spark, corpus).where("contaminated").collect()}
    toxic = {i for i, t in labels.items() if t == 1}
    # The classifier errs on a few of the documents it was fitted to.
    assert len(kept & toxic) <= 0.1 * len(toxic) and not kept & contaminated
    left = [texts[i] or "" for i in kept]
    assert len(set(left)) == len(left), "one of each group of copies is left"
    groups = {r["doc_id"]: r["component_id"] for r in jobs.group_near_duplicates(spark, corpus).collect()}
    clean = {i for i, t in labels.items() if t == 0 and i in texts and groups[i] == i and i not in contaminated}
    assert len(clean & kept) >= 0.97 * len(clean)


def test_stages_take_null_empty_and_repeated_rows_and_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    odd = documents(spark, [(1, None), (2, ""), (3, "a b c d"), (3, "a b c d")])
    nulls = spark.createDataFrame([(None,) * 5], SCHEMA)
    for docs, most in ((odd.unionByName(nulls), 5), (spark.createDataFrame([], SCHEMA), 0)):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, docs, str(tmp_path))
            assert got.count() <= most, name
            assert name == "packing" or got.columns == docs.columns
