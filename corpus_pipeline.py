"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, corpus_dir)`` and works on what the one before
kept. The last one returns the pieces of the packed sequences; the others return
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, jobs, pii, simhash
from marquee.llm.common import new_folder, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic."""
    scored = jobs.toxicity_scores(docs, read_table(spark, corpus_dir, "labels"))
    if "is_toxic" in scored.columns:  # nothing was labelled otherwise
        scored = scored.where(~F.col("is_toxic"))
    return scored.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id.

    Documents without id cannot be told apart: they stay if one of their groups
    has no document with an id."""
    # One key column for join and repeated rows, so that texts are shuffled once.
    key = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_key")
    groups = simhash.near_duplicate_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(key).distinct()
    return docs.select("*", key).join(kept, "_key", "left_semi").dropDuplicates(["_key", "text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    marked = decontaminate.find_benchmark_text(docs, read_table(spark, corpus_dir, "benchmark"))
    return marked.where(~decontaminate.is_contaminated(F.col("found"))).select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = pii.find_personal_data(docs, pii.train(docs))
    text = pii.redacted(F.col("text"), F.col("pii"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to the shared
    folder and read again, so a lost executor never repeats an earlier stage."""
    docs, folder = read_table(spark, corpus_dir, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
