"""The operators applied to the tables of a corpus folder.

Each job takes ``(spark, corpus_dir)`` and covers every row and the whole texts
of its table. The folder holds ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, html_text, manifest, merkle, packing, pii, sentence_pieces, simhash, suffix_dedup, toxicity, url_rules, warc, whitening
from marquee.llm.common import new_folder, read_table

URL_RULES = [
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
]
VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def remove_repeated_strings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere too."""
    kept = suffix_dedup.remove_repeats(read_table(spark, corpus_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_text(read_table(spark, corpus_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fingerprint_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Hash-tree fingerprints of each document and of an edited version whose last
    third comes from the next document, with how alike they are."""
    docs = merkle.with_next(read_table(spark, corpus_dir, "documents"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    trees = docs.withColumn("edited", edited).withColumn("edited_tree", merkle.hash_tree(F.col("edited")))
    tree, edited_tree = F.col("tree"), F.col("edited_tree")
    return trees.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle.fingerprint(tree).alias("fingerprint"),
        merkle.fingerprint(edited_tree).alias("edited_fingerprint"),
        merkle.likeness(tree, edited_tree).alias("near_edited"),
        merkle.likeness(tree, F.col("next_tree")).alias("near_next"),
    )


def group_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_page_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(read_table(spark, corpus_dir, "pages"), URL_RULES)


def archive_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Writes the pages to WARC archives in the shared folder and lists what they hold."""
    folder = new_folder(spark, "warc")
    warc.write_archives(read_table(spark, corpus_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, with_data=False).where("last")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(docs, read_vocabulary())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packed(read_table(spark, corpus_dir, "documents"))


def find_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    found = F.col("found")
    marked = decontaminate.find_benchmark_text(docs, read_table(spark, corpus_dir, "benchmark"))
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        decontaminate.hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(found).alias("contaminated"),
    )


def find_private_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train(docs))
    base = F.filter("pii", lambda s: s["base"])
    count = lambda k: F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long").alias(f"n_{pii.KINDS[k]}")
    names = F.array(*[F.lit(k) for k in pii.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in range(len(pii.KINDS))], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with probabilities and decisions of a chain fitted to labelled ones.

    At most ``toxicity.MAX_LABELLED`` labels are used, which bounds what is broadcast."""
    sample = labels.select("doc_id", "quality", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "quality", "toxic").limit(toxicity.MAX_LABELLED)
    named = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    chain = toxicity.train(named, "text", {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1})
    return toxicity.classify(docs, chain)


def classify_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's probability of being toxic, and the decision."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return toxicity_scores(docs, read_table(spark, corpus_dir, "labels")).drop("text")


def prove_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's proof that it belongs to the dataset, and whether the proof still
    holds for a copy in which some documents have a changed ``n_chars``."""
    docs = read_table(spark, corpus_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = lambda n_chars: [F.col(c) for c in ("doc_id", "source", "lang")] + [n_chars, F.col("text")]
    copy = F.when(changed, manifest.row_digest(*fields(F.col("n_chars") + 1)))
    proved = manifest.prove_rows(
        docs,
        manifest.row_digest(*fields(F.col("n_chars"))),
        group=F.col("lang"),
        key=F.col("doc_id"),
        folder=new_folder(spark, "manifest"),
        keep={"doc_id": F.col("doc_id"), "copy": copy},
    )
    siblings = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    folded = manifest.fold(F.coalesce("copy", "leaf"), F.col("proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def encode_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many SentencePiece ids each document has, and digests of the ids and of the
    text they decode to."""
    model = read_vocabulary(name=PIECE_MODEL)
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", sentence_pieces.encode(F.col("text"), model).alias("ids"))
    decoded = docs.select("doc_id", "ids", sentence_pieces.decode(F.col("ids"), model).alias("decoded"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each embedding's whitened components, with the fit's share of variance and error."""
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding")).alias("x"))
    vectors = vectors.where(F.col("x").isNotNull())
    model, error = whitening.fit(vectors)
    placed = vectors.select("vec_id", whitening.whiten(F.col("x"), model).alias("w"))
    found = placed.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "value"))
    explained = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    return found.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),  # null where it takes more than 64 bits
        F.col("value").alias("whitened"),
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
