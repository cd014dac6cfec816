"""Document fingerprints as hash trees over sections and paragraphs.

A text is cut into paragraph pieces: at line ends, and in longer lines after words whose
hash falls into a fixed class. The pieces' hashes, each with the word before it so that
short ones tell texts apart, are the leaves. Sections end after
leaves chosen the same way, and the root covers the sections. As the text itself says
where to cut, an insertion changes the piece it lies in and leaves all later ones alone.

Equal roots mean equal texts. Where roots differ, only sections that the other text does
not have are looked into, and the leaves these do not share are what was edited.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Mean words of a piece and pieces of a section.
PIECE_WORDS = 6
SECTION_LEAVES = 16
# A word with the white space after it; every character belongs to one.
_WORD = r"\S{1,80}\s*|\s+"
# Documents are looked up together with their neighbours in blocks of about so many.
BLOCK_DOCUMENTS = 256
# Ranges of ids with about as many documents each, in which blocks are equally wide.
ID_RANGES = 256
# A block's number is that of its range and, in so many bits, its place there.
RANGE_BITS = 40
NO_ID = -1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _runs(items: Column, is_last: Callable[[Column], Column], before: int = 0) -> Column:
    """``items`` cut after each one that ``is_last`` holds for; each run has ``before`` items
    of the one before it too."""
    places = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items))).otherwise(F.array().cast("array<int>"))
    ends = F.filter(places, lambda i: (i == F.size(items)) | is_last(items[i - 1]))

    def run(ends: Column) -> Column:
        start = lambda k: F.when(k > 0, F.get(ends, k - 1) - before).otherwise(0) + 1
        return F.transform(ends, lambda end, k: F.slice(items, start(k), end - start(k) + 1))

    return _let(ends, run)


def _digits(hashed: Column) -> Column:
    return F.lpad(F.hex(hashed), 16, "0")


def hash_tree(text: Column) -> Column:
    """``root`` and ``sections``, each the hashes of its leaves in 16 hex digits; null counts as
    empty."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    ends_piece = lambda word: word.contains("\n") | (F.pmod(F.xxhash64(word), F.lit(PIECE_WORDS)) == 0)
    leaves = _let(words, lambda w: F.transform(_runs(w, ends_piece, before=1), lambda piece: _digits(F.xxhash64(F.array_join(piece, "")))))
    ends_section = lambda leaf: F.pmod(F.xxhash64(leaf), F.lit(SECTION_LEAVES)) == 0
    sections = _let(leaves, lambda x: F.transform(_runs(x, ends_section), lambda s: F.array_join(s, "")))
    root = lambda s: F.substring(F.sha2(F.array_join(F.transform(s, lambda x: F.sha2(x, 256)), ","), 256), 1, 32)
    return _let(sections, lambda s: F.struct(root(s).alias("root"), s.alias("sections")))


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, then each section's leaves, eight digits each."""
    short = F.transform(tree["sections"], lambda s: F.regexp_replace(s, "(.{8}).{8}", "$1"))
    return F.concat_ws("|", tree["root"], F.array_join(short, "|"))


def edited_leaves(a: Column, b: Column) -> Column:
    """Hashes of the leaves of ``a`` in sections that ``b`` does not have."""
    sections = F.array_except(a["sections"], b["sections"])
    return F.array_distinct(F.flatten(F.transform(sections, lambda s: F.regexp_extract_all(s, F.lit(".{16}"), F.lit(0)))))


def likeness(a: Column, b: Column) -> Column:
    """Share of different leaves that two trees have in common, from 0 to 1 (equal roots)."""
    shared = F.aggregate(F.array_intersect(a["sections"], b["sections"]), F.lit(0), lambda n, s: n + F.floor(F.length(s) / 16).cast("int"))
    parts = F.struct(shared.alias("shared"), edited_leaves(a, b).alias("a"), edited_leaves(b, a).alias("b"))
    share = _let(parts, lambda p: (p["shared"] + F.size(F.array_intersect(p["a"], p["b"]))) / (p["shared"] + F.greatest(F.size(p["a"]), F.size(p["b"]))))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(share)


def _block_of(ids: DataFrame) -> Column:
    """Number of the block of neighbouring ids that ``id`` lies in, rising with it.

    However ids are spread, a block has few documents: its width follows from how dense
    the ids of its range are."""
    shares = F.array(*[F.lit(i / ID_RANGES) for i in range(1, ID_RANGES)])
    low, high, n, between = ids.agg(F.min("id"), F.max("id"), F.count("id"), F.percentile_approx("id", shares)).first()
    if not n:
        return F.lit(NO_ID)
    starts = sorted({low, *between})
    widths = [max(1.0, (b - a) * BLOCK_DOCUMENTS * ID_RANGES / n) for a, b in zip(starts, [*starts[1:], high])]
    table = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(w).alias("width")) for s, w in zip(starts, widths)])
    number = F.size(F.filter(table, lambda r: r["start"] <= F.col("id")))
    inside = _let(F.get(table, number - 1), lambda r: F.floor((F.col("id").cast("double") - r["start"].cast("double")) / r["width"]))
    return F.coalesce(F.shiftleft(number.cast("long"), RANGE_BITS) + inside, F.lit(NO_ID))


def _with_lower(blocks: DataFrame) -> DataFrame:
    """Each ``block`` with ``lower``, the next lower one there is; null for the lowest.

    Looked up within the ranges of ids, then between these, which are few."""
    grouped = blocks.withColumn("g", F.shiftright("block", RANGE_BITS))
    tops = grouped.groupBy("g").agg(F.max("block").alias("top"))
    below = tops.select("g", F.lead("top").over(Window.orderBy(F.desc("g"))).alias("below"))
    inside = grouped.withColumn("in_group", F.lead("block").over(Window.partitionBy("g").orderBy(F.desc("block"))))
    return inside.join(below, "g").select("block", F.coalesce("in_group", "below").alias("lower"))


def with_next(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text, tree, next_text, next_tree``: each document beside the next one
    by descending id; after the last comes the first. Null ids come last; rows of
    equal id are ordered by text.

    Texts are shuffled once, in blocks of neighbouring ids. The first document of
    each block is also sent to the block before it."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("block", _block_of(rows).cast("long"))
    heads = rows.groupBy("block").agg(F.max(F.struct(F.col("id").isNotNull(), "id", "text")).alias("head"))
    order = _with_lower(heads.select("block"))
    top = heads.agg(F.max("block")).first()[0]
    upper = order.select(F.coalesce("lower", F.lit(top).cast("long")).alias("block"), F.col("block").alias("to"))
    copies = heads.join(upper, "block").select(F.col("head.id").alias("id"), F.col("head.text").alias("text"), F.col("to").alias("block"), F.lit(True).alias("copy"))
    together = rows.withColumn("copy", F.lit(False)).unionByName(copies).repartition("block")
    placed = together.withColumn("tree", hash_tree(F.col("text")))
    after = Window.partitionBy("block").orderBy("copy", F.desc_nulls_last("id"), F.desc("text"))
    return (
        placed.select("*", F.lead(F.struct("text", "tree")).over(after).alias("next"))
        .where(~F.col("copy"))
        .select(F.col("id").alias(id_column), "text", "tree", F.col("next.text").alias("next_text"), F.col("next.tree").alias("next_tree"))
    )
