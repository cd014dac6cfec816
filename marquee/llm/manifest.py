"""Merkle manifest of a dataset: one root digest vouches for every row.

Every row is a leaf of the hash tree of its group; the groups' roots are the leaves
of one more tree, whose root stands for the dataset. In a tree, every two
consecutive nodes become the digest of both, a last odd one the digest of itself,
until one node is left.

Only every ``STORED_LEVELS``-th level is written down. To prove rows, the levels
between are computed again for each aligned subtree from its stored nodes, give each
of those its siblings, and are dropped. A subtree has at most ``2 ** STORED_LEVELS``
nodes, so no task ever holds more of a level than that, however large one group is.
Only digests and keys are shuffled, never what the rows hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STORED_LEVELS = 8


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes before it. A null differs
    from every value, the empty text too."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the ``height`` levels above them, lowest first."""
    steps = F.slice(F.sequence(F.lit(0), F.lit(STORED_LEVELS)), F.lit(1), height)
    return F.aggregate(steps, F.array(nodes), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))


def _siblings(levels: Column, i: Column, height: Column) -> Column:
    """What stands before and after the ``i``-th node and its ancestors when they are digested."""

    def beside(level: Column, depth: Column) -> Column:
        at = F.floor(i / F.pow(F.lit(2), depth)).cast("int")
        right = at % 2 == 1
        before = F.when(right, F.get(level, at - 1)).otherwise(F.lit(""))
        after = F.when(right, F.lit("")).otherwise(F.coalesce(F.get(level, at + 1), F.lit("")))
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.slice(levels, F.lit(1), height), beside)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(leaves: DataFrame, path: str) -> DataFrame:
    """Stores ``leaves (tree, key, leaf, row)`` in order and adds each one's position in its
    tree and the tree's size.

    Rows are sorted in ranges, one a task; only the length of each tree's run in each
    range is needed to number them all."""
    order = ["tree", "key", "leaf", "copy"]  # equal rows may be spread over several ranges
    ranges = leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order)
    stored = _store(ranges.sortWithinPartitions(*order).drop("copy", "key").withColumn("at", F.monotonically_increasing_id()), path)
    part = F.shiftright("at", 33).alias("part")
    runs = stored.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return stored.select("*", part).join(runs, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("position"), "size", "leaf", "row")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """The nodes of each aligned subtree as one sorted array, and the levels up to its root."""
    block = F.shiftright("position", STORED_LEVELS).alias("block")
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    members = F.array_sort(F.collect_list(F.struct("position", "leaf", "row")))
    grouped = nodes.groupBy("tree", block, "size").agg(members.alias("nodes"))
    return grouped.withColumn("height", F.least(height, F.lit(STORED_LEVELS)))


def _build(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The stored levels of all trees, leaves first; the last one holds their roots."""
    stored = [_numbered(leaves, f"{folder}/leaves")]
    while stored[-1].where("size > 1").head(1):
        tops = _subtrees(stored[-1]).select(
            "tree",
            F.col("block").alias("position"),
            F.ceil(F.col("size") / F.pow(F.lit(2), "height")).cast("long").alias("size"),
            _levels(F.col("nodes.leaf"), F.col("height"))[F.col("height")][0].alias("leaf"),
            F.lit(None).cast("int").alias("row"),
        )
        stored.append(_store(tops, f"{folder}/level={STORED_LEVELS * len(stored)}"))
    return stored


def _prove(stored: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaf, row, proof`` of every leaf and the columns of ``roots (tree, proof, ...)``, whose
    proofs go on from the root of each tree."""
    *lower, top = stored
    others = [c for c in roots.columns if c not in ("tree", "proof")]
    proved = top.join(roots, "tree")
    for nodes in reversed(lower):
        above = proved.select("tree", F.col("position").alias("block"), "proof", *others)
        members = _let(
            _levels(F.col("nodes.leaf"), F.col("height")),
            lambda levels: F.transform(F.col("nodes"), lambda n, i: F.struct(n.alias("node"), _siblings(levels, i, F.col("height")).alias("siblings"))),
        )
        each = _subtrees(nodes).join(above, ["tree", "block"]).select("tree", "proof", *others, F.explode(members).alias("m"))
        proved = each.select("tree", "m.node.*", F.concat("m.siblings", "proof").alias("proof"), *others)
    return proved.select("leaf", "row", "proof", *others)


def prove_rows(rows: DataFrame, leaf: Column, group: Column, key: Column, folder: str, keep: dict[str, Column]) -> DataFrame:
    """The ``keep`` columns of every row with its ``leaf``, ``proof``, ``subroot`` (its group's
    root) and ``root`` (the dataset's).

    Leaves stand in order of ``key`` in their group, and groups in order of their name in
    UTF-8, null first. ``fold(leaf, proof)`` gives the root. A proof is a list of what is
    put before and after a node, from the leaf to the root; both are empty beside a node
    without sibling. Rows with equal keys are ordered by leaf, repeated rows are leaves
    of their own, null keys come first, and no rows give no proofs. The stored levels go
    to ``folder``, which must not exist yet."""
    spark: SparkSession = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    kept = F.struct(*[c.alias(name) for name, c in keep.items()])
    groups = _build(rows.select(tree.alias("tree"), key.alias("key"), leaf.alias("leaf"), kept.alias("row")), f"{folder}/groups")
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "leaf", F.struct("tree").alias("row"))
    dataset = _build(subroots, f"{folder}/dataset")
    root = dataset[-1].select("tree", F.col("leaf").alias("root"), F.expr("CAST(array() AS array<struct<before: string, after: string>>)").alias("proof"))
    proved = _prove(dataset, root).select("row.tree", F.col("leaf").alias("subroot"), "root", "proof")
    return _prove(groups, _store(proved, f"{folder}/subroots")).select("row.*", "leaf", "subroot", "root", "proof")
