"""Connected components of an edge table, as joins and aggregates.

Alternates the "large star" and "small star" steps: every vertex links its
larger neighbours, then its smaller ones, to the smallest vertex it knows. The
edge table never grows beyond its first size, and ends as one star around the
smallest vertex of each component. No step gathers a vertex's neighbours: a hub
with millions of edges is only a join key, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """(a, b) rows with ``low``, the smallest of a and all its b."""
    lows = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lows, "a")


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every vertex of ``edges (a, b)`` but the smallest of
    each component, which is the component's name.
    Edges with a null end and loops are ignored, repeated and reversed edges count
    once. No edges give an empty table."""
    edges = cut_lineage(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before, now = None, _summary(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        edges = cut_lineage(
            small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.low").alias("b"))
            .where("a != b")
            .distinct()
        )
        before, now = now, _summary(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
