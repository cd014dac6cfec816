"""Approximate view counts with a count-min sketch.

The sketch is ``depth`` rows of ``width`` counters. Every counted view adds 1
to one counter per row, chosen by a seeded 64-bit hash of its movie id; a
movie's estimate is the smallest of its ``depth`` counters. Estimates never
fall below the true count and exceed it by more than ``e / width`` of all
counted views with probability at most ``exp(-depth)`` per movie.

In Spark the sketch is an aggregation keyed by (row, column): each partition
pre-aggregates to at most ``depth * width`` counters before the shuffle, so
the shuffle carries a fixed amount no matter how many views or movies there
are. The finished sketch has that same fixed size, which is what allows the
broadcast when estimates are looked up per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.categories import counted_flag

# Width 4096 keeps e / width below 0.1 % of the total; depth 7 keeps the
# failure probability per movie below 0.1 %.
DEFAULT_WIDTH = 4096
DEFAULT_DEPTH = 7


def _cells(ids: F.Column, depth: int, width: int) -> F.Column:
    """array of (row, col) cells of an id, one per sketch row."""
    return F.array(
        *[
            F.struct(F.lit(r).alias("r"), F.pmod(F.xxhash64(ids, F.lit(r * 7919 + 17)), F.lit(width)).alias("c"))
            for r in range(depth)
        ]
    )


def count_min_sketch(counted: DataFrame, depth: int = DEFAULT_DEPTH, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The sketch as (r, c, n) rows from rows holding ``_id`` and weight ``w``."""
    cells = counted.select(F.explode(_cells(F.col("_id"), depth, width)).alias("cell"), "w")
    return cells.groupBy(F.col("cell.r").alias("r"), F.col("cell.c").alias("c")).agg(F.sum("w").alias("n"))


def estimates(movies: DataFrame, sketch: DataFrame, depth: int = DEFAULT_DEPTH, width: int = DEFAULT_WIDTH) -> DataFrame:
    """_id and the minimum counter over its cells."""
    cells = movies.select("_id", F.explode(_cells(F.col("_id"), depth, width)).alias("cell")).select(
        "_id", F.col("cell.r").alias("r"), F.col("cell.c").alias("c")
    )
    # The sketch has at most depth * width rows: a fixed, small broadcast.
    joined = cells.join(F.broadcast(sketch), ["r", "c"], "left")
    return joined.groupBy("_id").agg(F.min(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("estimate"))


def approx_view_counts(views: DataFrame, depth: int = DEFAULT_DEPTH, width: int = DEFAULT_WIDTH) -> DataFrame:
    """_id and view_count_estimate for every movie with a valid view."""
    weighted = views.select("_id", counted_flag("view_category").cast("bigint").alias("w"))
    sketch = count_min_sketch(weighted.where(F.col("w") > 0), depth, width)
    movies = views.select("_id").distinct()
    return estimates(movies, sketch, depth, width).withColumnRenamed("estimate", "view_count_estimate")


def approx_top_views(views: DataFrame, k: int = 10, depth: int = DEFAULT_DEPTH, width: int = DEFAULT_WIDTH) -> DataFrame:
    """rank, _id, views_estimate: the k largest sketch estimates.

    Because every estimate is at least the true count and at most ``e/width``
    of the total above it, the k largest estimates contain every movie whose
    true count clears the k-th largest by more than that error."""
    est = approx_view_counts(views, depth, width)
    order = [F.col("view_count_estimate").desc(), F.col("_id").asc()]
    top = est.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "_id", F.col("view_count_estimate").alias("views_estimate"))
