"""Ratings: pairing likes with nearby views, and score aggregates over pairs.

A pair is a view and a like with equal, non-null record keys whose times are
at most ``band`` apart, both bounds inclusive. The like's own ``_id`` is not
used: the pair belongs to the view's movie.

Join strategy. An equi-join on the key alone would compare every view with
every like of a popular movie before applying the band. Instead both sides
also carry a time bucket of width ``2 * band``: a view sits in one bucket, and
each like is copied to the (at most two) buckets its band touches. The join
on (key, bucket) then finds each pair exactly once, and a popular key is
spread over as many shuffle partitions as it has busy buckets.

Both sides of every join here grow with the topics. Compressed files make them look
small enough to broadcast, so the joins ask for a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.sql_common import CHECKED_TOPICS_CTE, MEAN_SCORE_CTE, PAIRS_CTE
from marquee.schemas import JOIN_BAND_S

PAIR_COLUMNS = ["view_seq", "like_seq", "key", "_id", "title", "view_category", "score"]


def join_views_likes(views: DataFrame, likes: DataFrame, band_s: float = JOIN_BAND_S, on: str = "key") -> DataFrame:
    """One row per (view, like) pair: view_seq, like_seq, key, the view's _id,
    title and view_category, and the like's score."""
    band_us = int(round(band_s * 1_000_000))
    width = 2 * band_us
    v = views.where(F.col(on).isNotNull()).select(
        F.col("seq").alias("view_seq"),
        F.col(on).alias("_k"),
        F.unix_micros("ts").alias("_vt"),
        "_id",
        "title",
        "view_category",
    )
    v = v.withColumn("_b", F.floor(F.col("_vt") / F.lit(width)))
    lt = F.unix_micros("ts")
    l = likes.where(F.col(on).isNotNull()).select(
        F.col("seq").alias("like_seq"),
        F.col(on).alias("_k"),
        lt.alias("_lt"),
        "score",
        F.explode(
            F.array_distinct(
                F.array(F.floor((lt - F.lit(band_us)) / F.lit(width)), F.floor((lt + F.lit(band_us)) / F.lit(width)))
            )
        ).alias("_b"),
    )
    joined = v.join(l.hint("merge"), ["_k", "_b"], "inner").where(F.abs(F.col("_lt") - F.col("_vt")) <= F.lit(band_us))
    return joined.select("view_seq", "like_seq", F.col("_k").alias(on), "_id", "title", "view_category", "score")


def near_scores(
    views: DataFrame,
    likes: DataFrame,
    band_s: float = JOIN_BAND_S,
    by: tuple[str, ...] = ("_id",),
    reach_us: tuple[int, int] | None = None,
) -> DataFrame:
    """What ``mean_score`` gives over the pairs of ``views`` and ``likes``, without
    building them: pairs grow much faster than the records of a busy evening.

    The likes near a view are those up to the end of its band, minus those before
    its beginning. Both come from running sums over one key's likes in time order.
    The sums restart in every time bucket, so a popular key is spread over many
    tasks and the sums stay small enough to subtract exactly. Views equal in key,
    time and ``by`` are looked up once. ``by`` names the columns to group by.
    ``reach_us`` narrows the band to likes that follow the view by between its two
    numbers of microseconds, both inclusive."""
    band_us = int(round(band_s * 1_000_000))
    low_us, high_us = reach_us or (-band_us, band_us)
    width = 2 * band_us
    at, bucket = F.unix_micros("ts"), lambda t: F.floor(t / F.lit(width))
    same_views = views.where(F.col("key").isNotNull()).groupBy("key", at.alias("t"), *by).agg(F.count(F.lit(1)).alias("copies"))
    none = F.lit(None).cast("double")
    # At equal times: the lower end of a band, then likes, then the upper end.
    ends = F.array(
        F.struct((F.col("t") + low_us).alias("at"), F.lit(0).alias("turn"), (-F.col("copies")).alias("weight")),
        F.struct((F.col("t") + high_us).alias("at"), F.lit(2).alias("turn"), F.col("copies").alias("weight")),
    )
    asked = same_views.select("key", bucket(F.col("t")).alias("b"), F.explode(ends).alias("e"), *by).select(
        "key", "b", "e.at", "e.turn", "e.weight", none.alias("score"), *by
    )
    kinds = dict(views.dtypes)
    given = likes.where(F.col("key").isNotNull()).select(
        "key",
        F.explode(F.array_distinct(F.array(bucket(at - band_us), bucket(at + band_us)))).alias("b"),
        at.alias("at"),
        F.lit(1).alias("turn"),
        F.lit(None).cast("bigint").alias("weight"),
        "score",
        *[F.lit(None).cast(kinds[c]).alias(c) for c in by],
    )
    so_far = Window.partitionBy("key", "b").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = asked.unionByName(given).select("weight", *by, F.sum("score").over(so_far).alias("s"), F.count("score").over(so_far).alias("n"))
    return (
        sums.where(F.col("weight").isNotNull())
        .groupBy(*by)
        .agg(F.sum(F.col("weight") * F.coalesce("s", F.lit(0.0))).alias("score_sum"), F.sum(F.col("weight") * F.col("n")).alias("pair_count"))
        .where(F.col("pair_count") > 0)
        .withColumn("mean_score", F.col("score_sum") / F.col("pair_count"))
    )


def mean_score(pairs: DataFrame) -> DataFrame:
    """Per view movie: score_sum, pair_count and mean_score over its pairs."""
    return (
        pairs.groupBy("_id")
        .agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("pair_count"))
        .withColumn("mean_score", F.col("score_sum") / F.col("pair_count"))
    )


def credited_views(views: DataFrame, likes: DataFrame, band_s: float = JOIN_BAND_S) -> DataFrame:
    """Per like with a pair, the one view nearest in time: like_seq, view_seq, _id,
    view_category, score and gap_us, the like's time minus the view's.

    Of equally near views the earlier one is taken, then the lower seq. That view is
    the last one up to the like or the first one after it, so both are carried along
    each key's timeline instead of comparing a like with every view around it. The
    timeline restarts in every time bucket: a popular key is spread over many tasks."""
    band_us = int(round(band_s * 1_000_000))
    at, bucket = F.unix_micros("ts"), lambda t: F.floor(t / F.lit(2 * band_us))
    # Of views at one instant only the lowest seq can be credited.
    first = F.min(F.struct("seq", "_id", "view_category")).alias("view")
    seen = views.where(F.col("key").isNotNull()).groupBy("key", at.alias("at")).agg(first)
    seen = seen.select("key", bucket(F.col("at")).alias("b"), "at", F.struct("at", "view.*").alias("view"))
    buckets = F.array_distinct(F.array(bucket(at - band_us), bucket(at + band_us)))
    given = likes.where(F.col("key").isNotNull()).select(
        "key", F.explode(buckets).alias("b"), at.alias("at"), F.struct("seq", "score").alias("like")
    )
    line = seen.unionByName(given, allowMissingColumns=True)
    onward, back = (Window.partitionBy("key", "b").orderBy(o) for o in (F.col("at").asc(), F.col("at").desc()))
    before = F.last("view", ignorenulls=True).over(onward.rangeBetween(Window.unboundedPreceding, 0))
    after = F.last("view", ignorenulls=True).over(back.rangeBetween(Window.unboundedPreceding, -1))
    offers = line.select("at", "like", F.array(before, after).alias("views")).where(F.col("like").isNotNull())
    offers = offers.select("at", "like", F.explode("views").alias("view"))
    gap = F.col("at") - F.col("view.at")
    near = offers.where(F.abs(gap) <= F.lit(band_us)).select(
        F.col("like.seq").alias("like_seq"),
        F.struct(F.abs(gap).alias("distance"), "view.*", "like.score", gap.alias("gap_us")).alias("c"),
    )
    best = near.groupBy("like_seq").agg(F.min("c").alias("c"))
    return best.select("like_seq", F.col("c.seq").alias("view_seq"), "c._id", "c.view_category", "c.score", "c.gap_us")


def near_view_counts(
    views: DataFrame, likes: DataFrame, band_s: float = JOIN_BAND_S, reach_us: tuple[int, int] | None = None
) -> DataFrame:
    """Per like and movie with a view near it: like_seq, score, _id and ``views``, the
    number of pairs that ``join_views_likes`` gives for the two, without building them.

    Along the timeline of one key and movie, each view counts from the beginning of
    its band to the end, and a like reads the running sum. The timeline restarts in
    every time bucket, so a popular key is spread over many tasks. ``reach_us`` is as
    in ``near_scores``."""
    band_us = int(round(band_s * 1_000_000))
    low_us, high_us = reach_us or (-band_us, band_us)
    at, bucket = F.unix_micros("ts"), lambda t: F.floor(t / F.lit(2 * band_us))
    begin, end = F.col("t") + low_us, F.col("t") + high_us
    same_views = views.where(F.col("key").isNotNull()).groupBy("key", at.alias("t"), "_id").agg(F.count(F.lit(1)).alias("copies"))
    placed = same_views.select("*", F.explode(F.array_distinct(F.array(bucket(begin), bucket(end)))).alias("b"))
    # At equal times: beginnings, then likes, then ends.
    changes = F.array(
        F.struct(begin.alias("at"), F.lit(0).alias("turn"), F.col("copies").alias("change")),
        F.struct(end.alias("at"), F.lit(2).alias("turn"), (-F.col("copies")).alias("change")),
    )
    steps = placed.select("key", "b", "_id", F.explode(changes).alias("e")).select("key", "b", "_id", "e.*")
    # Summing the copies lets this use share the aggregate of the views above.
    movies = placed.groupBy("key", "b", "_id").agg(F.sum("copies").alias("copies")).where(F.col("copies") > 0).drop("copies")
    given = likes.where(F.col("key").isNotNull()).select(
        "key", bucket(at).alias("b"), at.alias("at"), F.lit(1).alias("turn"), F.struct("seq", "score").alias("like")
    )
    line = steps.unionByName(given.join(movies.hint("merge"), ["key", "b"]), allowMissingColumns=True)
    so_far = Window.partitionBy("key", "b", "_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = line.select("like", "_id", F.sum("change").over(so_far).alias("views"))
    return counted.where(F.col("like").isNotNull() & (F.col("views") > 0)).select(
        F.col("like.seq").alias("like_seq"), "like.score", "_id", "views"
    )


def multi_match_likes(near: DataFrame) -> DataFrame:
    """Likes that pair with two or more views: pairs and distinct view movies, from
    ``near_view_counts``."""
    return (
        near.groupBy("like_seq")
        .agg(F.first("score").alias("score"), F.sum("views").alias("pairs"), F.count(F.lit(1)).alias("movies"))
        .where(F.col("pairs") >= 2)
    )


def unmatched_likes(views: DataFrame, likes: DataFrame, band_s: float = JOIN_BAND_S) -> DataFrame:
    """Valid likes with no pair, with why: null_key, no_key_match or out_of_band."""
    paired = near_view_counts(views, likes, band_s).select(F.col("like_seq").alias("seq"))
    lonely = likes.join(paired.hint("merge"), "seq", "left_anti")
    view_keys = views.where(F.col("key").isNotNull()).select(F.col("key").alias("_vk")).distinct()
    # Likes without key look up their own number, whatever it finds, so that they do not gather in one task.
    tagged = lonely.join(view_keys.hint("merge"), F.coalesce("key", F.col("seq").cast("string")) == F.col("_vk"), "left")
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("_vk").isNull(), F.lit("no_key_match"))
        .otherwise(F.lit("out_of_band"))
    )
    return tagged.select("seq", "key", "ts", "_id", "score", reason.alias("reason"))


def score_quantiles(near: DataFrame) -> DataFrame:
    """Per view movie: pair_count, and the median and 90th percentile of its pairs'
    scores, from ``near_view_counts``.

    Pairs are counted per movie and score first; each quantile is the lowest score
    that this share of the movie's pairs does not exceed."""
    counts = near.groupBy("_id", "score").agg(F.sum("views").alias("n"))
    movie = Window.partitionBy("_id")
    up_to = movie.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("_id", "score", "n", F.sum("n").over(up_to).alias("up_to"), F.sum("n").over(movie).alias("all"))
    quantile = lambda q: F.min(F.when(F.col("up_to") >= F.col("all") * F.lit(q), F.col("score")))
    return ranked.groupBy("_id").agg(F.sum("n").alias("pair_count"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


# --- reference SQL -----------------------------------------------------------

INGEST_LIKES_SQL = f"""
WITH {CHECKED_TOPICS_CTE}
SELECT seq, key, ts, _id, score FROM valid_likes
"""

JOIN_VIEWS_LIKES_SQL = f"""
WITH {CHECKED_TOPICS_CTE}, {PAIRS_CTE}
SELECT * FROM pairs
"""

MEAN_SCORE_SQL = f"""
WITH {CHECKED_TOPICS_CTE}, {PAIRS_CTE}, {MEAN_SCORE_CTE}
SELECT * FROM mean_score
"""

MEAN_SCORE_BY_CATEGORY_SQL = f"""
WITH {CHECKED_TOPICS_CTE}, {PAIRS_CTE}
SELECT _id, view_category, SUM(score) AS score_sum, COUNT(*)::BIGINT AS pair_count,
    SUM(score) / COUNT(*) AS mean_score
FROM pairs GROUP BY _id, view_category
"""

MULTI_MATCH_LIKES_SQL = f"""
WITH {CHECKED_TOPICS_CTE}, {PAIRS_CTE}
SELECT like_seq, ANY_VALUE(score) AS score, COUNT(*)::BIGINT AS pairs,
    COUNT(DISTINCT _id)::BIGINT AS movies
FROM pairs GROUP BY like_seq HAVING COUNT(*) >= 2
"""

UNMATCHED_LIKES_SQL = f"""
WITH {CHECKED_TOPICS_CTE}, {PAIRS_CTE}
SELECT l.seq, l.key, l.ts, l._id, l.score,
    CASE WHEN l.key IS NULL THEN 'null_key'
         WHEN NOT EXISTS (SELECT 1 FROM valid_views v WHERE v.key = l.key) THEN 'no_key_match'
         ELSE 'out_of_band' END AS reason
FROM valid_likes l
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.like_seq = l.seq)
"""

ATTRIBUTE_LIKES_SQL = f"""
WITH {CHECKED_TOPICS_CTE}, {PAIRS_CTE},
ranked AS (
    SELECT p.like_seq, p.view_seq, p._id, p.view_category, p.score,
        epoch_us(l.ts) - epoch_us(v.ts) AS gap_us,
        row_number() OVER (PARTITION BY p.like_seq ORDER BY abs(epoch_us(l.ts) - epoch_us(v.ts)), v.ts, p.view_seq) AS r
    FROM pairs p
    JOIN (SELECT DISTINCT seq, ts FROM view_records) v ON v.seq = p.view_seq
    JOIN (SELECT DISTINCT seq, ts FROM like_records) l ON l.seq = p.like_seq
)
SELECT like_seq, view_seq, _id, view_category, score, gap_us FROM ranked WHERE r = 1
"""
