"""Time windows over views: hopping and tumbling stores, horizons, peaks.

Windows are ``[start, start + size)`` with starts on a grid of ``slide``
seconds since the Unix epoch (UTC); a view belongs to every window containing
its time, and empty windows have no row.

A one-second hop puts each view into ``size`` windows. Rather than expanding
every view (``window()`` plans one wide ``Expand``), views are first reduced to
one row per movie and second -- counts plus the latest (seq, title) -- and
running totals over those rows give each run of window starts with equal contents;
runs are expanded to windows only after the last shuffle. Both shuffles are
on (movie, time), so a popular movie spreads over many partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.timeutil import ceil_to_second, epoch_seconds, to_utc
from marquee.operators.sql_common import FLAGGED_VIEWS_CTE as _FLAGGED
from marquee.operators.sql_common import VALID_VIEWS_CTE as _VALID
from marquee.operators.views import count_columns, latest_title_and_counts, with_view_count
from marquee.schemas import CATEGORIES, DEFAULT_AS_OF, SHORT_WINDOW_S

WINDOW_COLUMNS = ["_id", "window_start", "window_end", "title", "view_count", *CATEGORIES]


def per_second(views: DataFrame) -> DataFrame:
    """One row per movie and epoch second with views: counts, last seq and its title."""
    return latest_title_and_counts(views.withColumn("sec", epoch_seconds("ts")), "_id", "sec")


# Chunk of a movie's timeline handled by one task of the peak search, in seconds.
TIMELINE_CHUNK_S = 3600


def sliding_counts(
    views: DataFrame,
    size_s: int,
    slide_s: int = 1,
    start_from: datetime | None = None,
    start_to: datetime | None = None,
    chunk_s: int | None = None,
) -> DataFrame:
    """Per movie and window: window_start, window_end, title (latest by seq)
    and counts. ``start_from``/``start_to`` (inclusive) limit which window
    starts are produced, so a range costs only its own windows. ``chunk_s`` has no
    effect any more: the timeline is cut into blocks of ``size_s``."""
    lo = None if start_from is None else int(ceil_to_second(start_from).timestamp())
    hi = None if start_to is None else int(to_utc(start_to).timestamp() // 1)
    return expanded(window_runs(per_second(views), size_s, lo, hi), size_s, slide_s)


def window_runs(secs: DataFrame, size_s: int, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Runs of starts, ``first`` to ``last``, whose windows hold the same seconds, with their
    title and counts, from per-second rows (``_id, sec, last_seq, title`` and the
    category counts). Starts are clipped to [lo, hi] epoch seconds.

    Second s enters the window that starts at s - size + 1 and has left the one that
    starts at s + 1. The starts are cut into blocks of ``size``, so a second enters in one
    block and leaves at the same place of the next. A window then holds what has entered
    in its block so far and what has yet to leave in it: two running totals, one from
    either end of the block. They cost the same for a busy movie as for any other row,
    and a busy movie spreads over as many tasks as it has blocks."""
    values = ["latest", *CATEGORIES]
    ends = F.array(
        F.struct((F.col("sec") - F.lit(size_s - 1)).alias("pos"), F.lit(True).alias("enters")),
        F.struct((F.col("sec") + F.lit(1)).alias("pos"), F.lit(False).alias("enters")),
    )
    latest = F.struct("last_seq", "title").alias("latest")
    rows = secs.select("_id", latest, *CATEGORIES, F.explode(ends).alias("_p")).select("_id", "_p.*", *values)
    rows = rows.withColumn("block", F.floor(F.col("pos") / F.lit(size_s)).cast("bigint"))
    entering, leaving = ({c: F.when(F.col("enters") == F.lit(e), F.col(c)) for c in values} for e in (True, False))
    block = Window.partitionBy("_id", "block")
    onward, back = block.orderBy("pos"), block.orderBy(F.col("pos").desc())

    def held(frame: Window, side: dict[str, Column]) -> Column:
        sums = [F.coalesce(F.sum(side[c]).over(frame), F.lit(0)).alias(c) for c in CATEGORIES]
        return F.struct(F.max(side["latest"]).over(frame).alias("latest"), *sums)

    begin, end = F.col("block") * F.lit(size_s), (F.col("block") + F.lit(1)) * F.lit(size_s)
    swept = rows.select(
        "_id",
        "pos",
        begin.alias("begin"),
        F.lag("pos").over(onward).isNull().alias("is_first"),
        F.coalesce(F.lead("pos").over(onward), end).alias("next"),
        held(onward.rangeBetween(Window.unboundedPreceding, Window.currentRow), entering).alias("entered"),
        held(back.rangeBetween(Window.unboundedPreceding, -1), leaving).alias("staying"),
        held(back.rangeBetween(Window.unboundedPreceding, Window.currentRow), leaving).alias("at_begin"),
    )
    content = [F.greatest("entered.latest", "staying.latest").alias("latest"), *[(F.col(f"entered.{c}") + F.col(f"staying.{c}")).alias(c) for c in CATEGORIES]]
    # The windows from the beginning of a block up to its first row hold what leaves in it.
    runs = F.array(
        F.struct(F.col("pos").alias("first"), (F.col("next") - F.lit(1)).alias("last"), *content),
        F.struct(F.col("begin").alias("first"), F.when(F.col("is_first"), F.col("pos") - F.lit(1)).alias("last"), "at_begin.*"),
    )
    runs = swept.select("_id", F.inline(runs)).where(F.col("latest").isNotNull() & (F.col("first") <= F.col("last")))
    if lo is not None:
        runs = runs.withColumn("first", F.greatest("first", F.lit(lo).cast("bigint")))
    if hi is not None:
        runs = runs.withColumn("last", F.least("last", F.lit(hi).cast("bigint")))
    return runs.where(F.col("first") <= F.col("last")).select("_id", "first", "last", F.col("latest.title").alias("title"), *CATEGORIES)


def expanded(runs: DataFrame, size_s: int | Column, slide_s: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per window of ``runs`` that starts on the grid of ``slide_s``, in their order.
    ``keep`` names further columns to carry along."""
    first = (F.ceil(F.col("first") / F.lit(slide_s)) * F.lit(slide_s)).cast("bigint") if slide_s > 1 else F.col("first")
    starts = F.when(first <= F.col("last"), F.sequence(first, F.col("last"), F.lit(slide_s).cast("bigint")))
    windows = with_view_count(runs.select("_id", "title", *CATEGORIES, *keep, F.explode(starts).alias("w")))
    end = F.timestamp_seconds(F.col("w") + (size_s if isinstance(size_s, Column) else F.lit(size_s)))
    times = [F.timestamp_seconds("w").alias("window_start"), end.alias("window_end")]
    return windows.select("_id", *times, "title", "view_count", *CATEGORIES, *keep)


def hopping_views(views: DataFrame, size_s: int = SHORT_WINDOW_S) -> DataFrame:
    """The store of ``size_s``-second windows advancing by one second."""
    return sliding_counts(views, size_s, 1)


def tumbling_views(views: DataFrame, size_s: int = 60) -> DataFrame:
    """Consecutive non-overlapping windows: the hopping count with slide = size.

    Each view falls in exactly one window, so this is a single aggregation."""
    w = F.floor(epoch_seconds("ts") / F.lit(size_s)) * F.lit(size_s)
    agg = views.groupBy("_id", w.cast("bigint").alias("w")).agg(
        F.max_by("title", "seq").alias("title"), *count_columns()
    )
    end = F.timestamp_seconds(F.col("w") + F.lit(size_s))
    return with_view_count(agg).select(
        "_id", F.timestamp_seconds("w").alias("window_start"), end.alias("window_end"), "title", "view_count", *CATEGORIES
    )


def first_window_in_range(
    views: DataFrame, movies: DataFrame, size_s: int, start_from: datetime, start_to: datetime
) -> DataFrame:
    """Per movie of ``movies``: the earliest window starting in [from, to], or
    an empty title and zero counts when there is none."""
    windows = sliding_counts(views, size_s, 1, start_from, start_to)
    first = windows.groupBy("_id").agg(
        F.min_by(F.struct("title", "view_count", *CATEGORIES), "window_start").alias("_w")
    )
    joined = movies.select("_id").join(first, "_id", "left")
    return joined.select(
        "_id",
        F.coalesce(F.col("_w.title"), F.lit("")).alias("title"),
        *[F.coalesce(F.col(f"_w.{c}"), F.lit(0).cast("bigint")).alias(c) for c in ["view_count", *CATEGORIES]],
    )


def horizon_bounds(as_of: datetime, length_s: int) -> tuple[datetime, datetime]:
    """[start, end) of the horizon of ``length_s`` seconds before ``as_of``:
    it starts ``length_s`` before ``as_of`` rounded up to a whole second."""
    as_of = to_utc(as_of)
    return ceil_to_second(as_of) - timedelta(seconds=length_s), as_of


def views_in_horizon(views: DataFrame, length_s: int, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per movie with views in the horizon: title (latest there) and counts."""
    start, end = horizon_bounds(as_of, length_s)
    inside = views.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    agg = inside.groupBy("_id").agg(F.max_by("title", "seq").alias("title"), *count_columns())
    return with_view_count(agg).select("_id", "title", "view_count", *CATEGORIES)


def peak_window_from_views(views: DataFrame, size_s: int = SHORT_WINDOW_S, chunk_s: int = TIMELINE_CHUNK_S) -> DataFrame:
    """Per movie: the busiest ``size_s``-second window among one-second-hop
    windows, earliest on ties -- without building every window.

    The earliest busiest window always ends on a second holding a view of the
    movie (shifting it left would otherwise not lose a view), so only the
    windows ``[s - size + 1, s + 1)`` for view seconds ``s`` are candidates. A
    range frame over the per-second rows sums each candidate. The frame is
    partitioned by movie and ``chunk_s`` chunk of the timeline; each chunk
    also receives the last ``size - 1`` seconds of the chunk before it, so a
    popular movie's candidates spread over one task per chunk.
    """
    chunk = max(int(chunk_s), size_s)
    secs = with_view_count(per_second(views)).select("_id", "sec", "view_count")
    own = F.floor(F.col("sec") / F.lit(chunk)).cast("bigint")
    # A second near a chunk's end is also needed by the next chunk's frames.
    chunks = F.when(
        own * F.lit(chunk) + F.lit(chunk) - F.col("sec") <= F.lit(size_s - 1), F.array(own, own + F.lit(1))
    ).otherwise(F.array(own))
    rows = secs.select("*", F.explode(chunks).alias("_chunk")).withColumn("_owned", F.col("_chunk") == own)
    frame = Window.partitionBy("_id", "_chunk").orderBy("sec").rangeBetween(-(size_s - 1), 0)
    candidates = rows.select(
        "_id",
        "_owned",
        (F.col("sec") - F.lit(size_s - 1)).alias("w"),
        F.sum("view_count").over(frame).alias("view_count"),
    ).where(F.col("_owned"))
    best = candidates.groupBy("_id").agg(
        F.max_by(F.struct("w", "view_count"), F.struct(F.col("view_count"), (-F.col("w")).alias("neg_w"))).alias("_p")
    )
    return best.select(
        "_id",
        F.timestamp_seconds("_p.w").alias("window_start"),
        F.timestamp_seconds(F.col("_p.w") + F.lit(size_s)).alias("window_end"),
        F.col("_p.view_count").alias("view_count"),
    )


def top_movies(per_movie: DataFrame, k: int, value: str, ascending: bool = False, out: str | None = None) -> DataFrame:
    """rank, _id, title, value of the first ``k`` movies by value then _id.

    ``orderBy().limit()`` plans as a per-partition top-k and one merge of k
    rows per partition: no global sort of all movies."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    top = per_movie.orderBy(order, F.col("_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(order, F.col("_id").asc()))
    return top.select(rank.alias("rank"), "_id", "title", F.col(value).alias(out or value))


def running_max_before(df: DataFrame, order_col: str, value_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Adds ``clock``: the maximum of ``value_col`` over rows with a lower
    ``order_col`` (null for the first row).

    A prefix over the whole table cannot be one window (that is one task), so
    it is computed in levels. Rows are cut into ``order_col // chunk``
    blocks, and blocks into super-blocks of ``chunk`` blocks. A window over
    super-block maxima (one row per ``chunk ** 2`` positions, a handful even
    for trillions of rows) carries the maximum of all earlier super-blocks; a
    window over block maxima inside each super-block carries the rest up to
    the block; a window inside each block finishes the prefix. No window
    partition holds more than ``chunk`` rows of a dense ``order_col``.
    """
    earlier = (Window.unboundedPreceding, -1)
    rows = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(chunk)).cast("bigint"))
    block_max = rows.groupBy("_blk").agg(F.max(value_col).alias("_bmax")).withColumn(
        "_sup", F.floor(F.col("_blk") / F.lit(chunk)).cast("bigint")
    )
    sup_max = block_max.groupBy("_sup").agg(F.max("_bmax").alias("_smax"))
    sup_carry = sup_max.select(
        "_sup", F.max("_smax").over(Window.orderBy("_sup").rowsBetween(*earlier)).alias("_scarry")
    )
    blk_carry = block_max.select(
        "_blk",
        "_sup",
        F.max("_bmax").over(Window.partitionBy("_sup").orderBy("_blk").rowsBetween(*earlier)).alias("_bcarry"),
    )
    carried = blk_carry.join(sup_carry, "_sup", "left").select(
        "_blk", F.greatest(F.col("_bcarry"), F.col("_scarry")).alias("_carry")
    )
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(*earlier)
    rows = rows.withColumn("_local", F.max(value_col).over(inside))
    rows = rows.join(carried, "_blk", "left")
    clock = F.greatest(F.col("_local"), F.col("_carry"))
    return rows.withColumn("clock", clock).drop("_blk", "_local", "_carry")


def late_views(views: DataFrame, lateness_s: int) -> DataFrame:
    """Views whose ts is more than ``lateness_s`` behind the event-time clock
    (the latest ts among views with lower seq): seq, _id, ts, clock, lag_ms."""
    clocked = running_max_before(views.select("seq", "_id", "ts"), "seq", "ts")
    lateness_us = F.lit(int(lateness_s * 1_000_000))
    late = clocked.where(F.unix_micros("ts") < F.unix_micros("clock") - lateness_us)
    lag_ms = F.floor((F.unix_micros("clock") - F.unix_micros("ts")) / F.lit(1000)).cast("bigint")
    return late.select("seq", "_id", "ts", "clock", lag_ms.alias("lag_ms"))


# --- reference SQL -----------------------------------------------------------


def _hopping_sql(size_s: int, slide_s: int = 1) -> str:
    return f"""
WITH {_VALID}, {_FLAGGED},
secs AS (SELECT *, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS s FROM flagged),
expanded AS (
    SELECT *, unnest(generate_series(
        CAST(ceil((s - {size_s - 1}) / {slide_s}) AS BIGINT) * {slide_s},
        CAST(floor(s / {slide_s}) AS BIGINT) * {slide_s}, {slide_s})) AS w
    FROM secs
)
SELECT _id, to_timestamp(w) AS window_start, to_timestamp(w + {size_s}) AS window_end,
    arg_max(title, seq) AS title,
    SUM(f_start_only + f_half + f_full)::BIGINT AS view_count,
    SUM(f_start_only)::BIGINT AS start_only, SUM(f_half)::BIGINT AS half, SUM(f_full)::BIGINT AS "full"
FROM expanded GROUP BY _id, w
"""


HOPPING_VIEWS_1M_SQL = _hopping_sql(60)
HOPPING_VIEWS_5M_SQL = _hopping_sql(300)
TUMBLING_VIEWS_1M_SQL = _hopping_sql(60, 60)

PEAK_MINUTE_PER_MOVIE_SQL = f"""
SELECT _id, window_start, window_end, view_count FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY view_count DESC, window_start) AS r
    FROM ({HOPPING_VIEWS_1M_SQL}) h
) WHERE r = 1
"""

LATE_VIEW_AUDIT_SQL = f"""
WITH {_VALID},
clocked AS (
    SELECT seq, _id, ts,
        MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM valid_views
)
SELECT seq, _id, ts, clock, (epoch_ms(clock) - epoch_ms(ts))::BIGINT AS lag_ms
FROM clocked WHERE ts < clock - INTERVAL 86340 SECOND
"""
