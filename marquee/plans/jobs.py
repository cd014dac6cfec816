"""Batch jobs over a landing folder: one function per published table.

Each job takes the Spark session and the landing folder that holds the landed
topics (``view_records.parquet``, ``like_records.parquet``, ...) and returns
the resulting DataFrame without collecting it. Parameters default to the
values the stream application uses (5 s band, 60 s and 300 s windows, ten
rows per board, the end of the covered evening as the report instant).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.timeutil import to_utc
from marquee.operators import leaderboards, ratings, reports, sketches, views, windows
from marquee.operators.sql_common import CHECKED_TOPICS_CTE, FLAGGED_VIEWS_CTE, PAIRS_CTE
from marquee.schemas import (
    BOARD_SIZE,
    CATEGORIES,
    DEFAULT_AS_OF,
    HORIZONS,
    JOIN_BAND_S,
    LATENESS_1M_S,
    LIKES_TOPIC,
    LONG_WINDOW_S,
    SHORT_WINDOW_S,
    VIEWS_TOPIC,
)
from marquee.plans import store
from marquee.sources import decode, landed

# --- inputs --------------------------------------------------------------------


# View columns that time windows, reports and totals read; the record key is
# left out, so neither the scan nor the replay collapse carries it.
COUNTED_VIEW_COLUMNS = ["seq", "ts", "_id", "title", "view_category"]


def load_views(
    spark: SparkSession, landing_dir: str, predicate: Column | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Valid, de-duplicated views of the landing folder."""
    return decode.valid_views(landed.read_view_records(spark, landing_dir), predicate, columns)


def load_likes(
    spark: SparkSession, landing_dir: str, predicate: Column | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Valid, de-duplicated likes of the landing folder."""
    return decode.valid_likes(landed.read_like_records(spark, landing_dir), predicate, columns)


def load_pairs(spark: SparkSession, landing_dir: str, band_s: float = JOIN_BAND_S) -> DataFrame:
    """View-like pairs of the landing folder (record key, at most ``band_s`` apart)."""
    v = load_views(spark, landing_dir)
    lk = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    return ratings.join_views_likes(v, lk, band_s)


def load_near_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many views of each movie lie near each like."""
    v = load_views(spark, landing_dir, columns=["seq", "key", "ts", "_id"])
    lk = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    return ratings.near_view_counts(v, lk)


def load_window_views(spark: SparkSession, landing_dir: str, start_from: datetime, start_to: datetime, size_s: int) -> DataFrame:
    """The views that windows starting in [from, to] can hold; the scan skips all others."""
    first, end = to_utc(start_from), to_utc(start_to) + timedelta(seconds=size_s)
    inside = (F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(end))
    return load_views(spark, landing_dir, predicate=inside, columns=COUNTED_VIEW_COLUMNS)


# --- ingest and quality ------------------------------------------------------------


def ingest_views(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Typed views, one row per log record, stored as ``typed_views``: seq, key, ts,
    _id, title, view_category. Records that break the schema go to ``quarantine_views``."""
    root, raw = store.job_root(spark, landing_dir, store_root), landed.read_view_records(spark, landing_dir)
    store.replace(decode.rejected(decode.decode_views(raw), VIEWS_TOPIC), f"{root}/quarantine_views")
    return store.replace(decode.valid_views(raw), f"{root}/typed_views")


def ingest_likes(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Typed likes, one row per log record, stored as ``typed_likes``: seq, key, ts,
    _id, score. Records that break the schema go to ``quarantine_likes``."""
    root, raw = store.job_root(spark, landing_dir, store_root), landed.read_like_records(spark, landing_dir)
    store.replace(decode.rejected(decode.decode_likes(raw), LIKES_TOPIC), f"{root}/quarantine_likes")
    return store.replace(decode.valid_likes(raw), f"{root}/typed_likes")


def validate_records(
    spark: SparkSession, landing_dir: str, strict: bool = False, store_root: str | None = None
) -> DataFrame:
    """The quarantine, stored as ``quarantine``: every view or like record that breaks
    its topic's schema, with the reason.

    With ``strict`` the first such record fails the job instead."""
    raw_views, raw_likes = landed.read_view_records(spark, landing_dir), landed.read_like_records(spark, landing_dir)
    rejects = decode.quarantine(raw_views, raw_likes, strict)
    return store.replace(rejects, f"{store.job_root(spark, landing_dir, store_root)}/quarantine")


def dedupe_replayed_records(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """One row per topic and seq with the number of landed copies, stored as
    ``records``, a folder per topic."""

    def collapse(raw: DataFrame, topic: str) -> DataFrame:
        # Rows of one seq are copies in every column, so this is a hash aggregate.
        copies = raw.groupBy("seq", "key", "ts", "value").agg(F.count(F.lit(1)).alias("copies"))
        return copies.select(F.lit(topic).alias("topic"), "*")

    records = collapse(landed.read_view_records(spark, landing_dir), VIEWS_TOPIC).unionByName(
        collapse(landed.read_like_records(spark, landing_dir), LIKES_TOPIC)
    )
    path = f"{store.job_root(spark, landing_dir, store_root)}/records"
    return store.replace(records, path, partition_by=["topic"]).select(*records.columns)


def quarantine_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected records per topic and reason, and their share of the topic."""

    def per_reason(decoded: DataFrame, topic: str) -> DataFrame:
        records = decoded.select("seq", "reason").distinct()
        counts = records.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
        return counts.select(F.lit(topic).alias("topic"), "reason", "n")

    both = per_reason(decode.decode_views(landed.read_view_records(spark, landing_dir)), VIEWS_TOPIC).unionByName(
        per_reason(decode.decode_likes(landed.read_like_records(spark, landing_dir)), LIKES_TOPIC)
    )
    # ``both`` holds at most five rows per topic, so this window is tiny.
    total = F.sum("n").over(Window.partitionBy("topic"))
    return (
        both.withColumn("total", total)
        .where(F.col("reason").isNotNull())
        .select("topic", "reason", F.col("n").alias("rejected"), (F.col("n") / F.col("total")).alias("share"))
    )


# --- view aggregates -------------------------------------------------------------


def classify_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each valid view's category as 0/1 increments; unknown categories give zeros."""
    return views.classify_views(load_views(spark, landing_dir, columns=["seq", "_id", "view_category"]))


def rekey_by_movie(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid views keyed by the payload's movie id instead of the record key."""
    return views.rekey_by_movie(load_views(spark, landing_dir))


def category_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid views per movie by counted category, and their sum."""
    return views.category_counts(load_views(spark, landing_dir, columns=["seq", "_id", "view_category"]))


def latest_title(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per movie, the title of its valid view with the highest seq."""
    return views.latest_title(load_views(spark, landing_dir, columns=["seq", "_id", "title"]))


def view_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The all-time table per movie: latest title and counts by category."""
    return views.view_totals(load_views(spark, landing_dir, columns=["seq", "_id", "title", "view_category"]))


def distinct_titles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The distinct titles that valid views carry."""
    # Copies of a record share their title, so no replay collapse is needed.
    raw = landed.read_view_records(spark, landing_dir)
    return views.distinct_titles(decode.valid_views(raw, columns=["seq", "title"], dedupe=False))


def title_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every title each movie has carried, with when it was first and last seen."""
    return views.title_history(load_views(spark, landing_dir, columns=["seq", "_id", "title", "ts"]))


def unknown_category_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid views whose category is not a counted one, per raw category text."""
    return views.unknown_category_audit(load_views(spark, landing_dir, columns=["seq", "_id", "view_category"]))


def key_mismatch_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Movies whose view records carry a null key or a key other than the movie id."""
    return views.key_mismatch_audit(load_views(spark, landing_dir, columns=["seq", "_id", "key"]))


# --- windows and horizons ------------------------------------------------------------


def hopping_views_1m(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-movie counts in 60 s windows advancing by one second."""
    return windows.hopping_views(load_views(spark, landing_dir, columns=COUNTED_VIEW_COLUMNS), SHORT_WINDOW_S)


def hopping_views_5m(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-movie counts in 300 s windows advancing by one second."""
    return windows.hopping_views(load_views(spark, landing_dir, columns=COUNTED_VIEW_COLUMNS), LONG_WINDOW_S)


def tumbling_views_1m(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-movie counts in consecutive, non-overlapping one-minute windows."""
    return windows.tumbling_views(load_views(spark, landing_dir, columns=COUNTED_VIEW_COLUMNS), 60)


def views_last_minute(spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per movie, views in the minute before ``as_of``, by category."""
    start, end = windows.horizon_bounds(as_of, SHORT_WINDOW_S)
    inside = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    v = load_views(spark, landing_dir, predicate=inside, columns=COUNTED_VIEW_COLUMNS)
    return windows.views_in_horizon(v, SHORT_WINDOW_S, as_of)


def views_last_five_minutes(spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per movie, views in the five minutes before ``as_of``, by category."""
    start, end = windows.horizon_bounds(as_of, LONG_WINDOW_S)
    inside = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    v = load_views(spark, landing_dir, predicate=inside, columns=COUNTED_VIEW_COLUMNS)
    return windows.views_in_horizon(v, LONG_WINDOW_S, as_of)


def trending_last_five_minutes(
    spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = BOARD_SIZE
) -> DataFrame:
    """The ``k`` movies with the most counted views in the five minutes before ``as_of``."""
    recent = views_last_five_minutes(spark, landing_dir, as_of)
    return windows.top_movies(recent, k, "view_count", out="views").withColumn("rank", F.col("rank").cast("int"))


def peak_minute_per_movie(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each movie's busiest 60 s one-second-hop window, earliest on ties."""
    return windows.peak_window_from_views(load_views(spark, landing_dir, columns=COUNTED_VIEW_COLUMNS), SHORT_WINDOW_S)


def late_view_audit(spark: SparkSession, landing_dir: str, lateness_s: int = LATENESS_1M_S) -> DataFrame:
    """Valid views more than ``lateness_s`` behind the event-time clock of earlier records."""
    return windows.late_views(load_views(spark, landing_dir, columns=["seq", "_id", "ts"]), lateness_s)


def first_window_or_empty(
    spark: SparkSession,
    landing_dir: str,
    start_from: datetime | None = None,
    start_to: datetime | None = None,
    size_s: int = SHORT_WINDOW_S,
) -> DataFrame:
    """Per movie: the earliest window starting in [from, to] or zeros.

    Defaults to the range the report endpoint reads for its last minute."""
    start_from = start_from or (DEFAULT_AS_OF - timedelta(seconds=size_s))
    start_to = start_to or (start_from + timedelta(seconds=1))
    # Copies of a record name the same movie, so no replay collapse is needed.
    raw = landed.read_view_records(spark, landing_dir)
    movies = decode.valid_views(raw, columns=["seq", "_id"], dedupe=False).select("_id").distinct()
    v = load_window_views(spark, landing_dir, start_from, start_to, size_s)
    return windows.first_window_in_range(v, movies, size_s, start_from, start_to)


# --- reports -------------------------------------------------------------------------


def movie_report(spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every movie's all-time, last-minute and last-five-minutes counts at ``as_of``."""
    v = load_views(spark, landing_dir, predicate=reports.visible_before(as_of), columns=COUNTED_VIEW_COLUMNS)
    return reports.movie_report(v, as_of)


def movie_report_reference_title(spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The movie report titled from the last-minute window (empty when idle for a minute)."""
    v = load_views(spark, landing_dir, predicate=reports.visible_before(as_of), columns=COUNTED_VIEW_COLUMNS)
    return reports.movie_report(v, as_of, title_from="last_minute")


def nest_report(spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The movie report as nested records: id, title, view count and a map of three stats."""
    return reports.nest_report(movie_report(spark, landing_dir, as_of))


def export_report_json(
    spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Each movie's nested report as its JSON document, also written to text files
    under ``report_json``, one document a line."""
    root = store.job_root(spark, landing_dir, store_root)
    docs = store.replace(reports.report_json(nest_report(spark, landing_dir, as_of)), f"{root}/report_documents")
    store.replace_documents(docs.select("json"), f"{root}/report_json")
    return docs


def movie_report_from_stores(spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The movie report built from the all-time and windowed tables, as a reader of the stores sees it."""
    longest = max(length for _, length in HORIZONS)
    recent = load_window_views(spark, landing_dir, as_of - timedelta(seconds=longest), as_of + timedelta(seconds=1), longest)
    return reports.movie_report_from_stores(view_totals(spark, landing_dir), recent, as_of)


# --- ratings ---------------------------------------------------------------------------


def join_views_likes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every view paired with each like of the same record key at most 5 s away."""
    return load_pairs(spark, landing_dir)


def mean_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Score sum, pair count and mean score per movie over view-like pairs."""
    v = load_views(spark, landing_dir, columns=["seq", "key", "ts", "_id"])
    return ratings.near_scores(v, load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"]))


def mean_score_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean paired score per movie and category of the paired view."""
    v = load_views(spark, landing_dir, columns=["seq", "key", "ts", "_id", "view_category"])
    likes = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    return ratings.near_scores(v, likes, by=("_id", "view_category"))


def multi_match_likes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Likes that pair with more than one view and so weigh more than once."""
    return ratings.multi_match_likes(load_near_views(spark, landing_dir))


def unmatched_likes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Valid likes that pair with no view."""
    v = load_views(spark, landing_dir, columns=["seq", "key", "ts", "_id"])
    return ratings.unmatched_likes(v, load_likes(spark, landing_dir))


def approx_score_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Median and 90th percentile of paired scores per movie."""
    return ratings.score_quantiles(load_near_views(spark, landing_dir))


def attribute_likes(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Each like with a pair, credited to the view nearest in time, so that it counts once.

    Also stores ``credited_scores``: likes and mean score per movie over these rows."""
    root = store.job_root(spark, landing_dir, store_root)
    v = load_views(spark, landing_dir, columns=["seq", "key", "ts", "_id", "view_category"])
    lk = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    credited = store.replace(ratings.credited_views(v, lk), f"{root}/credited_likes")
    per_movie = credited.groupBy("_id").agg(F.count(F.lit(1)).alias("likes"), F.avg("score").alias("mean_score"))
    store.replace(per_movie, f"{root}/credited_scores")
    return credited


def build_movie_history(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Views and paired scores per movie and UTC hour, with totals to date: what is
    kept once topics and window stores have expired. Stored by date as ``movie_history``."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(3600)) * F.lit(3600))
    v = load_views(spark, landing_dir).withColumn("hour_start", hour)
    lk = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    counts = views.with_view_count(views.latest_title_and_counts(v, "_id", "hour_start"))
    scores = ratings.near_scores(v, lk, by=("_id", "hour_start")).drop("mean_score")
    hours = counts.join(scores, ["_id", "hour_start"], "left").fillna(0, ["pair_count", "score_sum"])
    # One row per hour: a movie's whole history is a short partition.
    so_far = Window.partitionBy("_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = F.sum("pair_count").over(so_far)
    history = hours.select(
        "_id",
        "hour_start",
        "title",
        "view_count",
        *CATEGORIES,
        "pair_count",
        "score_sum",
        F.sum("view_count").over(so_far).alias("views_to_date"),
        F.when(pairs > 0, F.sum("score_sum").over(so_far) / pairs).alias("mean_to_date"),
    )
    path = f"{store.job_root(spark, landing_dir, store_root)}/movie_history"
    return store.replace(history.withColumn("date", F.to_date("hour_start")), path, ["date"]).drop("date")


# --- leaderboards ----------------------------------------------------------------------


def all_boards(spark: SparkSession, landing_dir: str, k: int = BOARD_SIZE) -> dict[str, DataFrame]:
    """The four leaderboards by dashboard target."""
    v = load_views(spark, landing_dir)
    lk = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    scores = ratings.near_scores(v, lk)
    return leaderboards.boards(scores, views.view_totals(v), k)


def best_by_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten movies with the highest mean paired score."""
    v = load_views(spark, landing_dir)
    lk = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    scores = ratings.near_scores(v, lk)
    return leaderboards.score_board(scores, views.latest_title(v), best=True)


def worst_by_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten movies with the lowest mean paired score."""
    v = load_views(spark, landing_dir)
    lk = load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    scores = ratings.near_scores(v, lk)
    return leaderboards.score_board(scores, views.latest_title(v), best=False)


def best_by_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten most viewed movies over all time."""
    return leaderboards.view_board(view_totals(spark, landing_dir), best=True)


def worst_by_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten least viewed movies over all time."""
    return leaderboards.view_board(view_totals(spark, landing_dir), best=False)


def leaderboard_feed(spark: SparkSession, landing_dir: str, target: str | None = None) -> DataFrame:
    """The four boards as (target, rank, name, value), optionally for one target."""
    leaderboards.check_target(target)
    return leaderboards.feed(all_boards(spark, landing_dir), target)


def export_leaderboards_json(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Each board as the JSON list its endpoint returns, also written to text files
    under ``board_json``, a folder per board."""
    root = store.job_root(spark, landing_dir, store_root)
    lists = store.replace(leaderboards.board_json(all_boards(spark, landing_dir)), f"{root}/board_documents")
    store.replace_documents(lists, f"{root}/board_json", partition_by=["target"])
    return lists


# --- sketches --------------------------------------------------------------------------


def approx_view_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count-min sketch estimates of every movie's counted views."""
    return sketches.approx_view_counts(load_views(spark, landing_dir, columns=["seq", "_id", "view_category"]))


def approx_top_views(spark: SparkSession, landing_dir: str, k: int = BOARD_SIZE) -> DataFrame:
    """The ten largest sketch estimates, without an exact count per movie."""
    return sketches.approx_top_views(load_views(spark, landing_dir, columns=["seq", "_id", "view_category"]), k)


# --- reference SQL -----------------------------------------------------------

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT 'views' AS topic, seq, ANY_VALUE(key) AS key, ANY_VALUE(ts) AS ts, ANY_VALUE(value) AS value,
    COUNT(*)::BIGINT AS copies
FROM view_records GROUP BY seq
UNION ALL
SELECT 'likes', seq, ANY_VALUE(key), ANY_VALUE(ts), ANY_VALUE(value), COUNT(*)::BIGINT
FROM like_records GROUP BY seq
"""

QUARANTINE_REPORT_SQL = f"""
WITH {CHECKED_TOPICS_CTE},
records AS (
    SELECT DISTINCT 'views' AS topic, seq, reason FROM views_checked
    UNION ALL
    SELECT DISTINCT 'likes' AS topic, seq, reason FROM likes_checked
),
totals AS (SELECT topic, COUNT(*) AS total FROM records GROUP BY topic)
SELECT r.topic, r.reason, COUNT(*)::BIGINT AS rejected, COUNT(*) / ANY_VALUE(t.total) AS share
FROM records r JOIN totals t USING (topic)
WHERE r.reason IS NOT NULL
GROUP BY r.topic, r.reason
"""

BUILD_MOVIE_HISTORY_SQL = f"""
WITH {CHECKED_TOPICS_CTE}, {FLAGGED_VIEWS_CTE}, {PAIRS_CTE},
per_view AS (SELECT view_seq, COUNT(*) AS n, SUM(score) AS s FROM pairs GROUP BY view_seq),
hours AS (
    SELECT _id, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, arg_max(title, seq) AS title,
        SUM(f_start_only + f_half + f_full)::BIGINT AS view_count, SUM(f_start_only)::BIGINT AS start_only,
        SUM(f_half)::BIGINT AS half, SUM(f_full)::BIGINT AS "full",
        COALESCE(SUM(n), 0)::BIGINT AS pair_count, COALESCE(SUM(s), 0) AS score_sum
    FROM flagged LEFT JOIN per_view ON view_seq = seq
    GROUP BY ALL
)
SELECT *, (SUM(view_count) OVER so_far)::BIGINT AS views_to_date,
    SUM(score_sum) OVER so_far / NULLIF(SUM(pair_count) OVER so_far, 0) AS mean_to_date
FROM hours WINDOW so_far AS (PARTITION BY _id ORDER BY hour_start)
"""
