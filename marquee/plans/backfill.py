"""Jobs that publish stored tables: backfills, publications and merges.

Every job takes the session, the landing folder, and optionally the store
root (default: ``store.store_root``). Readers never see a half-written table, and
a rerun publishes an equal one.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.timeutil import to_utc
from marquee.operators import leaderboards, ratings, reports, windows
from marquee.plans import jobs, seen, store, view_store
from marquee.plans.view_store import read_totals, upsert_view_totals, upsert_windows
from marquee.schemas import DEFAULT_AS_OF, JOIN_BAND_S, LONG_WINDOW_S, SHORT_WINDOW_S, VIEWS_TOPIC
from marquee.sources import decode, kafka, landed

WINDOW_STORES = {"viewLastMinuteStore": SHORT_WINDOW_S, "viewLast5MinutesStore": LONG_WINDOW_S}

# --- backfills -----------------------------------------------------------------------


def backfill_view_stores(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the all-time table, both window tables and the views quarantine
    from the whole landed history; returns the all-time table."""
    root = store.job_root(spark, landing_dir, store_root)
    raw = landed.read_view_records(spark, landing_dir)
    store.replace(decode.rejected(decode.decode_views(raw), VIEWS_TOPIC), f"{root}/quarantine_views")
    v = decode.valid_views(raw, columns=["seq", "_id", "title", "view_category", "ts"])
    # The decoded views feed three tables; keep them once instead of decoding
    # three times. checkpoint() writes to the shared checkpoint folder, so a
    # lost executor does not send the plan back to the raw scan.
    v = v.checkpoint()
    view_store.replace_windows(v, f"{root}/view_windows")
    view_store.replace_view_totals(v, f"{root}/view_totals")
    return read_totals(spark, f"{root}/view_totals")


def backfill_rating_store(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, band_s: float = JOIN_BAND_S
) -> DataFrame:
    """Rebuild the pair table, the score table and the quarantine of both
    topics; returns the score table."""
    root = store.job_root(spark, landing_dir, store_root)
    raw_v = landed.read_view_records(spark, landing_dir)
    raw_l = landed.read_like_records(spark, landing_dir)
    store.replace(decode.quarantine(raw_v, raw_l), f"{root}/quarantine")
    v = decode.valid_views(raw_v)
    lk = decode.valid_likes(raw_l, columns=["seq", "key", "ts", "score"])
    pairs = store.replace(ratings.join_views_likes(v, lk, band_s), f"{root}/pairs")
    return store.replace(ratings.mean_score(pairs), f"{root}/mean_score")


def backfill_window_range(
    spark: SparkSession,
    landing_dir: str,
    start_from: datetime | None = None,
    start_to: datetime | None = None,
    size_s: int = SHORT_WINDOW_S,
    store_root: str | None = None,
) -> DataFrame:
    """Recompute the windows of one size whose start is in [from, to) from all
    landed records and replace just those in the stored window table.

    Returns the recomputed rows. Defaults to the last hour before the report
    instant."""
    start_to = to_utc(start_to or DEFAULT_AS_OF)
    start_from = to_utc(start_from or (start_to - timedelta(hours=1)))
    path = f"{store.job_root(spark, landing_dir, store_root)}/view_windows"
    last = start_to - timedelta(microseconds=1)
    v = jobs.load_window_views(spark, landing_dir, start_from, last, size_s)
    fresh = view_store.tagged(windows.sliding_counts(v, size_s, 1, start_from, last), size_s)
    start = F.col("window_start")
    in_range = (F.col("window_size_s") == F.lit(size_s)) & (start >= F.lit(start_from)) & (start < F.lit(start_to))
    # The hours that the range touches are written again, with their other windows as they are.
    hours = (F.col("window_size_s") == F.lit(size_s)) & F.col("window_date").between(F.to_date(F.lit(start_from)), F.to_date(F.lit(last)))
    stored = view_store.read_windows(spark, path)
    touched = stored.where(in_range).unionByName(fresh).select(*view_store.WINDOW_PARTITIONS).distinct()
    others = stored.where(hours & ~in_range).join(touched, view_store.WINDOW_PARTITIONS, "left_semi")
    rows = view_store.laid_out(others.unionByName(fresh), view_store.WINDOW_PARTITIONS)
    emptied = [view_store.partition_name(r) for r in touched.toLocalIterator()]
    store.commit(spark, path, {store.ROWS: store.Write(rows, view_store.WINDOW_PARTITIONS, expired=emptied)})
    return view_store.read_windows(spark, path).where(hours & in_range).select(*windows.WINDOW_COLUMNS)


# --- publications -------------------------------------------------------------------------


def publish_movie_reports(
    spark: SparkSession, landing_dir: str, as_of: datetime = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Every movie's report at ``as_of``, as a table and as JSON documents.

    A new publication for the same instant replaces the earlier one."""
    root = store.job_root(spark, landing_dir, store_root)
    raw = landed.read_view_records(spark, landing_dir)
    store.replace(decode.rejected(decode.decode_views(raw), VIEWS_TOPIC), f"{root}/quarantine_views")
    v = decode.valid_views(raw, predicate=reports.visible_before(as_of))
    stamp = to_utc(as_of).strftime("%Y%m%dT%H%M%S%fZ")
    report = store.replace(reports.movie_report(v, as_of), f"{root}/movie_reports/as_of={stamp}")
    docs = reports.report_json(reports.nest_report(report))
    store.replace_documents(docs.select("json"), f"{root}/movie_report_json/as_of={stamp}")
    return report


def publish_leaderboards(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """The four boards as a stored table and as JSON lists; returns the feed."""
    root = store.job_root(spark, landing_dir, store_root)
    all_boards = jobs.all_boards(spark, landing_dir)
    parts = []
    for target, board in all_boards.items():
        value = "score" if "score" in board.columns else "views"
        parts.append(
            board.select(
                F.lit(target).alias("target"),
                "rank",
                "_id",
                "title",
                F.col(value).cast("double").alias("value"),
            )
        )
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    stored = store.replace(table, f"{root}/leaderboards")
    store.replace_documents(leaderboards.board_json(all_boards), f"{root}/leaderboard_json", partition_by=["target"])
    return stored.select("target", "rank", F.col("title").alias("name"), "value")


# --- merges ---------------------------------------------------------------------------------


def merge_view_totals(spark: SparkSession, landing_dir: str, table_path: str) -> DataFrame:
    """Merge the landed records that the stored all-time table has not counted yet;
    returns the merged table. Merging again changes nothing."""
    upsert_view_totals(landed.read_view_records(spark, landing_dir), table_path)
    return read_totals(spark, table_path)


def seed_view_totals(spark: SparkSession, landing_dir: str, table_path: str, through_seq: int) -> DataFrame:
    """Publish the all-time table over records with seq up to ``through_seq``."""
    raw = landed.read_view_records(spark, landing_dir).where(F.col("seq") <= F.lit(through_seq))
    upsert_view_totals(raw, table_path)
    return read_totals(spark, table_path)


SCORE_COLUMNS = ["_id", "score_sum", "pair_count", "mean_score"]
SCORE_SCHEMA = "_id BIGINT, score_sum DOUBLE, pair_count BIGINT, mean_score DOUBLE, bucket BIGINT"


def _added_scores(scores: list[DataFrame]) -> DataFrame:
    """Score tables added up per movie."""
    rows = reduce(DataFrame.unionByName, [s.select("_id", "score_sum", "pair_count") for s in scores])
    sums = rows.groupBy("_id").agg(F.sum("score_sum").alias("score_sum"), F.sum("pair_count").alias("pair_count"))
    mean = (F.col("score_sum") / F.col("pair_count")).alias("mean_score")
    return sums.select("*", mean, view_store.bucket_of(F.col("_id")).alias("bucket"))


def read_mean_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored score table: _id, score_sum, pair_count, mean_score."""
    return store.read(spark, table_path, SCORE_SCHEMA).select(*SCORE_COLUMNS)


def merge_mean_scores(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    band_s: float = JOIN_BAND_S,
    arrived: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add the pairs of views and likes that the stored score table has not counted.

    New records pair with each other and with old ones; old records are read
    only within the band around the new records' time range, which the scan
    prunes by ``ts``. Merging again changes nothing. ``arrived``, conditions on
    view and like records, leaves out those that have not arrived yet."""
    v_all = jobs.load_views(spark, landing_dir, columns=["seq", "key", "ts", "_id"])
    l_all = jobs.load_likes(spark, landing_dir, columns=["seq", "key", "ts", "score"])
    if arrived is not None:
        v_all, l_all = v_all.where(arrived[0]), l_all.where(arrived[1])
    upsert_mean_scores(v_all, l_all, table_path, band_s)
    return read_mean_scores(spark, table_path)


def upsert_mean_scores(v_all: DataFrame, l_all: DataFrame, table_path: str, band_s: float = JOIN_BAND_S) -> None:
    """Add the uncounted pairs of valid views and likes; writes only buckets of movies that have some."""
    spark = v_all.sparkSession
    new_v, new_l = seen.unseen(v_all, table_path, "seen_views").persist(), seen.unseen(l_all, table_path, "seen_likes").persist()
    bounds = new_v.select("ts").unionByName(new_l.select("ts")).agg(F.min("ts"), F.max("ts")).first()
    if bounds[0] is None:
        return
    band = timedelta(seconds=band_s)
    near = F.col("ts").between(F.lit(bounds[0] - band), F.lit(bounds[1] + band))
    old_v = seen.already_seen(v_all.where(near), table_path, "seen_views")
    new = _added_scores(
        [ratings.near_scores(new_v, l_all.where(near), band_s), ratings.near_scores(old_v, new_l, band_s)]
    )
    touched = store.read(spark, table_path, SCORE_SCHEMA).join(new.select("bucket").distinct(), "bucket", "left_semi")
    writes = {
        store.ROWS: store.Write(view_store.laid_out(_added_scores([new, touched]), ["bucket"]), ["bucket"]),
        "seen_views": seen.also(new_v, table_path, "seen_views"),
        "seen_likes": seen.also(new_l, table_path, "seen_likes"),
    }
    store.commit(spark, table_path, writes)
    new_v.unpersist()
    new_l.unpersist()


def seed_mean_scores(
    spark: SparkSession, landing_dir: str, table_path: str, view_through: int, like_through: int
) -> DataFrame:
    """Publish the score table over pairs of views and likes up to the given seqs."""
    through = (F.col("seq") <= F.lit(view_through), F.col("seq") <= F.lit(like_through))
    return merge_mean_scores(spark, landing_dir, table_path, arrived=through)


# --- arrival batches ------------------------------------------------------------------------


def seq_batches(raw: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the seq range into ``batches`` consecutive [lo, hi] ranges."""
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return []
    step = max(1, (hi - lo + batches) // batches)
    return [(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]


def materialize_keyed(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, batches: int = 4
) -> DataFrame:
    """Process the views topic in arrival batches, upserting the stored
    all-time table after each; returns the final table."""
    root = store.job_root(spark, landing_dir, store_root)
    path = f"{root}/materialized_view_totals"
    raw = landed.read_view_records(spark, landing_dir)
    for lo, hi in seq_batches(raw, batches):
        upsert_view_totals(raw.where(F.col("seq").between(lo, hi)), path)
    return read_totals(spark, path)


def materialize_windowed(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, batches: int = 4
) -> DataFrame:
    """Process the views topic in arrival batches, upserting the changed
    60 s and 300 s windows after each; returns the final windowed table.

    A second run finds every record counted and changes nothing."""
    root = store.job_root(spark, landing_dir, store_root)
    path = f"{root}/materialized_view_windows"
    raw = landed.read_view_records(spark, landing_dir)
    for lo, hi in seq_batches(raw, batches):
        upsert_windows(raw.where(F.col("seq").between(lo, hi)), path)
    return view_store.read_windows(spark, path).select(*view_store.WINDOW_STORE_COLUMNS)


# --- the four stores together -----------------------------------------------------------------


def merge_stores(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> None:
    """Bring the view, window and score stores up to date with what has landed."""
    root = f"{store.job_root(spark, landing_dir, store_root)}/merged"
    merge_view_totals(spark, landing_dir, f"{root}/storeMovieName")
    raw = landed.read_view_records(spark, landing_dir)
    for name, size in WINDOW_STORES.items():
        upsert_windows(raw, f"{root}/{name}", (size,))
    merge_mean_scores(spark, landing_dir, f"{root}/movieMeanScoreStore")


def compact_stores(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Leave one row per key in the stores that ``merge_stores`` keeps, delete what this
    session has replaced in them, and report what they hold.

    Merges leave one row per movie, but keep equal windows in a row as one; those are
    written out. Returns, per store, its rows and the views (or pairs) they count."""
    root = f"{store.job_root(spark, landing_dir, store_root)}/merged"
    held = {"storeMovieName": (view_store.TOTALS_SCHEMA, "view_count"), "movieMeanScoreStore": (SCORE_SCHEMA, "pair_count")}
    held |= dict.fromkeys(WINDOW_STORES, (view_store.WINDOW_SCHEMA, "view_count"))
    parts = []
    for name, (schema, count) in held.items():
        if name in WINDOW_STORES:
            view_store.write_out_windows(spark, f"{root}/{name}")
        store.clean_up(spark, f"{root}/{name}")
        counted = F.coalesce(F.sum(count), F.lit(0)).alias("counted")
        rows = store.read(spark, f"{root}/{name}", schema)
        parts.append(rows.agg(F.count(F.lit(1)).alias("current_rows"), counted).select(F.lit(name).alias("store"), "*"))
    return reduce(DataFrame.unionByName, parts)


# --- positions --------------------------------------------------------------------------------


POSITION_SCHEMA = "topic_partition BIGINT, through_seq BIGINT"


def ingest_from_offset(
    spark: SparkSession, landing_dir: str, position_path: str, store_root: str | None = None
) -> DataFrame:
    """Views after the saved positions. A topic partition without one starts at its end, so
    on the first start the backlog is skipped.

    ``seq`` holds the topic partition in its high bits (``sources.kafka``), and each
    partition has a position of its own, the highest seq seen. They are saved only after
    the typed rows are written, so a failed run is simply repeated."""
    root = store.job_root(spark, landing_dir, store_root)
    part = F.shiftright("seq", kafka.OFFSET_BITS).alias("topic_partition")
    raw = landed.read_view_records(spark, landing_dir)
    saved = store.read(spark, position_path, POSITION_SCHEMA)
    # A topic has few partitions, so their positions fit into the filter of the scan.
    positions = {r["topic_partition"]: r["through_seq"] for r in saved.collect()}
    after = [(part == F.lit(p)) & (F.col("seq") > F.lit(through)) for p, through in positions.items()]
    written = store.replace(decode.valid_views(raw.where(reduce(Column.__or__, after, F.lit(False)))), f"{root}/ingested_views")
    ends = raw.groupBy(part).agg(F.max("seq").alias("through_seq"))
    highest = ends.unionByName(saved).groupBy("topic_partition").agg(F.max("through_seq").alias("through_seq"))
    store.replace(highest, position_path)
    return written


def save_position(spark: SparkSession, position_path: str, through_seq: int) -> None:
    """Saves the position of the topic partition that ``through_seq`` belongs to."""
    row = [(through_seq >> kafka.OFFSET_BITS, through_seq)]
    store.replace(spark.createDataFrame(row, POSITION_SCHEMA), position_path)
