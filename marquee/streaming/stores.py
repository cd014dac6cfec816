"""The stream application: view stores and rating store as Structured Streaming.

Queries read the landed topics as file streams (``sources.landed``) or Kafka
(``sources.kafka``); the transformations are the batch operators.

* **All-time table** -- ``foreachBatch`` merges each micro-batch into the stored
  per-movie table (``plans.view_store.upsert_view_totals``) and adds the changed
  rows to a log of updates. Replays and retried batches are dropped by the
  stored record bitmaps. Late records always count.
* **Window tables** -- Spark keeps per-movie, per-second totals as state
  (a one-second ``window()``, so no view is expanded into its many hopping
  windows), in update mode. Each batch recomputes just the windows holding a
  changed second (``view_store.replace_seconds``) and drops the stored seconds that
  no open window reaches, so a batch reads as much after a year as on the first
  day. Windows whose end is at or before the watermark that Spark applies to late
  rows are closed: late views amend open windows only. Replays are collapsed
  with ``dropDuplicatesWithinWatermark``.
* **Pairs** -- a stream-stream inner join with watermarks on both sides and
  the 5 s band, appended to a parquet pair table by the file sink (exactly
  once through its commit log). A second query reads the pair table as a
  stream and keeps the score sums: Spark does not allow an aggregation after
  a stream-stream join in the same query.
* **Quarantine** -- rejected records are logged per batch; readers keep one
  row per (topic, seq), so replays and reprocessing never duplicate a row.

Every query keeps its checkpoint under ``<store>/_checkpoints/<name>``; a
restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.categories import category_flags
from marquee.operators import leaderboards, ratings
from marquee.plans import backfill, store, view_store
from marquee.plans.view_store import read_totals, upsert_view_totals
from marquee.schemas import (
    CATEGORIES,
    JOIN_BAND_S,
    LATENESS_1M_S,
    LATENESS_5M_S,
    LIKE_RECORDS,
    LIKES_TOPIC,
    LONG_WINDOW_S,
    SHORT_WINDOW_S,
    VIEW_RECORDS,
    VIEWS_TOPIC,
)
from marquee.sources import decode, landed

QUARANTINE_SCHEMA = "topic STRING, seq BIGINT, value STRING, reason STRING"
CLOCK_SCHEMA = "batch_id BIGINT, max_us BIGINT"
# The dashboard polls its boards this often.
REFRESH_S = 5
# What a stream remembers lies on the executors' disks, with a bounded part of it in memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Streams share the executors, so a small table to be broadcast may wait long for its turn.
PATIENCE = {"spark.sql.broadcastTimeout": "7d"}
# Spark turns this off where a stream has state. A batch that was written out has none, and
# what it is merged into should be spread over tasks by its size.
BY_SIZE = {"spark.sql.adaptive.enabled": "true"}


def _live_root(spark: SparkSession, landing_dir: str, store_root: str | None) -> str:
    """Streaming stores live apart from batch backfills of the same source."""
    return f"{store.job_root(spark, landing_dir, store_root)}/live"


def _run(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    """Start a query of this session; with the default trigger, process what is available and stop.

    The active session may be another: each stream has its own, which its batches make active."""
    with store.settings(spark, STATE_STORE | PATIENCE):
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or "availableNow" in trigger:
        query.awaitTermination()
    return query


def _written_once(batch: DataFrame, path: str) -> DataFrame:
    """A micro-batch read back from the file system, where it replaces the one before.

    Spark does not find a cached micro-batch in a plan that uses it twice, and works it
    out again from the source and the stream's state for each use."""
    written = store.replace(batch, f"{path}_batch")
    store.clean_up(batch.sparkSession, f"{path}_batch")
    return written


def _source(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    return landed.stream_landed(spark, landing_dir, table, max_files_per_trigger=files_per_batch)


# --- views -------------------------------------------------------------------------


def run_view_totals(
    raw_views: DataFrame, root: str, name: str = "view_totals", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the all-time table and the views quarantine."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _written_once(batch, f"{root}/{name}")
        store.append(decode.rejected(decode.decode_views(batch), VIEWS_TOPIC), f"{root}/quarantine")
        upsert_view_totals(batch, f"{root}/{name}", f"{root}/{name}_updates", batch_id)

    writer = raw_views.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", f"{root}/_checkpoints/{name}"
    )
    return _run(raw_views.sparkSession, writer, trigger)


def second_counts(valid: DataFrame, size_s: int, lateness_s: int) -> DataFrame:
    """Streaming per-movie, per-second totals: counts, last seq and its title,
    and the latest event time (the clock of the window tables).

    A second stays in state until every ``size_s`` window holding it is
    closed, so the watermark delay is the lateness plus ``size_s``: a late
    view is dropped (by the replay collapse or the aggregation) only when
    none of its windows is still open.
    """
    flags = category_flags("view_category")
    delay = lateness_s + size_s
    deduped = valid.withWatermark("ts", f"{delay} seconds").dropDuplicatesWithinWatermark(["seq"])
    agg = deduped.groupBy("_id", F.window("ts", "1 second").alias("w")).agg(
        F.max("seq").alias("last_seq"),
        F.max_by("title", "seq").alias("title"),
        F.max("ts").alias("max_ts"),
        *[F.sum(flags[c]).cast("bigint").alias(c) for c in CATEGORIES],
    )
    return agg.select("_id", F.unix_seconds(F.col("w.start")).alias("sec"), "last_seq", "title", "max_ts", *CATEGORIES)


def first_open_start(clock_us: int, size_s: int, lateness_s: int) -> int:
    """Earliest window start whose window is still open at the watermark
    ``clock - lateness`` (milliseconds, as Spark keeps it): a window is
    closed once its end is at or before the watermark."""
    watermark_ms = clock_us // 1000 - lateness_s * 1000
    return (watermark_ms - size_s * 1000) // 1000 + 1


def update_windows(batch: DataFrame, batch_id: int, path: str, size_s: int, lateness_s: int) -> None:
    """Merge one micro-batch of changed per-second totals into the window table.

    As in Spark's own stateful operators, a window is closed to late rows once its end is
    at or before the watermark of the previous batch: the latest event time of the batches
    before that one, minus the lateness. The store keeps that clock for its last batches."""
    spark = batch.sparkSession
    batch = _written_once(batch, path)
    earlier = [r for r in store.read(spark, path, CLOCK_SCHEMA, "clock").collect() if r["batch_id"] < batch_id]
    late_clock = max((r["max_us"] for r in earlier if r["batch_id"] < batch_id - 1), default=None)
    lo = None if late_clock is None else first_open_start(late_clock, size_s, lateness_s)
    newest = batch.agg(F.max(F.unix_micros("max_ts"))).first()[0]
    if newest is not None:
        now = max([newest, *[r["max_us"] for r in earlier]])
        kept = sorted(earlier, key=lambda r: r["batch_id"])[-2:]
        clock = spark.createDataFrame([*map(tuple, kept), (batch_id, now)], CLOCK_SCHEMA)
        with store.settings(spark, BY_SIZE):
            view_store.replace_seconds(batch, path, size_s, {"clock": store.Write(clock)}, lo)


def run_view_windows(
    raw_views: DataFrame,
    root: str,
    size_s: int,
    lateness_s: int,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the windowed table of one size under ``<root>/<name>``."""
    name = name or f"window_store_{size_s}s"
    path = f"{root}/{name}"
    valid = decode.valid_views(raw_views, columns=["seq", "ts", "_id", "title", "view_category"], dedupe=False)
    seconds = second_counts(valid, size_s, lateness_s)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        update_windows(batch, batch_id, path, size_s, lateness_s)

    writer = (
        seconds.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
    )
    return _run(raw_views.sparkSession, writer, trigger)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The stored row per movie and window start; no rows before the first batch."""
    return view_store.read_windows(spark, path).drop("window_size_s", "window_date", "window_hour")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """One row per rejected (topic, seq) of a stored quarantine."""
    return store.read_log(spark, path, QUARANTINE_SCHEMA)


def stream_view_stores(
    spark: SparkSession,
    landing_dir: str,
    store_root: str | None = None,
    lateness_1m_s: int = LATENESS_1M_S,
    lateness_5m_s: int = LATENESS_5M_S,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The view half of the stream application; returns the all-time table."""
    root = _live_root(spark, landing_dir, store_root)
    run_view_totals(_source(spark, landing_dir, VIEW_RECORDS, files_per_batch), root)
    run_view_windows(_source(spark, landing_dir, VIEW_RECORDS, files_per_batch), root, SHORT_WINDOW_S, lateness_1m_s)
    run_view_windows(_source(spark, landing_dir, VIEW_RECORDS, files_per_batch), root, LONG_WINDOW_S, lateness_5m_s)
    return read_totals(spark, f"{root}/view_totals")


def stream_view_totals(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the all-time table over the views stream; returns the stored table."""
    root = _live_root(spark, landing_dir, store_root)
    run_view_totals(_source(spark, landing_dir, VIEW_RECORDS, None), root)
    return read_totals(spark, f"{root}/view_totals")


def stream_count_updates(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Every emitted update: batch_id and the movie's new all-time counts."""
    root = _live_root(spark, landing_dir, store_root)
    run_view_totals(_source(spark, landing_dir, VIEW_RECORDS, None), root)
    return read_updates(spark, f"{root}/view_totals_updates")


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """The log of updates, each once also where a batch was retried."""
    return store.read_log(spark, path, view_store.UPDATES_SCHEMA)


def stream_hopping_views_1m(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, lateness_s: int = LATENESS_1M_S
) -> DataFrame:
    """Run the 60 s window store over the views stream; returns the stored windows."""
    root = _live_root(spark, landing_dir, store_root)
    run_view_windows(_source(spark, landing_dir, VIEW_RECORDS, None), root, SHORT_WINDOW_S, lateness_s)
    return read_windows(spark, f"{root}/window_store_{SHORT_WINDOW_S}s")


def stream_hopping_views_5m(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, lateness_s: int = LATENESS_5M_S
) -> DataFrame:
    """Run the 300 s window store over the views stream; returns the stored windows."""
    root = _live_root(spark, landing_dir, store_root)
    run_view_windows(_source(spark, landing_dir, VIEW_RECORDS, None), root, LONG_WINDOW_S, lateness_s)
    return read_windows(spark, f"{root}/window_store_{LONG_WINDOW_S}s")


def stream_late_views(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, lateness_s: int = 60
) -> DataFrame:
    """60 s windows with a short lateness: late views amend open windows only."""
    root = _live_root(spark, landing_dir, store_root)
    name = f"late_window_store_{lateness_s}s"
    run_view_windows(_source(spark, landing_dir, VIEW_RECORDS, None), root, SHORT_WINDOW_S, lateness_s, name)
    return read_windows(spark, f"{root}/{name}")


# --- validation ------------------------------------------------------------------


def run_validation(
    raw: DataFrame, topic: str, root: str, strict: bool = False, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Log the topic's rejects to the quarantine and pass valid typed rows on
    to ``<store>/typed_<topic>`` (file sink, exactly once)."""
    decoded = decode.decode_views(raw) if topic == VIEWS_TOPIC else decode.decode_likes(raw)
    if strict:
        decoded = decode.strict(decoded, topic)

    def per_batch(batch: DataFrame, _batch_id: int) -> None:
        rejects = batch.where(F.col("reason").isNotNull()).select(
            F.lit(topic).alias("topic"), "seq", "value", "reason"
        )
        store.append(rejects.distinct(), f"{root}/quarantine_{topic}")

    quarantine = _run(
        raw.sparkSession,
        decoded.writeStream.foreachBatch(per_batch).option(
            "checkpointLocation", f"{root}/_checkpoints/quarantine_{topic}"
        ),
        trigger,
    )
    valid = decoded.where(F.col("reason").isNull()).drop("value", "reason")
    typed = _run(
        raw.sparkSession,
        valid.writeStream.format("parquet")
        .option("path", f"{root}/typed_{topic}")
        .option("checkpointLocation", f"{root}/_checkpoints/typed_{topic}"),
        trigger,
    )
    return [quarantine, typed]


def read_typed(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The valid records passed on so far, each once: replays are copies in every column."""
    kind = "title STRING, view_category STRING" if topic == VIEWS_TOPIC else "score DOUBLE"
    return spark.read.schema(f"seq BIGINT, key STRING, ts TIMESTAMP, _id BIGINT, {kind}").parquet(f"{root}/typed_{topic}").distinct()


def stream_validate_records(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate both topics as streams; returns the quarantine."""
    root = _live_root(spark, landing_dir, store_root)
    run_validation(_source(spark, landing_dir, VIEW_RECORDS, None), VIEWS_TOPIC, root, strict)
    run_validation(_source(spark, landing_dir, LIKE_RECORDS, None), LIKES_TOPIC, root, strict)
    views, likes = (read_quarantine(spark, f"{root}/quarantine_{topic}") for topic in (VIEWS_TOPIC, LIKES_TOPIC))
    return views.unionByName(likes)


# --- ratings ----------------------------------------------------------------------


def stream_pairs(raw_views: DataFrame, raw_likes: DataFrame, lateness_s: int, band_s: float = JOIN_BAND_S) -> DataFrame:
    """Streaming view-like pairs; state older than the lateness is dropped."""
    wm = f"{lateness_s} seconds"
    v = (
        decode.valid_views(raw_views, dedupe=False)
        .withWatermark("ts", wm)
        .dropDuplicatesWithinWatermark(["seq"])
        .select(
            F.col("seq").alias("view_seq"),
            F.col("key").alias("v_key"),
            F.col("ts").alias("v_ts"),
            "_id",
            "title",
            "view_category",
        )
    )
    lk = (
        decode.valid_likes(raw_likes, columns=["seq", "key", "ts", "score"], dedupe=False)
        .withWatermark("ts", wm)
        .dropDuplicatesWithinWatermark(["seq"])
        .select(F.col("seq").alias("like_seq"), F.col("key").alias("l_key"), F.col("ts").alias("l_ts"), "score")
    )
    band = F.expr(f"INTERVAL {int(band_s * 1_000_000)} MICROSECONDS")
    # As in the batch join: a view has one time bucket and a like up to two, so a
    # popular key's state is spread over many tasks.
    band_us = int(band_s * 1_000_000)
    bucket = lambda t: F.floor(t / F.lit(2 * band_us))
    at = F.unix_micros("l_ts")
    v = v.withColumn("v_bucket", bucket(F.unix_micros("v_ts")))
    lk = lk.withColumn("l_bucket", F.explode(F.array_distinct(F.array(bucket(at - band_us), bucket(at + band_us)))))
    cond = (
        (F.col("v_key") == F.col("l_key"))
        & (F.col("v_bucket") == F.col("l_bucket"))
        & (F.col("l_ts") >= F.col("v_ts") - band)
        & (F.col("l_ts") <= F.col("v_ts") + band)
    )
    joined = v.join(lk, cond, "inner")
    return joined.select("view_seq", "like_seq", F.col("v_key").alias("key"), "_id", "title", "view_category", "score")


def run_pairs(
    raw_views: DataFrame, raw_likes: DataFrame, root: str, lateness_s: int, trigger: dict | None = None
) -> StreamingQuery:
    """Append streaming view-like pairs to the pair table."""
    pairs = stream_pairs(raw_views, raw_likes, lateness_s)
    return _run(
        raw_views.sparkSession,
        pairs.writeStream.format("parquet")
        .option("path", f"{root}/bucketed_pairs")
        .option("checkpointLocation", f"{root}/_checkpoints/bucketed_pairs"),
        trigger,
    )


def run_scores(spark: SparkSession, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep score sums per movie from the pair table, read as a stream."""
    path = f"{root}/pair_scores"
    fs, pair_table = store.file_system(spark, f"{root}/bucketed_pairs")
    fs.mkdirs(pair_table)  # the stream may start before the first pair
    pairs = spark.readStream.schema(
        "view_seq BIGINT, like_seq BIGINT, key STRING, _id BIGINT, title STRING, view_category STRING, score DOUBLE"
    ).parquet(f"{root}/bucketed_pairs")
    sums = pairs.groupBy("_id").agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("pair_count"))
    scores = sums.withColumn("mean_score", F.col("score_sum") / F.col("pair_count"))

    def per_batch(batch: DataFrame, _batch_id: int) -> None:
        # The batch holds the whole new sums of changed movies.
        batch = _written_once(batch.withColumn("bucket", view_store.bucket_of(F.col("_id"))), path)
        spark = batch.sparkSession
        stored = store.read(spark, path, backfill.SCORE_SCHEMA)
        others = stored.join(batch.select("bucket").distinct(), "bucket", "left_semi").join(batch.select("_id"), "_id", "left_anti")
        rows = view_store.laid_out(others.unionByName(batch), ["bucket"])
        with store.settings(spark, BY_SIZE):
            store.commit(spark, path, {store.ROWS: store.Write(rows, ["bucket"])})

    return _run(
        spark,
        scores.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/pair_scores"),
        trigger,
    )


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """The stored score sums per movie, with the mean."""
    return backfill.read_mean_scores(spark, f"{root}/pair_scores")


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The stored view-like pairs."""
    return spark.read.parquet(f"{root}/bucketed_pairs").select(*ratings.PAIR_COLUMNS)


def stream_join_views_likes(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, lateness_s: int = LATENESS_1M_S
) -> DataFrame:
    """Run the streaming pair join; returns the stored pairs."""
    root = _live_root(spark, landing_dir, store_root)
    run_pairs(
        _source(spark, landing_dir, VIEW_RECORDS, None), _source(spark, landing_dir, LIKE_RECORDS, None), root, lateness_s
    )
    return read_pairs(spark, root)


def stream_rating_store(
    spark: SparkSession,
    landing_dir: str,
    store_root: str | None = None,
    lateness_s: int = LATENESS_1M_S,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The rating half of the stream application; returns the score table."""
    root = _live_root(spark, landing_dir, store_root)
    views = _source(spark, landing_dir, VIEW_RECORDS, files_per_batch)
    likes = _source(spark, landing_dir, LIKE_RECORDS, files_per_batch)
    run_validation(_source(spark, landing_dir, VIEW_RECORDS, files_per_batch), VIEWS_TOPIC, root)
    run_validation(_source(spark, landing_dir, LIKE_RECORDS, files_per_batch), LIKES_TOPIC, root)
    run_pairs(views, likes, root, lateness_s)
    run_scores(spark, root)
    return read_scores(spark, root)


def stream_mean_score(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the pair join and the score store; returns the scores."""
    root = _live_root(spark, landing_dir, store_root)
    run_pairs(
        _source(spark, landing_dir, VIEW_RECORDS, None), _source(spark, landing_dir, LIKE_RECORDS, None), root, LATENESS_1M_S
    )
    run_scores(spark, root)
    return read_scores(spark, root)


# --- leaderboards and the whole application --------------------------------------------


def refresh_boards(spark: SparkSession, root: str) -> DataFrame:
    """Rank the full current tables and replace the stored boards at once."""
    boards = leaderboards.boards(read_scores(spark, root), read_totals(spark, f"{root}/view_totals"))
    return store.replace(leaderboards.feed(boards), f"{root}/leaderboards")


def run_leaderboards(spark: SparkSession, root: str, every_s: int = REFRESH_S) -> StreamingQuery:
    """Refresh the stored boards every ``every_s`` seconds, whether views, likes or nothing came in."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    writer = clock.writeStream.foreachBatch(lambda batch, _id: refresh_boards(batch.sparkSession, root) and None)
    with store.settings(spark, PATIENCE):
        return writer.trigger(processingTime=f"{every_s} seconds").start()


def start_boards(
    spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None, every_s: int = REFRESH_S
) -> list[StreamingQuery]:
    """Start totals, pairs, scores and boards together; each runs until it is stopped."""
    trigger = {"processingTime": f"{every_s} seconds"}
    views, likes = (_source(spark, landing_dir, t, files_per_batch) for t in (VIEW_RECORDS, LIKE_RECORDS))
    return [
        run_view_totals(views, root, trigger=trigger),
        run_pairs(views, likes, root, LATENESS_1M_S, trigger),
        run_scores(spark, root, trigger),
        run_leaderboards(spark, root, every_s),
    ]


def start_application(
    spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None, every_s: int = REFRESH_S
) -> list[StreamingQuery]:
    """Start every store of both topics and the boards together."""
    trigger = {"processingTime": f"{every_s} seconds"}
    views, likes = (_source(spark, landing_dir, t, files_per_batch) for t in (VIEW_RECORDS, LIKE_RECORDS))
    return [
        *run_validation(views, VIEWS_TOPIC, root, trigger=trigger),
        *run_validation(likes, LIKES_TOPIC, root, trigger=trigger),
        run_view_windows(views, root, SHORT_WINDOW_S, LATENESS_1M_S, trigger=trigger),
        run_view_windows(views, root, LONG_WINDOW_S, LATENESS_5M_S, trigger=trigger),
        *start_boards(spark, landing_dir, root, files_per_batch, every_s),
    ]


def finish(spark: SparkSession, root: str, running: list[StreamingQuery]) -> DataFrame:
    """Let running stores take in all that has landed, stop them, and rank a last time.

    The last query is the boards' clock, which never runs out. The order matters:
    the scores read what the pairs wrote."""
    *stores, _clock = running
    try:
        for query in stores:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    return refresh_boards(spark, root)


def stream_leaderboards(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the running tables and their boards over all that has landed; returns the boards.

    A service calls ``start_boards`` and leaves it running."""
    root = _live_root(spark, landing_dir, store_root)
    return finish(spark, root, start_boards(spark, landing_dir, root, files_per_batch))


def stream_application(
    spark: SparkSession, landing_dir: str, store_root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the whole application over all that has landed; returns, per movie, its
    title and counts and its score over pairs (0 pairs and no mean without any).

    A service calls ``start_application`` and leaves it running."""
    root = _live_root(spark, landing_dir, store_root)
    finish(spark, root, start_application(spark, landing_dir, root, files_per_batch))
    movies = read_totals(spark, f"{root}/view_totals").join(read_scores(spark, root), "_id", "left")
    return movies.fillna(0, ["score_sum", "pair_count"])
