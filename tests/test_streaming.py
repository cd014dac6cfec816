"""Streams equal batch results, also across several batches and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from comparison import assert_same_rows
from marquee.plans import backfill, jobs, store, view_store
from marquee.sources import landed
from marquee.streaming import stores
from test_stored_tables import land, view


def _split_landing(spark, source: str, parts: int = 3) -> str:
    out = tempfile.mkdtemp(prefix="marquee-landing-")
    for table in ("view_records", "like_records"):
        raw = landed.read_landed(spark, source, table, "seq BIGINT, key STRING, ts TIMESTAMP, value STRING")
        lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
        step = (hi - lo) // parts + 1
        for i in range(parts):
            part = raw.where(F.col("seq").between(lo + i * step, lo + (i + 1) * step - 1))
            part.coalesce(1).write.parquet(f"{out}/{table}.parquet/part={i}")
    return out


def test_view_totals_stream_equals_batch_across_restarts(spark, sf0001):
    landing = _split_landing(spark, sf0001)
    root = tempfile.mkdtemp(prefix="marquee-live-")
    source = f"{landing}/view_records.parquet"
    early = tempfile.mkdtemp(prefix="marquee-landing-")
    # One part has landed when the first run stops; the restart picks up the others.
    for parts in ((2,), (0, 1)):
        for i in parts:
            spark.read.parquet(f"{source}/part={i}").write.parquet(f"{early}/view_records.parquet/part={i}")
        stores.run_view_totals(landed.stream_landed(spark, early, "view_records", max_files_per_trigger=1), root)
        seen = stores.read_totals(spark, f"{root}/view_totals").groupBy().sum("view_count").first()[0]
        assert seen == jobs.view_totals(spark, early).groupBy().sum("view_count").first()[0]
    got = stores.read_totals(spark, f"{root}/view_totals")
    expected = jobs.view_totals(spark, sf0001)
    assert_same_rows(got.toPandas(), expected.toPandas())
    # Replaying a batch that is already committed changes nothing.
    from marquee.plans.view_store import upsert_view_totals

    upsert_view_totals(landed.read_view_records(spark, sf0001), f"{root}/view_totals")
    assert_same_rows(stores.read_totals(spark, f"{root}/view_totals").toPandas(), expected.toPandas())


def test_every_update_stays_listed(spark):
    landing = tempfile.mkdtemp(prefix="marquee-landing-")
    expected = []
    # Made-up views of two movies.
    for batch, (movie, count) in enumerate([(1, 1), (1, 2), (2, 1)]):
        land(spark, landing, "view_records", batch, [view(batch, movie=movie)])
        updates = stores.stream_count_updates(spark, landing, f"{landing}/store")
        expected.append((batch, movie, count))
        assert sorted((r["batch_id"], r["_id"], r["view_count"]) for r in updates.collect()) == expected


def test_window_and_pair_streams_equal_batch(spark, sf0001):
    landing = _split_landing(spark, sf0001)
    root = tempfile.mkdtemp(prefix="marquee-live-")
    def src(table):
        return landed.stream_landed(spark, landing, table, max_files_per_trigger=1)

    stores.run_view_windows(src("view_records"), root, 60, 10**7)
    got = stores.read_windows(spark, f"{root}/window_store_60s").select(*jobs.windows.WINDOW_COLUMNS)
    assert_same_rows(got.toPandas(), jobs.hopping_views_1m(spark, sf0001).toPandas())
    stores.run_pairs(src("view_records"), src("like_records"), root, 10**7)
    stores.run_scores(spark, root)
    assert_same_rows(stores.read_pairs(spark, root).toPandas(), jobs.join_views_likes(spark, sf0001).toPandas())
    assert_same_rows(stores.read_scores(spark, root).toPandas(), jobs.mean_score(spark, sf0001).toPandas())


def test_state_is_on_disk_and_used_once_per_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="marquee-live-")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = stores.run_view_windows(landed.stream_landed(spark, sf0001, "view_records"), root, 60, 86_340)
    states = [state for batch in query.recentProgress for state in batch["stateOperators"]]
    assert any(name.startswith("rocksdb") for state in states for name in state["customMetrics"])
    assert all(state["numStateStoreInstances"] == state["numShufflePartitions"] for state in states)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_merges_equal_full_recompute(spark, sf001):
    table = tempfile.mkdtemp(prefix="marquee-merge-") + "/totals"
    raw = landed.read_view_records(spark, sf001)
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    split = lo + (hi - lo) // 3
    backfill.seed_view_totals(spark, sf001, table, split)
    merged = backfill.merge_view_totals(spark, sf001, table)
    assert_same_rows(merged.toPandas(), jobs.view_totals(spark, sf001).toPandas())

    scores = tempfile.mkdtemp(prefix="marquee-merge-") + "/scores"
    likes = landed.read_like_records(spark, sf001)
    l_lo, l_hi = likes.agg(F.min("seq"), F.max("seq")).first()
    pl = l_lo + 2 * (l_hi - l_lo) // 3
    backfill.seed_mean_scores(spark, sf001, scores, split, pl)
    for _ in range(2):  # the second merge finds nothing new
        merged_scores = backfill.merge_mean_scores(spark, sf001, scores)
        assert_same_rows(merged_scores.toPandas(), jobs.mean_score(spark, sf001).toPandas(), rel=1e-9)


def test_late_views_amend_open_windows_only(spark, monkeypatch):
    # Made-up views in six arrival batches: a replay of an earlier record,
    # late views whose windows are all open, partly closed or all closed,
    # and a view behind the watermark after the clock jumps ahead.
    import json
    from datetime import datetime, timedelta, timezone

    from marquee.schemas import RAW_TOPIC_SCHEMA
    from marquee.sources import decode

    epoch = datetime(2024, 1, 1, tzinfo=timezone.utc)

    def rec(seq, ms, movie, cat="full", title=None):
        payload = json.dumps({"_id": movie, "title": title or f"m{movie}", "view_category": cat})
        return (seq, str(movie), epoch + timedelta(milliseconds=ms), payload)

    batches = [
        [rec(1, 1_000, 1), rec(2, 5_500, 1, "half"), rec(3, 7_000, 2)],
        [rec(4, 40_000, 1, "start_only"), rec(5, 42_250, 2, "half", "m2b"), rec(2, 5_500, 1, "half")],
        [rec(6, 20_000, 1, "full", "late"), rec(7, 2_000, 2), rec(8, 41_000, 1, "FULL")],
        [rec(9, 100_000, 1)],
        [rec(10, 12_000, 1, "half", "partly"), rec(11, 5_000, 2), rec(12, 43_000, 2)],
        [rec(13, 60_000, 2), rec(14, 99_500, 1, "start_only")],
    ]
    landing = tempfile.mkdtemp(prefix="marquee-late-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_TOPIC_SCHEMA).coalesce(1).write.parquet(f"{landing}/view_records.parquet/part={i}")
    size, lateness = 10, 25

    root = tempfile.mkdtemp(prefix="marquee-live-")
    src = landed.stream_landed(spark, landing, "view_records", max_files_per_trigger=1)
    ids = []
    update = stores.update_windows
    monkeypatch.setattr(stores, "update_windows", lambda batch, i, *args: (ids.append(i) if batch.count() else None, update(batch, i, *args)))
    stores.run_view_windows(src, root, size, lateness)
    path = f"{root}/window_store_{size}s"
    got = stores.read_windows(spark, path).select(*jobs.windows.WINDOW_COLUMNS)

    # Brute force: replays count once; a view counts in each of its windows
    # whose end is after the watermark Spark applies to late rows in its
    # batch, the clock of the batches before the previous one minus the
    # lateness (milliseconds).
    assert len(ids) == len(batches)
    cats = ("start_only", "half", "full")
    cells, seen = {}, set()
    for k, rows in enumerate(batches):
        earlier = [int(r[2].timestamp() * 1000) for j, b in enumerate(batches) if ids[j] < ids[k] - 1 for r in b]
        watermark_ms = max(earlier) - lateness * 1000 if earlier else None
        for seq, _, ts, payload in rows:
            if seq in seen:
                continue
            seen.add(seq)
            view = json.loads(payload)
            sec = int(ts.timestamp() // 1)
            for w in range(sec - size + 1, sec + 1):
                if watermark_ms is not None and (w + size) * 1000 <= watermark_ms:
                    continue
                cell = cells.setdefault((view["_id"], w), [0, 0, 0, -1, None])
                for i, c in enumerate(cats):
                    cell[i] += int(view["view_category"] == c)
                if seq > cell[3]:
                    cell[3], cell[4] = seq, view["title"]
    expected = [
        (m, datetime.fromtimestamp(w, timezone.utc), datetime.fromtimestamp(w + size, timezone.utc),
         c[4], c[0] + c[1] + c[2], c[0], c[1], c[2])
        for (m, w), c in cells.items()
    ]
    exp = spark.createDataFrame(expected, got.schema)
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_boards_follow_new_likes_without_a_restart(spark):
    from test_stored_tables import land, like, view

    folder = tempfile.mkdtemp(prefix="marquee-landing-")
    root = f"{folder}/live"
    land(spark, folder, "view_records", 0, [view(1), view(2, movie=2)])
    land(spark, folder, "like_records", 0, [like(1, 0, "1", 3.0)])
    running = stores.start_boards(spark, folder, root, every_s=1)
    try:
        for query in running[:-1]:
            query.processAllAvailable()
        land(spark, folder, "like_records", 1, [like(2, 0, "2", 5.0)])
        for query in running[:-1]:
            query.processAllAvailable()
        best = _board_after(spark, root, rows=2)
    finally:
        for query in running:
            query.stop()
    assert best == [("m2", 5.0), ("m1", 3.0)]


def _board_after(spark, root: str, rows: int, seconds: int = 60):
    """The stored best-score board once the boards' own clock has filled ``rows`` ranks."""
    import time

    board = []
    for _ in range(seconds):
        schema = "target STRING, rank INT, name STRING, value DOUBLE"
        stored = store.read(spark, f"{root}/leaderboards", schema)
        board = stored.where("target = 'leaderboardBestScore'").orderBy("rank").select("name", "value").collect()
        if len(board) == rows:
            break
        time.sleep(1)
    return [tuple(r) for r in board]


def test_stored_windows_outwait_other_streams_and_spread_by_size(spark, sf0001, tmp_path, monkeypatch):
    used = []
    merge = view_store.replace_seconds

    def watched(fresh, *args):
        used.append([fresh.sparkSession.conf.get(f"spark.sql.{c}") for c in ("broadcastTimeout", "adaptive.enabled")])
        merge(fresh, *args)

    monkeypatch.setattr(view_store, "replace_seconds", watched)
    spark.newSession().createDataFrame([], "n INT")  # makes another session the active one
    assert stores.stream_late_views(spark, sf0001, store_root=f"{tmp_path}/store").count() > 0
    spark.createDataFrame([], "n INT")
    assert used and all(u == ["7d", "true"] for u in used)
