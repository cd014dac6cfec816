"""Stored tables write only what changed, can be compacted, and take repaired records."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import timedelta

import pytest
from comparison import assert_same_rows
from marquee.functions.timeutil import to_utc
from marquee.plans import backfill, jobs, store, view_store
from marquee.schemas import RAW_TOPIC_SCHEMA
from test_stored_tables import START, land, like, view


@pytest.fixture
def landing(spark):
    """A landing folder with made-up views and likes of three movies."""
    folder = tempfile.mkdtemp(prefix="marquee-landing-")
    land(spark, folder, "view_records", 0, [view(s, s * 900, s % 3) for s in range(20)])
    land(spark, folder, "like_records", 0, [like(s, s * 2_000, str(s % 3)) for s in range(9)])
    return folder


def test_a_batch_writes_only_the_buckets_it_changes(spark):
    path = tempfile.mkdtemp(prefix="marquee-store-") + "/totals"
    merge = lambda *rows: view_store.upsert_view_totals(spark.createDataFrame(list(rows), RAW_TOPIC_SCHEMA), path)
    merge(view(1), view(2, movie=2))
    before = store._current(spark, path)[1]["rows"]
    merge(view(3, movie=2))
    after = store._current(spark, path)[1]["rows"]
    assert len(before) == 2 and len(set(before.values()) & set(after.values())) == 1
    assert [(r["_id"], r["view_count"]) for r in view_store.read_movie(spark, path, 2).collect()] == [(2, 2)]


def test_a_failed_write_leaves_no_trace(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="marquee-store-") + "/totals"
    first, second = (spark.createDataFrame([view(s)], RAW_TOPIC_SCHEMA) for s in (1, 2))
    view_store.upsert_view_totals(first, path)
    with monkeypatch.context() as broken:
        broken.setattr(store, "_mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            view_store.upsert_view_totals(second, path)
    assert view_store.read_totals(spark, path).first()["view_count"] == 1
    for _ in range(2):  # the retried batch counts once
        view_store.upsert_view_totals(second, path)
        assert view_store.read_totals(spark, path).first()["view_count"] == 2


def test_a_batch_costs_the_same_after_many_others(spark):
    path = tempfile.mkdtemp(prefix="marquee-store-") + "/t"
    for i in range(40):
        store.commit(spark, path, {store.ROWS: store.Write(spark.range(1), expired=[str(i)])})
    files = lambda folder: [f for f in os.listdir(folder) if not f.startswith(".")]
    assert len(files(f"{path}/_commits")) <= store.KEPT_WRITES + 1
    assert len(files(f"{path}/rows")) <= store.KEPT_WRITES + 1


def test_a_late_batch_keeps_the_title_of_the_highest_position(spark):
    path = tempfile.mkdtemp(prefix="marquee-store-")
    old, new = ((s, "1", START, json.dumps({"_id": 1, "title": t, "view_category": "full"})) for s, t in ((1, "old"), (2, "new")))
    for row in [new, old]:
        raw = spark.createDataFrame([row], RAW_TOPIC_SCHEMA)
        view_store.upsert_view_totals(raw, f"{path}/totals")
        view_store.upsert_windows(raw, f"{path}/windows", (60,))
    assert [(r["title"], r["view_count"]) for r in view_store.read_totals(spark, f"{path}/totals").collect()] == [("new", 2)]
    windows = view_store.read_windows(spark, f"{path}/windows").select("title", "view_count")
    assert windows.count() == 60 and windows.distinct().collect() == [("new", 2)]


def test_compaction_changes_no_row_and_merges_carry_on(spark, landing):
    root = f"{landing}/store"
    merged = f"{store.job_root(spark, landing, root)}/merged"
    backfill.merge_stores(spark, landing, root)
    land(spark, landing, "view_records", 1, [view(s, s * 900, s % 3) for s in range(15, 30)])
    backfill.merge_stores(spark, landing, root)
    first = backfill.compact_stores(spark, landing, root).toPandas()
    counted = dict(zip(first["store"], first["counted"]))
    assert counted["viewLastMinuteStore"] == 60 * 30 and counted["viewLast5MinutesStore"] == 300 * 30
    assert dict(zip(first["store"], first["current_rows"]))["storeMovieName"] == 3
    assert_same_rows(backfill.compact_stores(spark, landing, root).toPandas(), first)
    land(spark, landing, "view_records", 2, [view(s, s * 900, s % 3) for s in range(25, 35)])
    backfill.merge_stores(spark, landing, root)
    assert_same_rows(view_store.read_totals(spark, f"{merged}/storeMovieName").toPandas(), jobs.view_totals(spark, landing).toPandas())
    scores = backfill.read_mean_scores(spark, f"{merged}/movieMeanScoreStore")
    assert_same_rows(scores.toPandas(), jobs.mean_score(spark, landing).toPandas())


def test_folders_of_other_sessions_stay(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="marquee-store-") + "/t"
    store.replace(spark.range(1), path)
    old = store._current(spark, path)[1]["rows"][""]
    monkeypatch.setattr(store, "_written_here", set())
    store.replace(spark.range(2), path)
    store.clean_up(spark, path)
    assert spark.read.parquet(f"{path}/{old}").count() == 1


def test_range_backfill_replaces_only_its_windows(spark, landing):
    root = f"{landing}/store"
    path = f"{store.job_root(spark, landing, root)}/view_windows"
    all_windows = jobs.hopping_views_1m(spark, landing)
    # A stored table with a wrong count everywhere, and a window that no view supports.
    wrong = all_windows.withColumns({"view_count": all_windows["view_count"] + 100})
    stray = wrong.limit(1).selectExpr("77L AS _id", *[c for c in wrong.columns if c != "_id"]).withColumn("window_start", jobs.F.lit(START))
    store.replace(view_store.tagged(wrong.unionByName(stray), 60), path, view_store.WINDOW_PARTITIONS)
    start, end = to_utc(START), to_utc(START) + timedelta(seconds=10)
    inside = (jobs.F.col("window_start") >= jobs.F.lit(start)) & (jobs.F.col("window_start") < jobs.F.lit(end))
    for _ in range(2):
        got = backfill.backfill_window_range(spark, landing, start, end, 60, root)
        assert_same_rows(got.toPandas(), all_windows.where(inside).toPandas())
    stored = view_store.read_windows(spark, path).select(*all_windows.columns)
    assert_same_rows(stored.where(~inside).toPandas(), wrong.where(~inside).toPandas())


def test_range_reads_filter_the_scan(spark, landing):
    v = jobs.load_window_views(spark, landing, START, START + timedelta(seconds=5), 60)
    plan = v._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
