"""Stored tables count every record once, in any order of arrival."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta, timezone

from comparison import assert_same_rows
from marquee.functions.ids import movie_id_from_text
from marquee.operators import ratings
from marquee.plans import backfill, jobs, view_store
from marquee.schemas import RAW_TOPIC_SCHEMA
from marquee.sources import decode
from marquee.streaming import stores

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def view(seq, ms=0, movie=1, category="full"):
    """A made-up record of the views topic."""
    payload = json.dumps({"_id": movie, "title": f"m{movie}", "view_category": category})
    return seq, str(movie), START + timedelta(milliseconds=ms), payload


def like(seq, ms, key="1", score=4.0):
    return seq, key, START + timedelta(milliseconds=ms), json.dumps({"_id": 9, "score": score})


def land(spark, folder, table, name, rows):
    spark.createDataFrame(rows, RAW_TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{table}.parquet/part={name}")


def test_two_topic_partitions_over_two_batches(spark):
    high = 1 << 48  # the topic partition is in the high bits of seq
    batches = [[view(1), view(high + 1)], [view(2), view(high + 2), view(3), view(1)]]
    path = tempfile.mkdtemp(prefix="marquee-seen-") + "/totals"
    for batch in (0, 1, 1):
        view_store.upsert_view_totals(spark.createDataFrame(batches[batch], RAW_TOPIC_SCHEMA), path)
    assert view_store.read_totals(spark, path).first()["view_count"] == 5


def test_late_files_and_repeated_runs(spark):
    folder = tempfile.mkdtemp(prefix="marquee-landing-")
    land(spark, folder, "view_records", 0, [view(s, s * 900, s % 3) for s in range(50, 90)])
    root = f"{folder}/store"
    backfill.backfill_view_stores(spark, folder, root)
    first = backfill.materialize_windowed(spark, folder, root).toPandas()
    assert_same_rows(backfill.materialize_windowed(spark, folder, root).toPandas(), first)
    land(spark, folder, "view_records", 1, [view(s, s * 900, s % 3) for s in range(40, 52)])
    totals = f"{backfill.store.job_root(spark, folder, root)}/view_totals"
    for _ in range(2):
        assert_same_rows(backfill.merge_view_totals(spark, folder, totals).toPandas(), jobs.view_totals(spark, folder).toPandas())
    windows = backfill.materialize_windowed(spark, folder, root).where("window_size_s = 60")
    assert windows.groupBy().sum("view_count").first()[0] == 50 * 60


def test_clean_topics_give_an_empty_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="marquee-landing-")
    land(spark, folder, "view_records", 0, [view(1), view(2), view(1)])
    land(spark, folder, "like_records", 0, [like(1, 0), like(1, 0)])
    assert stores.stream_validate_records(spark, folder, f"{folder}/store").count() == 0
    live = f"{backfill.store.job_root(spark, folder, f'{folder}/store')}/live"
    assert_same_rows(stores.read_typed(spark, live, "views").toPandas(), jobs.ingest_views(spark, folder).toPandas())
    assert_same_rows(stores.read_typed(spark, live, "likes").toPandas(), jobs.ingest_likes(spark, folder).toPandas())


def test_scores_without_pairs_equal_those_over_pairs(spark):
    views = [view(i, ms, movie=1 + i % 2) for i, ms in enumerate([0, 0, 5_000, 9_999, 10_000, 10_001, 25_000, 60_000])]
    views = [(s, "k", t, v) for s, _, t, v in views] + [(99, None, START, views[0][3])]
    times = [0, 4_999, 5_000, 5_001, 10_000, 15_000, 15_001, 19_999, 20_000, 65_000, 65_001]
    likes = [like(i, ms, "k", i / 2) for i, ms in enumerate(times)] + [like(98, 0, None), like(97, 0, "other")]
    v = decode.valid_views(spark.createDataFrame(views, RAW_TOPIC_SCHEMA))
    lk = decode.valid_likes(spark.createDataFrame(likes, RAW_TOPIC_SCHEMA))
    want = ratings.mean_score(ratings.join_views_likes(v, lk))
    got = ratings.near_scores(v, lk)
    assert_same_rows(got.toPandas(), want.toPandas())
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()


def test_movie_reference_with_a_line_end(spark):
    refs = spark.createDataFrame([("42",), ("42\n",), ("\n42",)], "r string")
    assert [r[0] for r in refs.select(movie_id_from_text("r")).collect()] == [42, None, None]
