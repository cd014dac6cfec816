"""Forecasts: no later view bears on them, and they beat repeating the last hour."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from comparison import assert_same_rows
from marquee.plans import charts, jobs, store
from pyspark.sql import functions as F
from test_stored_tables import START, land, view


def test_forecast_is_no_worse_than_the_last_hour(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = tempfile.mkdtemp(prefix="marquee-store-")
        rows = charts.forecast_views(spark, f"{data_root}/{folder}", store_root=root)
        assert rows.where("forecast_views < 0 OR isnan(forecast_views) OR forecast_views IS NULL").isEmpty()
        errors = f"{store.job_root(spark, f'{data_root}/{folder}', root)}/forecast_errors"
        found = store.read(spark, errors, "as_of TIMESTAMP, error DOUBLE, last_hour_error DOUBLE").first()
        assert found["error"] <= found["last_hour_error"] + 0.5 * rows.count()


def test_only_earlier_views_count(spark):
    folder, as_of = tempfile.mkdtemp(prefix="marquee-landing-"), START + timedelta(hours=9)
    # Made-up views: one movie every ten minutes, one only long ago, one with an unknown category.
    rows = [view(i, i * 600_000, 1) for i in range(54)] + [view(100, 0, 2), view(101, 0, 3, "?")]
    land(spark, folder, "view_records", 0, rows)
    first = charts.forecast_views(spark, folder, as_of, f"{folder}/store").toPandas()
    assert {r["_id"]: (r["last_hour_views"], r["forecast_views"]) for _, r in first.iterrows()} == {1: (6, 6.0), 2: (0, 0.0), 3: (0, 0.0)}
    land(spark, folder, "view_records", 1, [view(200 + i, 9 * 3_600_000 + i, 4) for i in range(5)])
    assert_same_rows(charts.forecast_views(spark, folder, as_of, f"{folder}/store").toPandas(), first)


def test_charts_follow_a_movie_over_hours(spark):
    folder, hour = tempfile.mkdtemp(prefix="marquee-landing-"), 3_600_000
    # Made-up views: movie 1 leads, is second an hour later, misses one chart and comes back.
    rows = [(0, 1), (0, 1), (0, 2), (1, 1), (1, 2), (1, 2), (2, 2), (3, 1)]
    land(spark, folder, "view_records", 0, [view(i, h * hour, m) for i, (h, m) in enumerate(rows)])
    got = charts.hourly_charts(jobs.load_views(spark, folder)).where("_id = 1").orderBy("hour_start")
    columns = got.select("rank", "previous_rank", "peak_rank", "hours_on_chart", F.hour("hour_start"))
    assert [tuple(r) for r in columns.collect()] == [(1, None, 1, 1, 0), (2, 1, 1, 2, 1), (1, None, 1, 3, 3)]
