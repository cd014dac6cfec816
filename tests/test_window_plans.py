"""Windows are made after the last shuffle and sort, and cost the same for busy movies."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from comparison import assert_same_rows
from marquee.operators.windows import WINDOW_COLUMNS, per_second, sliding_counts
from marquee.plans import jobs, store, view_store


def test_stored_windows_are_not_shuffled_or_sorted(spark, sf0001):
    views = jobs.load_views(spark, sf0001)
    rows = view_store.window_rows(view_store.stored_runs(per_second(views), (60, 300)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < min(plan.index("Sort ["), plan.index("Exchange"))
    path = tempfile.mkdtemp(prefix="marquee-windows-") + "/windows"
    before = spark.conf.get(store.OPEN_FILES_CONF)
    view_store.replace_windows(views, path)
    assert spark.conf.get(store.OPEN_FILES_CONF) == before
    assert view_store.read_windows(spark, path).count() == rows.count()


def test_equal_windows_are_stored_once(spark, sf0001):
    views = jobs.load_views(spark, sf0001)
    path = tempfile.mkdtemp(prefix="marquee-windows-") + "/windows"
    view_store.replace_windows(views, path)
    stored = store.read(spark, path, view_store.WINDOW_SCHEMA).count()
    windows = view_store.read_windows(spark, path).select("window_size_s", *WINDOW_COLUMNS).toPandas()
    assert stored * 10 < len(windows)
    view_store.write_out_windows(spark, path)
    assert store.read(spark, path, view_store.WINDOW_SCHEMA).count() == len(windows)
    assert_same_rows(view_store.read_windows(spark, path).select(*windows.columns).toPandas(), windows)


def test_no_frame_slides_over_the_seconds_of_a_window(spark, sf0001):
    plan = sliding_counts(jobs.load_views(spark, sf0001), 300)._jdf.queryExecution().analyzed().toString()
    assert "RangeFrame, unboundedpreceding" in plan and "RangeFrame, currentrow" not in plan


def test_windows_of_one_file_are_listed_by_many_tasks(spark, sf0001):
    path = tempfile.mkdtemp(prefix="marquee-windows-") + "/windows"
    view_store.replace_windows(jobs.load_views(spark, sf0001), path)
    windows = view_store.read_windows(spark, path).withColumn("task", F.spark_partition_id())
    tasks = windows.groupBy(*view_store.WINDOW_PARTITIONS).agg(F.countDistinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] > 1


def test_touched_hours_are_filters(spark):
    # Made-up seconds: the last one of an hour and the first one of the next.
    changed = spark.createDataFrame([(7199,), (7200,)], "sec BIGINT")
    found = view_store.touched(changed, [60, 300])
    assert sorted(found.own) == [1, 2] and sorted(found.around) == [1, 2, 3]
    assert {n: sorted(s) for n, s in found.slots.items()} == {60: [1, 2], 300: [1, 2]}
    assert view_store.touched(changed, [60], lo=7200).slots == {60: [2]}
