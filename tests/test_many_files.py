"""Jobs give the same rows on a table of many part files as on a single file."""

from __future__ import annotations

import tempfile

import pytest

from comparison import assert_same_rows, duck_for
from marquee.operators import ratings, views, windows
from marquee.plans import jobs
from marquee.sources import decode


@pytest.fixture(scope="module")
def split_landing(spark, sf001) -> tuple[str, str]:
    out = tempfile.mkdtemp(prefix="marquee-many-")
    parts = 2 * spark.sparkContext.defaultParallelism
    for table in ("view_records", "like_records"):
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        df.repartition(parts).write.parquet(f"{out}/{table}.parquet")
    return out, sf001


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.view_totals, views.VIEW_TOTALS_SQL),
        (jobs.validate_records, decode.VALIDATE_RECORDS_SQL),
        (jobs.join_views_likes, ratings.JOIN_VIEWS_LIKES_SQL),
        (jobs.hopping_views_1m, windows.HOPPING_VIEWS_1M_SQL),
    ],
    ids=["view_totals", "validate_records", "join_views_likes", "hopping_views_1m"],
)
def test_many_files_match_reference_sql(spark, split_landing, job, sql):
    landing, single = split_landing
    got = job(spark, landing).toPandas()
    expected = duck_for(single).sql(sql).df()
    assert_same_rows(got, expected)


def test_horizon_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = jobs.views_last_minute(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,value:string>" in scan
