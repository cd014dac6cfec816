"""Jobs over both topics broadcast neither: compressed files look smaller than their rows."""

from __future__ import annotations

import pytest
from marquee.plans import jobs
from marquee.sources import decode


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")


@pytest.mark.parametrize("name", ["join_views_likes", "multi_match_likes", "unmatched_likes", "approx_score_quantiles"])
def test_likes_are_not_broadcast(spark, sf0001, name):
    merged, broadcast = joins(getattr(jobs, name)(spark, sf0001))
    assert merged >= 1 and broadcast == 0
