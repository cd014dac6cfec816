"""Approximate queries stay inside their stated error bounds."""

from __future__ import annotations

from marquee.plans import jobs


def test_count_min_estimates_bound(spark, sf001):
    exact = {r["_id"]: r["view_count"] for r in jobs.view_totals(spark, sf001).collect()}
    est = {r["_id"]: r["view_count_estimate"] for r in jobs.approx_view_counts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    total = sum(exact.values())
    assert all(est[m] >= exact[m] for m in exact)
    close = sum(est[m] - exact[m] <= 0.001 * total for m in exact)
    assert close >= 0.99 * len(exact)


def test_top_views_bounds(spark, sf001):
    exact = {r["_id"]: r["view_count"] for r in jobs.view_totals(spark, sf001).collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    top = jobs.approx_top_views(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    returned = {r["_id"] for r in top}
    assert all(exact[m] >= tenth - 0.001 * total for m in returned)
    assert all(m in returned for m, c in exact.items() if c > tenth + 0.001 * total)
    assert all(abs(r["views_estimate"] - exact[r["_id"]]) <= 0.001 * total for r in top)


def test_score_quantiles_rank_error(spark, sf001):
    pairs = jobs.join_views_likes(spark, sf001).select("_id", "score").collect()
    by_movie = {}
    for r in pairs:
        by_movie.setdefault(r["_id"], []).append(r["score"])
    found = jobs.approx_score_quantiles(spark, sf001).collect()
    assert {r["_id"] for r in found} == set(by_movie)
    for r in found:
        scores = by_movie[r["_id"]]
        n = len(scores)
        assert r["pair_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in scores
            assert sum(s < v for s in scores) <= q * n + 0.01 * n
            assert sum(s <= v for s in scores) >= q * n - 0.01 * n
