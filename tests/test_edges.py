"""Boundaries, unknown categories, pair weighting, ties and titles on hand-made rows."""

from __future__ import annotations

import json

import pytest

from edge_rows import at, like_records, view_records
from marquee.functions.ids import parse_movie_id
from marquee.operators import ratings, reports, views, windows
from marquee.schemas import RAW_TOPIC_SCHEMA
from marquee.sources import decode


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def typed(spark):
    v = decode.valid_views(view_records(spark))
    lk = decode.valid_likes(like_records(spark))
    return v, lk


def test_view_totals_count_unknown_and_replays_once(typed):
    v, _ = typed
    got = _rows(views.view_totals(v), ["_id"])
    assert got == [
        (1, "Alpha III", 8, 1, 3, 4),
        (2, "Beta", 1, 1, 0, 0),
        (3, "Gamma", 0, 0, 0, 0),
        (4, "Beta", 1, 0, 0, 1),
    ]


def test_movie_report_horizons_and_titles(typed):
    v, _ = typed
    as_of = at(600000)
    got = {r["_id"]: r for r in reports.movie_report(v, as_of).collect()}
    one = got[1]
    assert one["title"] == "Alpha II" and one["view_count"] == 7
    assert (one["past_start_only"], one["past_half"], one["past_full"]) == (1, 3, 3)
    assert (one["last_minute_start_only"], one["last_minute_half"], one["last_minute_full"]) == (0, 1, 0)
    assert (
        one["last_five_minutes_start_only"],
        one["last_five_minutes_half"],
        one["last_five_minutes_full"],
    ) == (1, 1, 2)
    assert got[3]["view_count"] == 0 and got[4]["last_minute_full"] == 1
    ref = {r["_id"]: r["title"] for r in reports.movie_report(v, as_of, title_from="last_minute").collect()}
    assert ref == {1: "Alpha", 2: "", 3: "Gamma", 4: "Beta"}


def test_report_rounds_instant_up_to_a_second(typed):
    v, _ = typed
    one = [r for r in reports.movie_report(v, at(600400)).collect() if r["_id"] == 1][0]
    assert (one["past_start_only"], one["past_half"], one["past_full"]) == (1, 3, 4)
    assert (one["last_minute_start_only"], one["last_minute_half"], one["last_minute_full"]) == (0, 0, 1)


def test_pairs_bounds_and_weights(typed):
    v, lk = typed
    pairs = ratings.join_views_likes(v, lk)
    assert sorted((r["view_seq"], r["like_seq"]) for r in pairs.collect()) == [(0, 0), (1, 0), (1, 1), (2, 3), (7, 4)]
    got = _rows(ratings.mean_score(pairs), ["_id"])
    assert got == [(1, 9.0, 3, 3.0), (2, 3.0, 1, 3.0), (3, 4.5, 1, 4.5)]
    lonely = {r["seq"]: r["reason"] for r in ratings.unmatched_likes(v, lk).collect()}
    assert lonely == {2: "out_of_band", 5: "null_key"}


def test_views_near_a_like_are_counted_as_pairs(spark):
    """Bands that touch, overlap, end on the like and begin on it; repeated and shared times."""
    views_at = [("1", 1, 0), ("1", 1, 10_000), ("1", 1, 10_000), ("1", 2, 9_999), ("1", 1, 15_000), ("1", 1, 15_001), ("2", 1, 10_000), (None, 1, 10_000)]
    likes_at = [("1", 5_000), ("1", 10_000), ("1", 20_001), ("1", 20_002), ("2", 4_999), ("2", 15_000), (None, 10_000), ("3", 10_000)]
    v = spark.createDataFrame([(i, k, at(t), m, "t", "full") for i, (k, m, t) in enumerate(views_at)], "seq long, key string, ts timestamp, _id long, title string, view_category string")
    lk = spark.createDataFrame([(i, k, at(t), 1, i / 2) for i, (k, t) in enumerate(likes_at)], "seq long, key string, ts timestamp, _id long, score double")
    expected = ratings.join_views_likes(v, lk).groupBy("like_seq", "score", "_id").count()
    near = ratings.near_view_counts(v, lk)
    assert _rows(near, ["like_seq", "_id"]) == _rows(expected, ["like_seq", "_id"])
    assert _rows(near, ["like_seq", "_id"])[:2] == [(0, 0.0, 1, 3), (0, 0.0, 2, 1)]


def test_payload_rules(spark):
    # Payloads made up for the test, one per rule.
    cases = [
        ('{"_id":1,"title":"A","view_category":"half","x":1}', None),
        ('{"_id":1,"title":"A"}', "missing_field"),
        ('{"_id":"1","title":"A","view_category":"half"}', "wrong_type"),
        ('{"_id":1,"title":7,"view_category":"half"}', "wrong_type"),
        ('{"_id":1.0,"title":"A","view_category":"half"}', "wrong_type"),
        ('{"_id":1e3,"title":"A","view_category":"half"}', "wrong_type"),
        ('{"_id":null,"title":"A","view_category":"half"}', "wrong_type"),
        ('{"_id":99999999999999999999,"title":"A","view_category":"half"}', "wrong_type"),
        ("{'_id':1,'title':'A','view_category':'half'}", "not_json"),
        ('{"_id":1,"title":"A","view_category":"half"} trailing', "not_json"),
        ('{"_id":1,"title":"A","view_category":"half"}}', "not_json"),
        ('{"_id":1,"title":"A","view_category":"half"} junk}', "not_json"),
        ('{"_id":1,"title":"A","view_category":"half"}{"_id":1}', "not_json"),
        ('{"_id":1,"title":"A","view_category":"half"},{"_id":1}', "not_json"),
        ('{"_id":1,"title":"A","view_category":"half"}],[1', "not_json"),
        (' \n{"_id":1,"title":"A","view_category":"half"}\t', None),
        ("[1,2]", "not_json"),
        ("{oops", "not_json"),
        (None, "no_payload"),
    ]
    raw = spark.createDataFrame([(i, "1", at(0), v) for i, (v, _) in enumerate(cases)], RAW_TOPIC_SCHEMA)
    got = {r["seq"]: r["reason"] for r in decode.decode_views(raw).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}
    titled = decode.valid_views(
        spark.createDataFrame([(0, "1", at(0), '{"_id":1,"title":" A\\u00e9 ","view_category":" full"}')], RAW_TOPIC_SCHEMA)
    ).first()
    assert titled["title"] == " Aé " and titled["view_category"] == " full"


def test_like_scores(spark):
    rows = [
        (0, "1", at(0), '{"_id":1,"score":4}'),
        (1, "1", at(0), '{"_id":1,"score":4.0}'),
        (2, "1", at(0), '{"_id":1,"score":"4"}'),
        (3, "1", at(0), '{"_id":1,"score":-7.5}'),
        (4, "1", at(0), '{"_id":1,"score":null}'),
    ]
    decoded = {r["seq"]: (r["reason"], r["score"]) for r in decode.decode_likes(spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)).collect()}
    assert decoded == {0: (None, 4.0), 1: (None, 4.0), 2: ("wrong_type", None), 3: (None, -7.5), 4: ("wrong_type", None)}


def test_movie_ids_from_text():
    assert parse_movie_id("0012") == 12
    assert parse_movie_id("+5") == 5 and parse_movie_id("-7") == -7
    assert parse_movie_id("１２") == 12
    for bad in ["abc", " 42", "1e3", "", "99999999999999999999", "4_2"]:
        with pytest.raises(ValueError):
            parse_movie_id(bad)


def test_windows_equal_brute_force(typed):
    v, _ = typed
    events = [(r["_id"], r["ts"], r["seq"], r["title"], r["view_category"]) for r in v.collect()]
    for size in (60, 300):
        expected = {}
        for mid, ts, seq, title, cat in events:
            s = int(ts.timestamp() // 1)
            for w in range(s - size + 1, s + 1):
                cell = expected.setdefault((mid, w), [0, 0, 0, -1, None])
                for i, c in enumerate(("start_only", "half", "full")):
                    cell[i] += int(cat == c)
                if seq > cell[3]:
                    cell[3], cell[4] = seq, title
        got = {
            (r["_id"], int(r["window_start"].timestamp())): [r["start_only"], r["half"], r["full"], r["title"]]
            for r in windows.hopping_views(v, size).collect()
        }
        assert got == {k: [c[0], c[1], c[2], c[4]] for k, c in expected.items()}
        peaks = {r["_id"]: (int(r["window_start"].timestamp()), r["view_count"]) for r in windows.peak_window_from_views(v, size).collect()}
        for mid in {e[0] for e in events}:
            cand = sorted(((-(c[0] + c[1] + c[2]), w) for (m, w), c in expected.items() if m == mid))
            assert peaks[mid] == (cand[0][1], -cand[0][0])


def test_first_window_or_empty(typed):
    v, _ = typed
    as_of = at(600000)
    lo = at(540000)
    got = {r["_id"]: r for r in windows.first_window_in_range(v, views.view_totals(v), 60, lo, at(541000)).collect()}
    assert got[2]["title"] == "" and got[2]["view_count"] == 0
    assert got[1]["title"] == "Alpha" and (got[1]["half"], got[1]["full"]) == (1, 0)
    assert as_of > lo


def test_late_view_audit_clock(spark):
    # Made-up records: seq 2 arrives far behind the clock set by seq 1.
    raw = spark.createDataFrame(
        [
            (0, "1", at(1_000_000), '{"_id":1,"title":"A","view_category":"full"}'),
            (1, "1", at(2_000_000), '{"_id":1,"title":"A","view_category":"full"}'),
            (2, "1", at(1_000), '{"_id":1,"title":"A","view_category":"full"}'),
        ],
        RAW_TOPIC_SCHEMA,
    )
    got = [tuple(r) for r in windows.late_views(decode.valid_views(raw), 60).collect()]
    def naive(t):
        return t.replace(tzinfo=None)  # Spark returns session-zone (UTC) local times

    assert got == [(2, 1, naive(at(1_000)), naive(at(2_000_000)), 1_999_000)]


def _brute_windows(events, size, slide, lo=None, hi=None):
    """Every grid window holding at least one event, counted one event at a time."""
    expected = {}
    for mid, sec, seq, title, cat in events:
        first = -(-(sec - size + 1) // slide) * slide
        for w in range(first, sec + 1, slide):
            if (lo is not None and w < lo) or (hi is not None and w > hi):
                continue
            cell = expected.setdefault((mid, w), [0, 0, 0, -1, None])
            for i, c in enumerate(("start_only", "half", "full")):
                cell[i] += int(cat == c)
            if seq > cell[3]:
                cell[3], cell[4] = seq, title
    return {k: [c[0], c[1], c[2], c[4]] for k, c in expected.items()}


@pytest.mark.parametrize("size,slide,chunk", [(7, 1, 8), (7, 3, 9), (5, 5, 6), (12, 1, 13), (12, 4, 40)])
def test_sweep_windows_across_chunk_edges(spark, size, slide, chunk):
    # Made-up views: clustered and sparse seconds, one busy movie, seconds
    # that land exactly on chunk edges, and an unknown category.
    import random
    from datetime import datetime, timezone

    rng = random.Random(size * 100 + slide * 10 + chunk)
    cats = ["start_only", "half", "full", "FULL"]
    events = []
    seq = 0
    for mid in (1, 2, 3):
        n = 150 if mid == 1 else 25
        secs = [rng.choice([rng.randint(0, 120), rng.randint(0, 12) * chunk, rng.randint(400, 460)]) for _ in range(n)]
        for s in secs:
            seq += 1
            events.append((mid, s, seq, f"t{mid}-{seq % 4}", rng.choice(cats)))
    rows = [
        (seq, datetime.fromtimestamp(s + 0.25, tz=timezone.utc), mid, title, cat) for mid, s, seq, title, cat in events
    ]
    views = spark.createDataFrame(rows, "seq bigint, ts timestamp, _id bigint, title string, view_category string")
    for lo, hi in [(None, None), (5, 100)]:
        start_from = None if lo is None else datetime.fromtimestamp(lo, tz=timezone.utc)
        start_to = None if hi is None else datetime.fromtimestamp(hi, tz=timezone.utc)
        got = {
            (r["_id"], int(r["window_start"].timestamp())): [r["start_only"], r["half"], r["full"], r["title"]]
            for r in windows.sliding_counts(views, size, slide, start_from, start_to, chunk_s=chunk).collect()
        }
        assert got == _brute_windows(events, size, slide, lo, hi)


@pytest.mark.parametrize("size,chunk", [(7, 8), (12, 13), (5, 40)])
def test_peak_window_across_chunk_edges(spark, size, chunk):
    # Made-up views clustered around chunk edges, checked against every window.
    import random
    from datetime import datetime, timezone

    rng = random.Random(size * 1000 + chunk)
    events = []
    for seq in range(400):
        mid = rng.choice([1, 1, 1, 2, 3])
        sec = rng.randint(0, 9) * chunk + rng.randint(-size, size) + 50
        events.append((seq, datetime.fromtimestamp(sec + 0.5, tz=timezone.utc), mid, "t", rng.choice(["half", "full", "x"])))
    views = spark.createDataFrame(events, "seq bigint, ts timestamp, _id bigint, title string, view_category string")
    counts = {}
    for _, ts, mid, _, cat in events:
        sec = int(ts.timestamp() // 1)
        for w in range(sec - size + 1, sec + 1):
            counts[(mid, w)] = counts.get((mid, w), 0) + int(cat in ("half", "full"))
    expected = {}
    for (mid, w), n in counts.items():
        best = expected.get(mid)
        if best is None or (n, -w) > (best[1], -best[0]):
            expected[mid] = (w, n)
    got = {
        r["_id"]: (int(r["window_start"].timestamp()), r["view_count"])
        for r in windows.peak_window_from_views(views, size, chunk_s=chunk).collect()
    }
    assert got == expected


@pytest.mark.parametrize("chunk", [2, 3, 1 << 16])
def test_running_max_across_blocks_and_super_blocks(spark, chunk):
    # Made-up (position, value) rows with gaps, checked against a running max.
    import random

    rng = random.Random(chunk)
    positions = sorted(rng.sample(range(0, 200), 80))
    rows = [(p, rng.randint(-50, 50)) for p in positions]
    df = spark.createDataFrame(rows, "pos bigint, v bigint")
    got = {r["pos"]: r["clock"] for r in windows.running_max_before(df, "pos", "v", chunk).collect()}
    best, expected = None, {}
    for p, v in rows:
        expected[p] = best
        best = v if best is None else max(best, v)
    assert got == expected
