"""Every topic partition goes on from its own position, and no record counts twice."""

from __future__ import annotations

import tempfile

import pytest
from comparison import assert_same_rows, duck_for
from marquee.plans import backfill, positions, store
from marquee.schemas import PARTITION_COMMIT_SCHEMA, PARTITION_RECORD_SCHEMA
from marquee.sources.kafka import OFFSET_BITS
from test_stored_tables import START, land, view


def test_two_partitions_over_three_runs(spark):
    folder = tempfile.mkdtemp(prefix="marquee-landing-")
    high = 3 << OFFSET_BITS
    land(spark, folder, "view_records", 0, [view(1), view(high + 7)])
    run = lambda: sorted(r["seq"] for r in backfill.ingest_from_offset(spark, folder, f"{folder}/position", f"{folder}/store").collect())
    assert run() == []  # the first start skips the backlog
    land(spark, folder, "view_records", 1, [view(2), view(high + 8), view(high + 7)])
    assert run() == [2, high + 8]
    land(spark, folder, "view_records", 2, [view(3), view(3)])
    assert run() == [3]
    assert run() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restart_reads_what_the_positions_leave(spark, data_root, folder):
    landing, path = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="marquee-store-") + "/s"
    got = positions.resume_topic_partitions(spark, landing, path)
    assert_same_rows(got.toPandas(), duck_for(landing).sql(positions.RESUME_TOPIC_PARTITIONS_SQL).df())
    assert positions.resume_topic_partitions(spark, landing, path).count() == 0


# Made-up saves: usable at a missing offset, deleted, expired, past the end, at the end, and never saved.
SAVES = {0: 12, 1: None, 2: 9, 3: 14, 4: 13}


def test_states_and_totals_after_a_failed_run(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="marquee-landing-")
    rows = [(p, o, *view(0, o * 1000, movie=1 + p)[1:]) for p in range(6) for o in (10, 11, 11)] + [(0, 14, *view(0, 0)[1:]), (4, 12, "k", START, "{")]
    spark.createDataFrame(rows, PARTITION_RECORD_SCHEMA).write.parquet(f"{folder}/partition_records.parquet")
    saves = [(1, START, p, 10) for p in SAVES] + [(2, START, p, at) for p, at in SAVES.items()]
    spark.createDataFrame(saves, PARTITION_COMMIT_SCHEMA).write.parquet(f"{folder}/partition_commits.parquet")
    states = {r["partition"]: (r["state"], r["missing_offsets"], r["to_read"], r["skipped"]) for r in positions.check_restart_positions(spark, folder).collect()}
    assert states == {
        0: ("usable", 2, 1, 0), 1: ("deleted", 0, 0, 2), 2: ("expired", 0, 0, 2), 3: ("past_end", 0, 0, 2), 4: ("usable", 0, 0, 0), 5: ("never_saved", 0, 0, 2)
    }
    with monkeypatch.context() as broken:
        broken.setattr(store, "_mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            positions.resume_topic_partitions(spark, folder, f"{folder}/store")
    for expected in (1, 0):
        assert positions.resume_topic_partitions(spark, folder, f"{folder}/store").count() == expected
        assert [(r["_id"], r["view_count"]) for r in positions.read_totals(spark, f"{folder}/store").collect()] == [(1, 1)]
