"""Kafka records map onto the raw topic envelope the decoders read."""

from __future__ import annotations

from datetime import datetime, timezone

from marquee.sources import decode
from marquee.sources.kafka import envelope

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_envelope_packs_partition_into_seq(spark):
    # Made-up records: two partitions with overlapping offsets, a null key.
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        (b"7", b'{"_id": 7, "title": "A", "view_category": "full"}', "views", 0, 5, t),
        (b"7", b'{"_id": 7, "title": "A", "view_category": "half"}', "views", 1, 5, t),
        (None, b'{"_id": 8, "title": "B", "view_category": "half"}', "views", 1, 6, t),
    ]
    raw = spark.createDataFrame(rows, KAFKA_SCHEMA)
    packed = envelope(raw, seq_from_partition=True)
    assert packed.columns == ["seq", "key", "ts", "value"]
    seqs = [r["seq"] for r in packed.orderBy("seq").collect()]
    assert seqs == [5, (1 << 40) + 5, (1 << 40) + 6]
    views = decode.valid_views(packed)
    assert views.count() == 3
    assert sorted(r["key"] for r in views.collect() if r["key"] is not None) == ["7", "7"]
    plain = envelope(raw)
    assert sorted(r["seq"] for r in plain.collect()) == [5, 5, 6]
