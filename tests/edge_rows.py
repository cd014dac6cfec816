"""Small hand-made topic records for edge-case tests (made up for the tests).

Times are milliseconds after 2024-01-01 00:00:00 UTC.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import RAW_TOPIC_SCHEMA

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


# seq, key, t_ms, _id, title, view_category
VIEWS = [
    (0, "1", 10000, 1, "Alpha", "full"),
    (1, "1", 12000, 1, "Alpha", "half"),
    (2, "2", 100000, 2, "Beta", "start_only"),
    (3, "1", 299999, 1, "Alpha", "half"),
    (4, "1", 300000, 1, "Alpha", "full"),
    (5, "1", 539999, 1, "Alpha", "start_only"),
    (6, "1", 540000, 1, "Alpha", "half"),
    (7, "3", 550000, 3, "Gamma", "FULL"),
    (8, None, 560000, 4, "Beta", "full"),
    (9, "1", 400000, 1, "Alpha II", "full"),
    (10, "1", 600000, 1, "Alpha III", "full"),
]

# seq, key, t_ms, _id, score
LIKES = [
    (0, "1", 15000, 1, 4.0),
    (1, "1", 17000, 1, 1.0),
    (2, "1", 17001, 1, 5.0),
    (3, "2", 95000, 99, 3.0),
    (4, "3", 551000, 3, 4.5),
    (5, None, 560000, 4, 2.0),
]


def view_records(spark: SparkSession, replay: bool = True) -> DataFrame:
    rows = [
        (seq, key, at(ms), json.dumps({"_id": i, "title": t, "view_category": c}))
        for seq, key, ms, i, t, c in VIEWS
    ]
    if replay:
        rows.append(rows[4])  # the same record delivered twice
    return spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)


def like_records(spark: SparkSession) -> DataFrame:
    rows = [(seq, key, at(ms), json.dumps({"_id": i, "score": s})) for seq, key, ms, i, s in LIKES]
    return spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)


def write_landing(spark: SparkSession, folder: str) -> str:
    view_records(spark).coalesce(1).write.mode("overwrite").parquet(f"{folder}/view_records.parquet")
    like_records(spark).coalesce(1).write.mode("overwrite").parquet(f"{folder}/like_records.parquet")
    return folder
