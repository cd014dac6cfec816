"""Restarting the ingest of a topic with several partitions, each from its own position.

A record is known by ``partition`` and ``offset`` together. A reader saves, now and
then, the offset it will read next in a partition; the last save counts. A partition
restarts there if that offset still lies within what the topic holds. If not, or
without a save, it starts at its end, and what it holds is skipped unread.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.sql_common import VALID_VIEWS_CTE
from marquee.operators.views import latest_title_and_counts, with_view_count
from marquee.plans import store, view_store
from marquee.schemas import CATEGORIES, VIEWS_TOPIC
from marquee.sources import decode, landed

POSITION_SCHEMA = "partition BIGINT, position BIGINT"
USABLE = "usable"
VIEW_SCHEMA = "partition BIGINT, offset BIGINT, key STRING, ts TIMESTAMP, _id BIGINT, title STRING, view_category STRING"
VIEW_COLUMNS = [field.split()[0] for field in VIEW_SCHEMA.split(", ")]
_COUNTS = ", ".join(f"{c} BIGINT" for c in ["view_count", *CATEGORIES])
TOTALS_SCHEMA = (
    f"_id BIGINT, title STRING, last_seq STRUCT<ts: TIMESTAMP, partition: BIGINT, offset: BIGINT>, {_COUNTS}, bucket BIGINT"
)


def last_saves(commits: DataFrame) -> DataFrame:
    """Each partition's last saved position; null where it was deleted."""
    return commits.groupBy("partition").agg(F.max_by("position", "commit_id").alias("position"))


def restart_positions(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Per partition with records: the offsets it holds, its saved position, whether a
    restart can use it, and how many records it would read or skip."""
    saved = saves.select("partition", "position", F.lit(True).alias("saved"))
    offsets = records.select("partition", "offset").distinct().join(saved, "partition", "left")
    ends = offsets.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("*").alias("held"),
        F.count_if(F.col("offset") >= F.col("position")).alias("after"),
        F.first("position").alias("position"),
        F.first("saved").alias("saved"),
    )
    position = F.col("position")
    state = (
        F.when(F.col("saved").isNull(), "never_saved")
        .when(position.isNull(), "deleted")
        .when(position < F.col("first_offset"), "expired")
        .when(position > F.col("last_offset") + 1, "past_end")
        .otherwise(USABLE)
    )
    usable = F.col("state") == USABLE
    return ends.withColumn("state", state).select(
        "partition",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("held")).alias("missing_offsets"),
        "position",
        "state",
        F.when(usable, F.col("after")).otherwise(0).alias("to_read"),
        F.when(usable, 0).otherwise(F.col("held")).alias("skipped"),
    )


def check_restart_positions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far behind each topic partition is before a restart, and which would skip records."""
    saves = last_saves(landed.read_partition_commits(spark, landing_dir))
    return restart_positions(landed.read_partition_records(spark, landing_dir), saves)


def _totals(views: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored totals of the buckets that ``views`` touch, with ``views`` added."""
    ordered = views.withColumn("seq", F.struct("ts", "partition", "offset"))
    new = with_view_count(latest_title_and_counts(ordered, "_id")).withColumn("bucket", view_store.bucket_of(F.col("_id")))
    return view_store.added_up(stored, new, "bucket", ["_id"], ["view_count", *CATEGORIES])


def resume_topic_partitions(spark: SparkSession, landing_dir: str, store_path: str) -> DataFrame:
    """Process what each topic partition holds from its position on; returns the typed views.

    Positions come from the store, or from the reader's log of saves before the first run.
    Typed views, quarantined records, all-time totals and new positions are written in one
    commit, so a run that fails has done nothing and its retry nothing twice."""
    records = landed.read_partition_records(spark, landing_dir)
    own = store.read(spark, store_path, POSITION_SCHEMA, "positions")
    saves = last_saves(landed.read_partition_commits(spark, landing_dir)) if own.isEmpty() else own
    starts = restart_positions(records, saves)
    wanted = starts.where(F.col("state") == USABLE).select("partition", "position")
    raw = records.join(wanted, "partition").where(F.col("offset") >= F.col("position"))
    decoded = decode.decode_views(raw.select(F.struct("partition", "offset").alias("seq"), "key", "ts", "value")).persist()
    views = decoded.where(F.col("reason").isNull()).select("seq.*", "key", "ts", "_id", "title", "view_category").distinct()
    run = uuid.uuid4().hex
    in_run = lambda rows: store.Write(rows.withColumn("part_of", F.lit(f"run-{run}")), ["part_of"])
    totals = view_store.laid_out(_totals(views, store.read(spark, store_path, TOTALS_SCHEMA, "totals")), ["bucket"])
    ends = starts.select("partition", (F.col("last_offset") + 1).alias("position"))
    writes = {
        "views": in_run(views),
        "quarantine": in_run(decode.rejected(decoded, VIEWS_TOPIC)),
        "totals": store.Write(totals, ["bucket"]),
        "positions": store.Write(ends),
    }
    store.commit(spark, store_path, writes)
    decoded.unpersist()
    stored = store.read(spark, store_path, f"{VIEW_SCHEMA}, part_of STRING", "views")
    return stored.where(F.col("part_of") == f"run-{run}").select(*VIEW_COLUMNS)


def read_totals(spark: SparkSession, store_path: str) -> DataFrame:
    """The all-time totals over everything processed so far."""
    return store.read(spark, store_path, TOTALS_SCHEMA, "totals").select(*view_store.TOTALS_COLUMNS)


# --- reference SQL -----------------------------------------------------------

CHECK_RESTART_POSITIONS_SQL = """
WITH held AS (SELECT DISTINCT "partition" AS p, "offset" AS o FROM partition_records),
ends AS (SELECT p, MIN(o) AS first_offset, MAX(o) AS last_offset, COUNT(*) AS n FROM held GROUP BY p),
saves AS (
    SELECT "partition" AS p, position FROM partition_commits
    QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY commit_id DESC) = 1
),
states AS (
    SELECT ends.*, position, CASE
        WHEN saves.p IS NULL THEN 'never_saved' WHEN position IS NULL THEN 'deleted'
        WHEN position < first_offset THEN 'expired' WHEN position > last_offset + 1 THEN 'past_end'
        ELSE 'usable' END AS state
    FROM ends LEFT JOIN saves USING (p)
)
SELECT p AS "partition", first_offset, last_offset, (last_offset - first_offset + 1 - n)::BIGINT AS missing_offsets,
    position, state,
    (CASE WHEN state = 'usable' THEN (SELECT COUNT(*) FROM held WHERE held.p = states.p AND o >= position) ELSE 0 END)::BIGINT AS to_read,
    (CASE WHEN state = 'usable' THEN 0 ELSE n END)::BIGINT AS skipped
FROM states
"""

# The records to process stand in for the topic that the shared fragment decodes.
RESUME_TOPIC_PARTITIONS_SQL = f"""
WITH starts AS ({CHECK_RESTART_POSITIONS_SQL}),
view_records AS (
    SELECT {{'p': r."partition", 'o': r."offset"}} AS seq, r.key, r.ts, r.value
    FROM partition_records r JOIN starts s ON r."partition" = s."partition"
    WHERE s.state = 'usable' AND r."offset" >= s.position
), {VALID_VIEWS_CTE}
SELECT seq.p AS "partition", seq.o AS "offset", key, ts, _id, title, view_category FROM valid_views
"""
