"""Point-in-time lookups: totals of everything strictly before an instant.

``prefix_before(data, probes, ...)`` answers, for every probe (key, time),
the sums of ``data`` rows with the same key and an earlier time, and the
greatest ``latest`` struct among them (e.g. ``struct(seq, title)``, giving the
most recently arrived title).

A single window partitioned by key would put a popular key -- and all its
probes -- in one task. The work is split in two levels instead:

1. Data and probes are cut into time chunks. Per key, a running window over
   *chunk totals* and the *distinct probe chunks* gives each probe chunk the
   totals of all earlier chunks. Per key this window holds at most two rows
   per chunk of the time span, however many rows or probes the key has.
2. Inside each (key, chunk), a running window over the chunk's data rows and
   probes adds the part of the chunk before each probe. Such a partition
   holds one chunk of one key.

Probes sort before data rows at the same instant, so "before" is strict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_US = 60 * 1_000_000


def prefix_before(
    data: DataFrame,
    probes: DataFrame,
    key: str,
    time_us: str,
    probe_id: str,
    values: list[str],
    latest: str | None = None,
    chunk_us: int = DEFAULT_CHUNK_US,
) -> DataFrame:
    """``probes`` (with ``key``, ``time_us``, a unique ``probe_id`` and any
    other columns) plus one column per value (sum over earlier data rows, 0
    when none) and, when ``latest`` is given, that struct's maximum over
    earlier data rows."""
    chunk = F.floor(F.col(time_us) / F.lit(chunk_us)).cast("bigint").alias("_chunk")
    best = [F.max(latest).alias("_best")] if latest else []
    d = data.select(key, time_us, chunk, *values, *([F.col(latest)] if latest else []))
    # Rows at the same key and instant add up first: fewer rows in both windows.
    d = d.groupBy(key, "_chunk", time_us).agg(*[F.sum(v).alias(v) for v in values], *best)

    def nulls(df: DataFrame) -> list:
        cols = [F.lit(None).cast(df.schema[v].dataType).alias(v) for v in values]
        if latest:
            cols.append(F.lit(None).cast(df.schema["_best"].dataType).alias("_best"))
        return cols

    def running_cols(w: Window) -> list:
        cols = [F.coalesce(F.sum(v).over(w), F.lit(0)).alias(v) for v in values]
        return cols + ([F.max("_best").over(w).alias("_best")] if latest else [])

    # Level 1: totals of all earlier chunks, for each chunk that holds a probe.
    totals = d.groupBy(key, "_chunk").agg(*[F.sum(v).alias(v) for v in values], *([F.max("_best").alias("_best")] if latest else []))
    p_keys = probes.select(key, chunk).distinct()
    level1 = totals.select(key, "_chunk", *values, *(["_best"] if latest else []), F.lit(1).alias("_kind")).unionByName(
        p_keys.select(key, "_chunk", *nulls(totals), F.lit(0).alias("_kind"))
    )
    w1 = Window.partitionBy(key).orderBy("_chunk", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = level1.select(key, "_chunk", "_kind", *running_cols(w1)).where(F.col("_kind") == 0).drop("_kind")

    # Level 2: the part of the probe's own chunk before it.
    p = probes.withColumn("_chunk", chunk).withColumn("_pid", F.col(probe_id))
    level2 = d.select(key, "_chunk", time_us, *values, *(["_best"] if latest else []), F.lit(1).alias("_kind"), F.lit(None).cast(probes.schema[probe_id].dataType).alias("_pid")).unionByName(
        p.select(key, "_chunk", time_us, *nulls(d), F.lit(0).alias("_kind"), "_pid")
    )
    w2 = Window.partitionBy(key, "_chunk").orderBy(time_us, "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = level2.select("_pid", *running_cols(w2), F.col("_kind")).where(F.col("_kind") == 0).drop("_kind")

    c = carry.select(key, "_chunk", *[F.col(v).alias(f"_c_{v}") for v in values], *([F.col("_best").alias("_c_best")] if latest else []))
    out = p.join(local, "_pid").join(c, [key, "_chunk"], "left")
    sums = [(F.col(v) + F.coalesce(F.col(f"_c_{v}"), F.lit(0))).alias(v) for v in values]
    extra = [F.greatest(F.col("_best"), F.col("_c_best")).alias(latest)] if latest else []
    keep = [c_ for c_ in probes.columns if c_ not in values and c_ != latest]
    return out.select(*keep, *sums, *extra)
