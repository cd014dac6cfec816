"""The view stores: the all-time table per movie and the windowed tables.

Both take batches of raw records in any order, with replays, and write only the
partitions that a batch changes. The all-time table keeps each movie's ``last_seq``, so
that counts add up and the title of the highest ``seq`` wins. The window tables rest on a
table of totals per movie and second: a batch recomputes just the hours of windows that
hold a second it changed. A view lies in up to 300 windows, most of them equal to the one
before in all but their time, so a row stands for such a run of windows and ``read_windows``
lists them. Which records a store holds is kept beside it (``plans.seen``) and
committed with it, so a retried batch adds nothing. Rejected records are not marked:
they count once they arrive repaired.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.operators.views import latest_title_and_counts, with_view_count
from marquee.operators.windows import WINDOW_COLUMNS, expanded, per_second, window_runs
from marquee.plans import seen, store
from marquee.schemas import CATEGORIES, LONG_WINDOW_S, SHORT_WINDOW_S
from marquee.sources import decode

_COUNTS = ", ".join(f"{c} BIGINT" for c in CATEGORIES)
TOTALS_COLUMNS = ["_id", "title", "view_count", *CATEGORIES]
TOTALS_SCHEMA = f"_id BIGINT, title STRING, last_seq BIGINT, view_count BIGINT, {_COUNTS}, bucket BIGINT"
UPDATES_SCHEMA = f"_id BIGINT, title STRING, view_count BIGINT, {_COUNTS}, batch_id BIGINT"
SECONDS_SCHEMA = f"_id BIGINT, sec BIGINT, last_seq BIGINT, title STRING, {_COUNTS}, sec_hour BIGINT"
# A row holds the windows that start in each second from window_start to last_start; without
# last_start, one window.
WINDOW_SCHEMA = (
    "_id BIGINT, window_start TIMESTAMP, last_start TIMESTAMP, title STRING, "
    f"view_count BIGINT, {_COUNTS}, window_size_s INT, window_date DATE, window_hour INT"
)
WINDOW_KEYS = ["_id", "window_start"]
WINDOW_PARTITIONS = ["window_size_s", "window_date", "window_hour"]
WINDOW_STORE_COLUMNS = ["window_size_s", "_id", "window_start", "window_end", "title", "view_count", *CATEGORIES]
BUCKETS = 16


def bucket_of(movie_id: Column) -> Column:
    return F.pmod(F.xxhash64(movie_id), F.lit(BUCKETS))


def laid_out(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows gathered by partition in files of a good size, sorted by movie, so that reading
    one movie skips the others."""
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, "_id")


def totals_delta(views: DataFrame) -> DataFrame:
    """Per movie: title, last_seq and the counts of these views, and the movie's bucket."""
    counted = with_view_count(latest_title_and_counts(views, "_id"))
    return counted.select("_id", "title", "last_seq", "view_count", *CATEGORIES, bucket_of(F.col("_id")).alias("bucket"))


def added_up(stored: DataFrame, delta: DataFrame, partition: str, keys: list[str], counts: list[str]) -> DataFrame:
    """All rows of the partitions that ``delta`` touches, with ``delta`` added."""
    old = stored.join(delta.select(partition).distinct(), partition, "left_semi")
    latest = [F.max_by("title", "last_seq").alias("title"), F.max("last_seq").alias("last_seq")]
    return old.unionByName(delta).groupBy(partition, *keys).agg(*latest, *[F.sum(c).alias(c) for c in counts])


def replace_view_totals(views: DataFrame, path: str) -> None:
    """Publish the totals of ``views`` as the whole all-time table."""
    totals = store.Write(laid_out(totals_delta(views), ["bucket"]), ["bucket"], whole=True)
    store.commit(views.sparkSession, path, {store.ROWS: totals, "seen": seen.only(views)})


def upsert_view_totals(raw_batch: DataFrame, path: str, updates: str | None = None, batch_id: int = 0) -> None:
    """Merge one batch of raw view records into the stored all-time table.

    With ``updates``, the new rows of changed movies are first added to that log under
    ``batch_id``, so that a batch that fails in between only repeats them."""
    spark = raw_batch.sparkSession
    views = decode.valid_views(seen.unseen(raw_batch, path), columns=["seq", "_id", "title", "view_category"]).persist()
    stored = store.read(spark, path, TOTALS_SCHEMA)
    delta = totals_delta(views)
    merged = added_up(stored, delta, "bucket", ["_id"], ["view_count", *CATEGORIES])
    if updates:
        changed = merged.join(delta.select("_id").hint("merge"), "_id", "left_semi").select(*TOTALS_COLUMNS)
        store.append(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), updates)
    store.commit(spark, path, {store.ROWS: store.Write(laid_out(merged, ["bucket"]), ["bucket"]), "seen": seen.also(views, path)})
    views.unpersist()


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored all-time table; no rows before the first batch."""
    return store.read(spark, path, TOTALS_SCHEMA).select(*TOTALS_COLUMNS)


def read_movie(spark: SparkSession, path: str, movie_id: int) -> DataFrame:
    """One movie's row of the all-time table: reads one bucket, and there only its id."""
    wanted = F.lit(movie_id).cast("bigint")
    stored = store.read(spark, path, TOTALS_SCHEMA)
    return stored.where((F.col("bucket") == bucket_of(wanted)) & (F.col("_id") == wanted)).select(*TOTALS_COLUMNS)


# --- windowed tables ----------------------------------------------------------------


# Quarters of an hour begin with the hour in every time zone.
QUARTER_S = 900


def stored_runs(seconds: DataFrame, sizes: Sequence[int], lo: int | None = None) -> DataFrame:
    """Runs of equal windows of every size, cut so that each lies in one stored partition."""
    runs = reduce(DataFrame.unionByName, [window_runs(seconds, size, lo).withColumn("window_size_s", F.lit(size)) for size in sizes])
    quarters = F.sequence(*[F.floor(F.col(c) / F.lit(QUARTER_S)) for c in ("first", "last")])
    cut = runs.select("*", F.explode(quarters).alias("_q")).withColumns(
        {"first": F.greatest("first", F.col("_q") * QUARTER_S), "last": F.least("last", (F.col("_q") + 1) * QUARTER_S - 1)}
    )
    start = F.timestamp_seconds("first")
    return cut.drop("_q").withColumns({"window_date": F.to_date(start), "window_hour": F.hour(start)})


def stored_form(runs: DataFrame) -> DataFrame:
    """The rows that the window table keeps for ``stored_runs``."""
    times = [F.timestamp_seconds("first").alias("window_start"), F.timestamp_seconds("last").alias("last_start")]
    return with_view_count(runs).select("_id", *times, "title", "view_count", *CATEGORIES, *WINDOW_PARTITIONS)


def window_rows(runs: DataFrame) -> DataFrame:
    """The windows of ``stored_runs``, gathered by partition and in order of movie and start.

    The runs are gathered, not the windows: there are up to 300 windows for each second
    with a view, so neither a shuffle nor a sort may hold them."""
    gathered = runs.hint("rebalance", *WINDOW_PARTITIONS).sortWithinPartitions(*WINDOW_PARTITIONS, "_id", "first")
    return expanded(gathered, F.col("window_size_s"), keep=tuple(WINDOW_PARTITIONS))


def tagged(windows: DataFrame, size_s: int) -> DataFrame:
    start = F.col("window_start")
    return windows.withColumns({"window_size_s": F.lit(size_s), "window_date": F.to_date(start), "window_hour": F.hour(start)})


def partition_name(row: Row) -> str:
    """The folder that a row with these window partition values is stored in."""
    return "/".join(f"{c}={row[c]}" for c in WINDOW_PARTITIONS)


def hour_of(second: Column) -> Column:
    """Hours since the Unix epoch."""
    return F.floor(second / F.lit(3600)).cast("bigint")


def _slot(date: Column, hour: Column) -> Column:
    """A number for a date and hour that windows are stored under."""
    return F.unix_date(date) * 24 + hour


@dataclass(frozen=True)
class Touched:
    """What changed seconds touch: their ``own`` hours, the hours ``around`` that their
    windows reach, and per window size the ``slots`` with a window that holds one.

    These are folders of the store, so the driver lists them in any case. As filters they
    leave out other folders before these are read, and no join waits for them."""

    own: list[int]
    around: list[int]
    slots: dict[int, list[int]]

    def windows(self) -> Column:
        """Whether a window is stored under one of the slots."""
        slot = _slot(F.col("window_date"), F.col("window_hour"))
        return reduce(Column.__or__, [(F.col("window_size_s") == n) & slot.isin(s) for n, s in self.slots.items()])


def touched(changed: DataFrame, sizes: Sequence[int], lo: int | None = None) -> Touched:
    """What the seconds ``sec`` of ``changed`` touch; windows that start before ``lo`` do not count."""
    sec = F.col("sec")
    hours = {"own": [hour_of(sec)], "around": [hour_of(sec - max(sizes)), hour_of(sec), hour_of(sec) + 1]}
    for n in sizes:
        starts = [sec - F.lit(n - 1), sec]
        if lo is not None:
            starts = [F.when(sec >= F.lit(lo), F.greatest(w, F.lit(lo).cast("bigint"))) for w in starts]
        hours[str(n)] = [_slot(F.to_date(t), F.hour(t)) for t in map(F.timestamp_seconds, starts)]
    pairs = [F.struct(F.lit(of).alias("of"), h.cast("bigint").alias("hour")) for of, all_of in hours.items() for h in all_of]
    found = {of: [] for of in hours}
    for row in changed.select(F.inline(F.array(*pairs))).where("hour IS NOT NULL").distinct().collect():
        found[row["of"]].append(row["hour"])
    return Touched(found["own"], found["around"], {n: found[str(n)] for n in sizes})


def _commit_windows(
    path: str,
    seconds: DataFrame,
    changed: Touched,
    beside: dict[str, store.Write],
    lo: int | None = None,
    expired: Sequence[str] = (),
) -> None:
    """Writes the hours of ``seconds`` with a ``changed`` second, the hours of windows that hold
    one, and what else belongs to the batch.

    An hour of windows is computed again as a whole from its seconds, which are far fewer;
    only its windows that start before ``lo`` are kept as stored."""
    spark = seconds.sparkSession
    own_seconds = laid_out(seconds.where(F.col("sec_hour").isin(changed.own)), ["sec_hour"])
    rows = stored_form(stored_runs(seconds, list(changed.slots), lo).where(changed.windows()))
    if lo is not None:
        closed = store.read(spark, path, WINDOW_SCHEMA).where(F.unix_seconds("window_start") < F.lit(lo))
        last = F.least(F.coalesce("last_start", "window_start"), F.timestamp_seconds(F.lit(lo - 1)))
        rows = rows.unionByName(closed.withColumn("last_start", last).where(changed.windows()))
    writes = {
        store.ROWS: store.Write(laid_out(rows, WINDOW_PARTITIONS), WINDOW_PARTITIONS),
        "seconds": store.Write(own_seconds, ["sec_hour"], expired=expired),
    }
    store.commit(spark, path, writes | beside)


def replace_windows(views: DataFrame, path: str, sizes: tuple[int, ...] = (SHORT_WINDOW_S, LONG_WINDOW_S)) -> None:
    """Publish the windows of ``views`` as the whole window table."""
    rows = laid_out(stored_form(stored_runs(per_second(views), sizes)), WINDOW_PARTITIONS)
    store.commit(views.sparkSession, path, {store.ROWS: store.Write(rows, WINDOW_PARTITIONS, whole=True)})


def upsert_windows(raw_batch: DataFrame, path: str, sizes: tuple[int, ...] = (SHORT_WINDOW_S, LONG_WINDOW_S)) -> None:
    """Merge one batch of raw view records into the stored windows; late views count in all
    their windows."""
    views = decode.valid_views(seen.unseen(raw_batch, path), columns=["seq", "_id", "title", "view_category", "ts"]).persist()
    delta = per_second(views).withColumn("sec_hour", hour_of(F.col("sec")))
    changed = touched(delta, sizes)
    stored = store.read(raw_batch.sparkSession, path, SECONDS_SCHEMA, "seconds").where(F.col("sec_hour").isin(changed.around))
    latest = [F.max_by("title", "last_seq").alias("title"), F.max("last_seq").alias("last_seq")]
    counts = [F.sum(c).alias(c) for c in CATEGORIES]
    seconds = stored.unionByName(delta).groupBy("sec_hour", "_id", "sec").agg(*latest, *counts).persist()
    _commit_windows(path, seconds, changed, {"seen": seen.also(views, path)})
    seconds.unpersist()
    views.unpersist()


def replace_seconds(
    fresh: DataFrame, path: str, size_s: int, beside: dict[str, store.Write], lo: int | None = None
) -> None:
    """Put new totals per movie and second in place of the stored ones, and recompute the
    windows they lie in, but none that starts before ``lo``.

    Stored hours that no window from ``lo`` on reaches are dropped."""
    spark = fresh.sparkSession
    fresh = fresh.withColumn("sec_hour", hour_of(F.col("sec"))).drop("max_ts")
    names = store.partitions(spark, path, "seconds") if lo is not None else []
    expired = [n for n in names if int(n.split("=")[1]) < lo // 3600]
    changed = touched(fresh, [size_s], lo)
    stored = store.read(spark, path, SECONDS_SCHEMA, "seconds").where(F.col("sec_hour").isin(changed.around))
    seconds = stored.join(fresh.hint("merge"), ["sec_hour", "_id", "sec"], "left_anti").unionByName(fresh).persist()
    _commit_windows(path, seconds, changed, beside, lo, expired)
    seconds.unpersist()


def _first_and_last(stored: DataFrame) -> DataFrame:
    ends = {"first": F.unix_seconds("window_start"), "last": F.unix_seconds(F.coalesce("last_start", "window_start"))}
    return stored.withColumns(ends)


def write_out_windows(spark: SparkSession, path: str) -> None:
    """Rewrites the hours that hold runs of windows, with a row for every window."""
    stored = store.read(spark, path, WINDOW_SCHEMA)
    with_runs = stored.where(F.col("last_start") > F.col("window_start")).select(*WINDOW_PARTITIONS).distinct()
    if with_runs.isEmpty():
        return
    runs = _first_and_last(stored.join(F.broadcast(with_runs), WINDOW_PARTITIONS, "left_semi"))
    rows = window_rows(runs).drop("window_end")
    store.commit(spark, path, {store.ROWS: store.Write(rows, WINDOW_PARTITIONS, gathered=True)})


def _listed(stored: DataFrame) -> DataFrame:
    """One row per window of the stored rows."""
    windows = _first_and_last(stored).withColumn("w", F.explode(F.sequence("first", "last")))
    end = F.timestamp_seconds(F.col("w") + F.col("window_size_s"))
    return windows.withColumns({"window_start": F.timestamp_seconds("w"), "window_end": end})


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The stored windows, with the date and hour they are stored under.

    A small file may stand for very many windows, so its rows are spread before they are listed."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = store.read(spark, path, WINDOW_SCHEMA).repartition(parts, "_id", "window_start")
    return _listed(stored).select(*WINDOW_STORE_COLUMNS, "window_date", "window_hour")


def read_movie_windows(
    spark: SparkSession, path: str, movie_id: int, start_from: datetime, start_to: datetime, size_s: int
) -> DataFrame:
    """One movie's windows with a start in [from, to]: reads the dates asked for, and there
    only its id."""
    first, last = F.lit(start_from), F.lit(start_to)
    dates = (F.col("window_size_s") == F.lit(size_s)) & F.col("window_date").between(F.to_date(first), F.to_date(last))
    stored = store.read(spark, path, WINDOW_SCHEMA).where(dates & (F.col("_id") == F.lit(movie_id)))
    return _listed(stored).where(F.col("window_start").between(first, last)).select(*WINDOW_COLUMNS)
