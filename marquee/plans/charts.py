"""Views per movie and clock hour: hourly charts, and a forecast for the coming hour."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.timeutil import to_utc
from marquee.operators.sql_common import FLAGGED_VIEWS_CTE, VALID_VIEWS_CTE
from marquee.operators.views import count_columns, latest_title_and_counts, with_view_count
from marquee.plans import jobs, store
from marquee.schemas import BOARD_SIZE

FORECAST_AS_OF = datetime(2025, 11, 14, 23, 0, 0, tzinfo=timezone.utc)
HOUR_S = 3600
# A forecast is the mean of up to this many hours before it.
MOST_HOURS = 6


def hourly_charts(views: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The ``k`` most viewed movies of every UTC hour, with how they did in earlier charts."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(HOUR_S)) * F.lit(HOUR_S))
    counted = with_view_count(latest_title_and_counts(views.withColumn("hour_start", hour), "_id", "hour_start"), name="views")
    # Spark keeps the first k of every task before it gathers an hour's movies.
    order = Window.partitionBy("hour_start").orderBy(F.col("views").desc(), "_id")
    charts = counted.where("views > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    career = Window.partitionBy("_id").orderBy("hour_start")
    so_far = career.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    just_before = F.lag(F.unix_seconds("hour_start")).over(career) == F.unix_seconds("hour_start") - HOUR_S
    return charts.select(
        "hour_start",
        "rank",
        "_id",
        "title",
        "views",
        F.when(just_before, F.lag("rank").over(career)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count("*").over(so_far).alias("hours_on_chart"),
    )


def build_hourly_charts(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """The top ten of every hour, stored by date as ``hourly_charts``."""
    charts = hourly_charts(jobs.load_views(spark, landing_dir, columns=jobs.COUNTED_VIEW_COLUMNS))
    path = f"{store.job_root(spark, landing_dir, store_root)}/hourly_charts"
    return store.replace(charts.withColumn("date", F.to_date("hour_start")), path, ["date"]).drop("date")


# --- forecast ---------------------------------------------------------------------------


def recent_hours(views: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Per movie seen before ``as_of``: ``ago``, its counted views in each of the last
    ``hours`` hours, the latest first."""
    ago = F.floor((F.unix_micros(F.lit(to_utc(as_of))) - F.unix_micros("ts") - 1) / F.lit(HOUR_S * 1_000_000))
    per_hour = with_view_count(views.groupBy("_id", F.least(ago, F.lit(hours)).alias("h")).agg(*count_columns()))
    counts = [F.coalesce(F.sum(F.when(F.col("h") == h, F.col("view_count"))), F.lit(0)) for h in range(hours)]
    return per_hour.groupBy("_id").agg(F.array(*counts).alias("ago"))


def _mean(first: int, hours: int) -> Column:
    """Mean of ``hours`` entries of ``ago`` from ``first`` on."""
    return sum((F.col("ago")[first + h] for h in range(hours)), F.lit(0)) / F.lit(float(hours))


def forecast(views: DataFrame, as_of: datetime) -> DataFrame:
    """Each movie's expected views in the hour after ``as_of``.

    Views come at a steady rate with chance around it, so the mean of several hours tells
    more than the last one, until it is too old. How many hours to take is learned from the
    last full hour: the number that would have forecast it best over all movies."""
    movies = recent_hours(views, as_of, MOST_HOURS + 1).persist()
    errors = movies.agg(*[F.sum(F.abs(F.col("ago")[0] - _mean(1, h))) for h in range(1, MOST_HOURS + 1)]).first()
    best = min(range(MOST_HOURS), key=lambda h: errors[h] or 0) + 1
    return movies.select("_id", F.col("ago")[0].alias("last_hour_views"), _mean(0, best).alias("forecast_views"))


def forecast_error(forecasts: DataFrame, views: DataFrame, as_of: datetime) -> DataFrame:
    """Absolute error summed over all movies, of the forecast and of the last hour's views as
    one, by the ``views`` that have followed; ``through`` is the latest of these."""
    followed = with_view_count(views.groupBy("_id").agg(F.max("ts").alias("ts"), *count_columns()))
    both = forecasts.join(followed, "_id", "left").fillna(0, ["view_count"])
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("view_count"))).cast("double")
    through = F.max("ts").alias("through")
    return both.agg(F.lit(to_utc(as_of)).alias("as_of"), through, off("forecast_views").alias("error"), off("last_hour_views").alias("last_hour_error"))


def forecast_views(
    spark: SparkSession, landing_dir: str, as_of: datetime = FORECAST_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Every movie's views in the hour before ``as_of`` and their forecast for the hour after it.

    Stored as ``forecasts``; once views of that hour have landed, the forecast's error is
    stored as ``forecast_errors``."""
    root = store.job_root(spark, landing_dir, store_root)
    columns = ["seq", "ts", "_id", "view_category"]
    before = jobs.load_views(spark, landing_dir, F.col("ts") < F.lit(to_utc(as_of)), columns)
    stored = store.replace(forecast(before, as_of), f"{root}/forecasts")
    in_hour = (F.col("ts") >= F.lit(to_utc(as_of))) & (F.col("ts") < F.lit(to_utc(as_of) + timedelta(hours=1)))
    followed = jobs.load_views(spark, landing_dir, in_hour, columns)
    if not followed.isEmpty():
        store.replace(forecast_error(stored, followed, as_of), f"{root}/forecast_errors")
    return stored


# --- reference SQL -----------------------------------------------------------

BUILD_HOURLY_CHARTS_SQL = f"""
WITH {VALID_VIEWS_CTE}, {FLAGGED_VIEWS_CTE},
hours AS (
    SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, _id, arg_max(title, seq) AS title,
        SUM(f_start_only + f_half + f_full)::BIGINT AS views
    FROM flagged GROUP BY ALL
),
charts AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, _id)::INT AS "rank"
    FROM hours WHERE views > 0 QUALIFY "rank" <= 10
)
SELECT c.hour_start, c."rank", c._id, c.title, c.views, p."rank" AS previous_rank,
    (SELECT MIN(e."rank") FROM charts e WHERE e._id = c._id AND e.hour_start <= c.hour_start) AS peak_rank,
    (SELECT COUNT(*) FROM charts e WHERE e._id = c._id AND e.hour_start <= c.hour_start) AS hours_on_chart
FROM charts c LEFT JOIN charts p ON p._id = c._id AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
"""
