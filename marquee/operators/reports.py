"""Per-movie reports: all-time, last-minute and last-five-minutes counts.

``movie_report`` answers the report for every movie at one instant in a single
aggregation: the horizons are conditions inside the aggregate, not separate
scans or window expansions. ``movie_report_from_stores`` reproduces how the
report endpoint reads the stored tables (all-time row plus the earliest
stored window starting one window length before the instant).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.timeutil import to_utc
from marquee.operators.sql_common import FLAGGED_VIEWS_CTE, VALID_VIEWS_CTE
from marquee.operators.views import count_columns, with_view_count
from marquee.operators.windows import first_window_in_range, horizon_bounds
from marquee.schemas import CATEGORIES, DEFAULT_AS_OF, HORIZONS

REPORT_PREFIXES = ("past", *[name for name, _ in HORIZONS])
REPORT_COLUMNS = [
    "_id",
    "title",
    "view_count",
    *[f"{p}_{c}" for p in REPORT_PREFIXES for c in CATEGORIES],
]


def movie_report(views: DataFrame, as_of: datetime = DEFAULT_AS_OF, title_from: str = "past") -> DataFrame:
    """One row per movie with a view before ``as_of``.

    ``views`` should already be limited to ``ts < as_of`` (see
    ``visible_before``) so the filter reaches the scan. ``title_from="past"``
    titles each movie by its latest visible view; ``"last_minute"`` takes the
    latest view of the last minute, or "" when there is none, as the original
    endpoint did.
    """
    views = views.where(visible_before(as_of))
    aggs = [*count_columns("past_")]
    in_horizon = {}
    for name, length in HORIZONS:
        start, _ = horizon_bounds(as_of, length)
        in_horizon[name] = F.col("ts") >= F.lit(start)
        aggs += count_columns(f"{name}_", in_horizon[name])
    if title_from != "past" and title_from not in in_horizon:
        raise ValueError(f"unknown title horizon: {title_from!r}")
    seq = F.col("seq") if title_from == "past" else F.when(in_horizon[title_from], F.col("seq"))
    # Counted per title first: picking a text by its position sorts its input.
    per_title = views.groupBy("_id", "title").agg(F.max(seq).alias("last_seq"), *aggs)
    title = F.coalesce(F.max_by("title", "last_seq"), F.lit(""))
    counts = [F.sum(f"{p}_{c}").alias(f"{p}_{c}") for p in REPORT_PREFIXES for c in CATEGORIES]
    agg = per_title.groupBy("_id").agg(title.alias("title"), *counts)
    return with_view_count(agg, "past_").select(*REPORT_COLUMNS)


def visible_before(as_of: datetime = DEFAULT_AS_OF) -> F.Column:
    """Predicate on the raw envelope: records with ts before the instant."""
    return F.col("ts") < F.lit(to_utc(as_of))


def nest_report(report: DataFrame) -> DataFrame:
    """_id, title, view_count and Stats: a map from horizon name to its counts."""
    entries = []
    for prefix in REPORT_PREFIXES:
        entries += [F.lit(prefix), F.struct(*[F.col(f"{prefix}_{c}").alias(c) for c in CATEGORIES])]
    return report.select("_id", "title", "view_count", F.create_map(*entries).alias("Stats"))


def report_json(nested: DataFrame) -> DataFrame:
    """_id and the JSON document the report endpoint returns."""
    return nested.select("_id", F.to_json(F.struct("_id", "title", "view_count", "Stats")).alias("json"))


def movie_report_from_stores(
    totals: DataFrame, views: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report per movie of ``totals`` (the all-time store) with each horizon
    taken from the earliest stored window starting in
    ``[as_of - size, as_of - size + 1 s]``; zeros when there is none."""
    as_of = to_utc(as_of)
    report = totals.select(
        "_id", "title", "view_count", *[F.col(c).alias(f"past_{c}") for c in CATEGORIES]
    )
    for name, length in HORIZONS:
        lo = as_of - timedelta(seconds=length)
        hi = lo + timedelta(seconds=1)
        first = first_window_in_range(views, totals, length, lo, hi)
        report = report.join(
            first.select("_id", *[F.col(c).alias(f"{name}_{c}") for c in CATEGORIES]), "_id", "left"
        )
    return report.select(*REPORT_COLUMNS)


# --- reference SQL -----------------------------------------------------------

# The default instant and its horizons, written out for DuckDB.
_AS_OF = "TIMESTAMPTZ '2025-11-15 00:00:00+00'"
_LM_START = "TIMESTAMPTZ '2025-11-14 23:59:00+00'"
_L5_START = "TIMESTAMPTZ '2025-11-14 23:55:00+00'"


def _report_sql(title_expr: str) -> str:
    return f"""
WITH {VALID_VIEWS_CTE}, {FLAGGED_VIEWS_CTE},
visible AS (
    SELECT *, ts >= {_LM_START} AS in_lm, ts >= {_L5_START} AS in_l5
    FROM flagged WHERE ts < {_AS_OF}
)
SELECT _id, {title_expr} AS title,
    SUM(f_start_only + f_half + f_full)::BIGINT AS view_count,
    SUM(f_start_only)::BIGINT AS past_start_only,
    SUM(f_half)::BIGINT AS past_half,
    SUM(f_full)::BIGINT AS past_full,
    SUM(f_start_only) FILTER (WHERE in_lm) AS last_minute_start_only,
    SUM(f_half) FILTER (WHERE in_lm) AS last_minute_half,
    SUM(f_full) FILTER (WHERE in_lm) AS last_minute_full,
    SUM(f_start_only) FILTER (WHERE in_l5) AS last_five_minutes_start_only,
    SUM(f_half) FILTER (WHERE in_l5) AS last_five_minutes_half,
    SUM(f_full) FILTER (WHERE in_l5) AS last_five_minutes_full
FROM visible GROUP BY _id
"""


def _coalesced(sql: str) -> str:
    cols = ", ".join(
        f"COALESCE({p}_{c}, 0)::BIGINT AS {p}_{c}" for p in ("last_minute", "last_five_minutes") for c in CATEGORIES
    )
    past = ", ".join(f"past_{c}" for c in CATEGORIES)
    return f"SELECT _id, title, view_count, {past}, {cols} FROM ({sql}) r"


MOVIE_REPORT_SQL = _coalesced(_report_sql("arg_max(title, seq)"))

MOVIE_REPORT_REFERENCE_TITLE_SQL = _coalesced(
    _report_sql("COALESCE(arg_max(title, seq) FILTER (WHERE in_lm), '')")
)


def _horizon_sql(start: str) -> str:
    return f"""
WITH {VALID_VIEWS_CTE}, {FLAGGED_VIEWS_CTE}
SELECT _id, arg_max(title, seq) AS title,
    SUM(f_start_only + f_half + f_full)::BIGINT AS view_count,
    SUM(f_start_only)::BIGINT AS start_only, SUM(f_half)::BIGINT AS half, SUM(f_full)::BIGINT AS "full"
FROM flagged WHERE ts >= {start} AND ts < {_AS_OF}
GROUP BY _id
"""


VIEWS_LAST_MINUTE_SQL = _horizon_sql(_LM_START)
VIEWS_LAST_FIVE_MINUTES_SQL = _horizon_sql(_L5_START)

TRENDING_LAST_FIVE_MINUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY view_count DESC, _id)::INT AS rank, _id, title, view_count AS views
FROM ({VIEWS_LAST_FIVE_MINUTES_SQL}) h
ORDER BY view_count DESC, _id LIMIT 10
"""
