"""Per-movie view aggregates: the all-time store and its audits.

Every function takes typed, de-duplicated views (``sources.valid_views``) and
aggregates with built-in expressions, so Spark plans a partial aggregate on
each input partition before the shuffle on ``_id``: a movie holding a large
share of all views costs one partial row per partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.categories import category_flags, counted_flag
from marquee.operators.sql_common import FLAGGED_VIEWS_CTE, VALID_VIEWS_CTE, VIEW_TOTALS_CTE
from marquee.schemas import CATEGORIES


def classify_views(views: DataFrame) -> DataFrame:
    """One row per view: seq, _id, counted and a 0/1 column per counted category."""
    flags = category_flags("view_category")
    return views.select(
        "seq",
        "_id",
        counted_flag("view_category").alias("counted"),
        *[flags[c].alias(c) for c in CATEGORIES],
    )


def rekey_by_movie(views: DataFrame) -> DataFrame:
    """Views keyed by the payload's movie id; the record key is dropped."""
    return views.select("_id", "seq", "ts", "title", "view_category")


def count_columns(prefix: str = "", when: Column | None = None) -> list[Column]:
    """Aggregate expressions: view_count and one count per counted category.

    ``when`` restricts the counted rows (e.g. a time horizon) inside the same
    aggregate, so several horizons share one pass over the data.
    """
    flags = category_flags("view_category")
    counts = []
    for c in CATEGORIES:
        flag = flags[c] if when is None else F.when(when, flags[c]).otherwise(0)
        counts.append(F.sum(flag).cast("bigint").alias(f"{prefix}{c}"))
    return counts


def with_view_count(df: DataFrame, prefix: str = "", name: str = "view_count") -> DataFrame:
    total = sum((F.col(f"{prefix}{c}") for c in CATEGORIES), F.lit(0).cast("bigint"))
    return df.withColumn(name, total)


def category_counts(views: DataFrame) -> DataFrame:
    """_id, view_count, start_only, half, full over all views of each movie."""
    agg = views.groupBy("_id").agg(*count_columns())
    return with_view_count(agg).select("_id", "view_count", *CATEGORIES)


def latest_title_and_counts(views: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: the title of the highest seq, that last_seq, and a count per category.

    Picking a text by its position makes Spark sort its input, so views are first
    counted per title, which is a hash aggregate and leaves few rows to pick from."""
    per_title = views.groupBy(*keys, "title").agg(F.max("seq").alias("last_seq"), *count_columns())
    return per_title.groupBy(*keys).agg(
        F.max_by("title", "last_seq").alias("title"),
        F.max("last_seq").alias("last_seq"),
        *[F.sum(c).alias(c) for c in CATEGORIES],
    )


def latest_title(views: DataFrame) -> DataFrame:
    """_id and the title of the movie's view with the highest seq."""
    per_title = views.groupBy("_id", "title").agg(F.max("seq").alias("last_seq"))
    return per_title.groupBy("_id").agg(F.max_by("title", "last_seq").alias("title"))


def view_totals(views: DataFrame) -> DataFrame:
    """The all-time store: _id, title (latest by seq), view_count and per-category counts.

    Views with an unknown category still give the movie a row (counts 0)."""
    return with_view_count(latest_title_and_counts(views, "_id")).select("_id", "title", "view_count", *CATEGORIES)


def distinct_titles(views: DataFrame) -> DataFrame:
    """Every distinct title string, compared exactly."""
    return views.select("title").distinct()


def title_history(views: DataFrame) -> DataFrame:
    """Every (movie, title) pair with its record count and first/last seq and ts."""
    return views.groupBy("_id", "title").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def unknown_category_audit(views: DataFrame) -> DataFrame:
    """Per raw category text that is not counted: records and distinct movies."""
    unknown = views.where(counted_flag("view_category") == 0)
    # Two-level distinct count: Spark first collapses (category, _id) pairs,
    # so a hot category does not gather its movie ids in one task.
    return unknown.groupBy("view_category").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("_id").alias("movies")
    )


def key_mismatch_audit(views: DataFrame) -> DataFrame:
    """Movies with records whose key is null or not the exact decimal text of _id."""
    null_key = F.col("key").isNull()
    other_key = F.col("key").isNotNull() & (F.col("key") != F.col("_id").cast("string"))
    agg = views.groupBy("_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(null_key).alias("null_keys"),
        F.count_if(other_key).alias("other_keys"),
    )
    return agg.where((F.col("null_keys") > 0) | (F.col("other_keys") > 0))


# --- reference SQL -----------------------------------------------------------

INGEST_VIEWS_SQL = f"""
WITH {VALID_VIEWS_CTE}
SELECT seq, key, ts, _id, title, view_category FROM valid_views
"""

CLASSIFY_VIEWS_SQL = f"""
WITH {VALID_VIEWS_CTE}, {FLAGGED_VIEWS_CTE}
SELECT seq, _id, (f_start_only + f_half + f_full)::INT AS counted,
    f_start_only::INT AS start_only, f_half::INT AS half, f_full::INT AS "full"
FROM flagged
"""

REKEY_BY_MOVIE_SQL = f"""
WITH {VALID_VIEWS_CTE}
SELECT _id, seq, ts, title, view_category FROM valid_views
"""

VIEW_TOTALS_SQL = f"""
WITH {VALID_VIEWS_CTE}, {FLAGGED_VIEWS_CTE}, {VIEW_TOTALS_CTE}
SELECT * FROM view_totals
"""

CATEGORY_COUNTS_SQL = f"""
WITH {VALID_VIEWS_CTE}, {FLAGGED_VIEWS_CTE}, {VIEW_TOTALS_CTE}
SELECT _id, view_count, start_only, half, "full" FROM view_totals
"""

LATEST_TITLE_SQL = f"""
WITH {VALID_VIEWS_CTE}
SELECT _id, arg_max(title, seq) AS title FROM valid_views GROUP BY _id
"""

DISTINCT_TITLES_SQL = f"""
WITH {VALID_VIEWS_CTE}
SELECT DISTINCT title FROM valid_views
"""

TITLE_HISTORY_SQL = f"""
WITH {VALID_VIEWS_CTE}
SELECT _id, title, COUNT(*)::BIGINT AS records, MIN(seq) AS first_seq, MAX(seq) AS last_seq,
    MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM valid_views GROUP BY _id, title
"""

UNKNOWN_CATEGORY_AUDIT_SQL = f"""
WITH {VALID_VIEWS_CTE}
SELECT view_category, COUNT(*)::BIGINT AS records, COUNT(DISTINCT _id)::BIGINT AS movies
FROM valid_views
WHERE view_category NOT IN ('start_only', 'half', 'full')
GROUP BY view_category
"""

KEY_MISMATCH_AUDIT_SQL = f"""
WITH {VALID_VIEWS_CTE}
SELECT _id, COUNT(*)::BIGINT AS records,
    COUNT(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
    COUNT(*) FILTER (WHERE key IS NOT NULL AND key <> CAST(_id AS VARCHAR))::BIGINT AS other_keys
FROM valid_views GROUP BY _id
HAVING COUNT(*) FILTER (WHERE key IS NULL OR key <> CAST(_id AS VARCHAR)) > 0
"""
