"""Shared DuckDB SQL fragments for the reference queries next to each operator.

The reference SQL states what an operator returns in plain set-based SQL over
the landed tables (registered as views named ``view_records``,
``like_records``, ``movie_requests`` and ``board_requests``). Tests run it in
DuckDB and compare with the Spark result.
"""

# Decodes both topics with the strict payload rules and attaches a reason.
CHECKED_TOPICS_CTE = """
views_parsed AS (
    SELECT seq, key, ts, value, TRY_CAST(value AS JSON) AS j FROM view_records
),
views_checked AS (
    SELECT seq, key, ts, value, j,
        CASE
            WHEN value IS NULL THEN 'no_payload'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
            WHEN json_type(j, '$._id') IS NULL OR json_type(j, '$.title') IS NULL
                OR json_type(j, '$.view_category') IS NULL THEN 'missing_field'
            WHEN json_type(j, '$._id') NOT IN ('BIGINT', 'UBIGINT')
                OR TRY_CAST(json_extract_string(j, '$._id') AS BIGINT) IS NULL
                OR json_type(j, '$.title') <> 'VARCHAR'
                OR json_type(j, '$.view_category') <> 'VARCHAR' THEN 'wrong_type'
        END AS reason
    FROM views_parsed
),
likes_parsed AS (
    SELECT seq, key, ts, value, TRY_CAST(value AS JSON) AS j FROM like_records
),
likes_checked AS (
    SELECT seq, key, ts, value, j,
        CASE
            WHEN value IS NULL THEN 'no_payload'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
            WHEN json_type(j, '$._id') IS NULL OR json_type(j, '$.score') IS NULL THEN 'missing_field'
            WHEN json_type(j, '$._id') NOT IN ('BIGINT', 'UBIGINT')
                OR TRY_CAST(json_extract_string(j, '$._id') AS BIGINT) IS NULL
                OR json_type(j, '$.score') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'wrong_type'
        END AS reason
    FROM likes_parsed
),
valid_views AS (
    SELECT DISTINCT seq, key, ts,
        CAST(json_extract_string(j, '$._id') AS BIGINT) AS _id,
        json_extract_string(j, '$.title') AS title,
        json_extract_string(j, '$.view_category') AS view_category
    FROM views_checked WHERE reason IS NULL
),
valid_likes AS (
    SELECT DISTINCT seq, key, ts,
        CAST(json_extract_string(j, '$._id') AS BIGINT) AS _id,
        CAST(json_extract(j, '$.score') AS DOUBLE) AS score
    FROM likes_checked WHERE reason IS NULL
)"""

# Only the views part, for queries that read the views topic alone.
VALID_VIEWS_CTE = CHECKED_TOPICS_CTE.split("likes_parsed AS")[0].rstrip().rstrip(",") + """,
valid_views AS (
    SELECT DISTINCT seq, key, ts,
        CAST(json_extract_string(j, '$._id') AS BIGINT) AS _id,
        json_extract_string(j, '$.title') AS title,
        json_extract_string(j, '$.view_category') AS view_category
    FROM views_checked WHERE reason IS NULL
)"""

# Views with 0/1 flags for the counted categories.
FLAGGED_VIEWS_CTE = """
flagged AS (
    SELECT *,
        CAST(view_category = 'start_only' AS BIGINT) AS f_start_only,
        CAST(view_category = 'half' AS BIGINT) AS f_half,
        CAST(view_category = 'full' AS BIGINT) AS f_full
    FROM valid_views
)"""

VIEW_TOTALS_CTE = """
view_totals AS (
    SELECT _id, arg_max(title, seq) AS title,
        SUM(f_start_only + f_half + f_full)::BIGINT AS view_count,
        SUM(f_start_only)::BIGINT AS start_only,
        SUM(f_half)::BIGINT AS half,
        SUM(f_full)::BIGINT AS "full"
    FROM flagged GROUP BY _id
)"""

PAIRS_CTE = """
pairs AS (
    SELECT v.seq AS view_seq, l.seq AS like_seq, v.key AS key, v._id AS _id,
        v.title AS title, v.view_category AS view_category, l.score AS score
    FROM valid_views v JOIN valid_likes l
      ON v.key = l.key
     AND l.ts BETWEEN v.ts - INTERVAL 5 SECOND AND v.ts + INTERVAL 5 SECOND
)"""

MEAN_SCORE_CTE = """
mean_score AS (
    SELECT _id, SUM(score) AS score_sum, COUNT(*)::BIGINT AS pair_count,
        SUM(score) / COUNT(*) AS mean_score
    FROM pairs GROUP BY _id
)"""
