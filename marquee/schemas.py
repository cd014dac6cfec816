"""Declared schemas and fixed vocabulary of the audience topics."""

from __future__ import annotations

from datetime import datetime, timezone

# The raw envelope of a topic record as it lands: log position, record key,
# producer time and the JSON payload text.
RAW_TOPIC_SCHEMA = "seq BIGINT, key STRING, ts TIMESTAMP, value STRING"

MOVIE_REQUEST_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, movie_ref STRING"
BOARD_REQUEST_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, page_id BIGINT, target STRING"
PARTITION_RECORD_SCHEMA = "partition BIGINT, offset BIGINT, key STRING, ts TIMESTAMP, value STRING"
PARTITION_COMMIT_SCHEMA = "commit_id BIGINT, committed_at TIMESTAMP, partition BIGINT, position BIGINT"

# Typed rows after decoding.
VIEW_SCHEMA = "seq BIGINT, key STRING, ts TIMESTAMP, _id BIGINT, title STRING, view_category STRING"
LIKE_SCHEMA = "seq BIGINT, key STRING, ts TIMESTAMP, _id BIGINT, score DOUBLE"

# Topic names as they appear in the quarantine table.
VIEWS_TOPIC = "views"
LIKES_TOPIC = "likes"

# Landed table names, one parquet folder each under a landing directory.
VIEW_RECORDS = "view_records"
LIKE_RECORDS = "like_records"
MOVIE_REQUESTS = "movie_requests"
BOARD_REQUESTS = "board_requests"
PARTITION_RECORDS = "partition_records"
PARTITION_COMMITS = "partition_commits"

# The viewing categories that are counted, in report order. Any other text is
# kept on the record but counts nowhere.
CATEGORIES = ("start_only", "half", "full")

# Report horizons: name and length in seconds.
HORIZONS = (("last_minute", 60), ("last_five_minutes", 300))

# Hopping windows kept by the stream application: size in seconds, 1 s hop.
SHORT_WINDOW_S = 60
LONG_WINDOW_S = 300

# Likes pair with views of the same record key at most this far apart.
JOIN_BAND_S = 5

# Leaderboard length.
BOARD_SIZE = 10

# Dashboard leaderboard targets, as the dashboard requests them.
BEST_SCORE_TARGET = "leaderboardBestScore"
WORST_SCORE_TARGET = "leaderboardWorstScore"
BEST_VIEW_TARGET = "leaderboardBestView"
WORST_VIEW_TARGET = "leaderboardWorstView"
BOARD_TARGETS = (BEST_SCORE_TARGET, WORST_SCORE_TARGET, BEST_VIEW_TARGET, WORST_VIEW_TARGET)

# Default lateness bounds: one day minus the window size.
LATENESS_1M_S = 86_400 - SHORT_WINDOW_S
LATENESS_5M_S = 86_400 - LONG_WINDOW_S

# Default report instant: the end of the evening the landed data covers.
DEFAULT_AS_OF = datetime(2025, 11, 15, 0, 0, 0, tzinfo=timezone.utc)

# Rejection reasons, in the order they are tested.
NO_PAYLOAD = "no_payload"
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
