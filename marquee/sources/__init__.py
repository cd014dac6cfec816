"""Reading and decoding the raw topics and request logs."""

from marquee.sources.decode import (
    decode_likes,
    decode_views,
    quarantine,
    rejected,
    valid_likes,
    valid_views,
)
from marquee.sources.landed import (
    read_board_requests,
    read_like_records,
    read_movie_requests,
    read_view_records,
    stream_landed,
)

__all__ = [
    "decode_likes",
    "decode_views",
    "quarantine",
    "rejected",
    "valid_likes",
    "valid_views",
    "read_board_requests",
    "read_like_records",
    "read_movie_requests",
    "read_view_records",
    "stream_landed",
]
