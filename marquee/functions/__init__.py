"""Reusable column expressions; every one stays inside Spark's JVM codegen."""

from marquee.functions.categories import category_flags, counted_flag
from marquee.functions.ids import movie_id_from_text, parse_movie_id
from marquee.functions.jsonchecks import enclosed, json_type
from marquee.functions.timeutil import ceil_to_second, epoch_seconds, to_utc

__all__ = [
    "category_flags",
    "counted_flag",
    "movie_id_from_text",
    "parse_movie_id",
    "enclosed",
    "json_type",
    "ceil_to_second",
    "epoch_seconds",
    "to_utc",
]
