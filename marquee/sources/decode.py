"""Strict decoding of topic payloads into typed rows, with a quarantine.

A view payload must be a JSON object holding ``_id`` as a JSON integer (no
fraction or exponent, 64-bit), ``title`` and ``view_category`` as JSON strings.
A like payload needs ``_id`` the same way and ``score`` as any JSON number.
Extra fields are ignored. Each rejected record gets the first reason that
applies: ``no_payload``, ``not_json``, ``missing_field``, ``wrong_type``.

Replays -- several landed rows with the same ``seq`` -- are one record. They
are collapsed after decoding and after any row filter, so the shuffle on
``seq`` carries only the surviving, projected columns; copies are identical,
so which copy survives does not matter.

Each payload is parsed exactly once. The parsed object is produced by a
one-row ``explode``: the optimizer pushes a ``reason IS NULL`` filter through
plain projections by inlining them, which would repeat the parse for every
field check, but it cannot inline a generator's output.

Replays are collapsed with a hash ``distinct`` over the projected columns:
the tables promise that rows equal in ``seq`` are copies, so the decoded
columns of copies are equal too, and a hash aggregate avoids the sort that
``dropDuplicates`` (``first`` over strings) needs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.jsonchecks import (
    enclosed,
    field,
    field_as,
    has_fields,
    is_json_integer,
    is_json_number,
    is_json_string,
    is_object,
)
from marquee.operators.sql_common import CHECKED_TOPICS_CTE
from marquee.schemas import LIKES_TOPIC, MISSING_FIELD, NO_PAYLOAD, NOT_JSON, VIEWS_TOPIC, WRONG_TYPE

VIEW_FIELDS = {"_id": "bigint", "title": "string", "view_category": "string"}
LIKE_FIELDS = {"_id": "bigint", "score": "double"}


def _parse(raw: DataFrame) -> DataFrame:
    """Adds ``_parsed``, the payload as ``jsonchecks`` reads it."""
    return raw.select("*", F.explode(F.array(enclosed("value"))).alias("_parsed"))


def _view_types(parsed: Column) -> Column:
    return is_json_integer(parsed, "_id") & is_json_string(parsed, "title") & is_json_string(parsed, "view_category")


def _like_types(parsed: Column) -> Column:
    return is_json_integer(parsed, "_id") & is_json_number(parsed, "score")


def _decode(raw: DataFrame, fields: dict[str, str], types: Callable[[Column], Column]) -> DataFrame:
    parsed = F.col("_parsed")
    missing = reduce(Column.__or__, [field(parsed, name).isNull() for name in fields])
    reason = (
        F.when(has_fields(parsed, "value", types(parsed)), F.lit(None).cast("string"))
        .when(F.col("value").isNull(), F.lit(NO_PAYLOAD))
        .when(~F.coalesce(is_object(parsed, "value"), F.lit(False)), F.lit(NOT_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .otherwise(F.lit(WRONG_TYPE))
    )
    reasoned = _parse(raw).select("seq", "key", "ts", "value", reason.alias("reason"), "_parsed")
    typed = [F.when(F.col("reason").isNull(), field_as(parsed, n, kind)).alias(n) for n, kind in fields.items()]
    return reasoned.select("seq", "key", "ts", "value", "reason", *typed)


def decode_views(raw: DataFrame) -> DataFrame:
    """Raw view records plus ``reason`` (null when valid) and the typed fields
    (null when invalid). One row per landed row; replays are not collapsed."""
    return _decode(raw, VIEW_FIELDS, _view_types)


def decode_likes(raw: DataFrame) -> DataFrame:
    """Raw like records plus ``reason`` and the typed ``_id`` and ``score``."""
    return _decode(raw, LIKE_FIELDS, _like_types)


def _valid(
    raw: DataFrame,
    fields: dict[str, str],
    types: Callable[[Column], Column],
    predicate: Column | None,
    columns: list[str] | None,
    dedupe: bool,
) -> DataFrame:
    """Valid records only: these need no reason, which saves most of the checks."""
    parsed = F.col("_parsed")
    rows = _parse(raw).where(has_fields(parsed, "value", types(parsed)))
    rows = rows.select(*raw.columns, *[field_as(parsed, n, kind).alias(n) for n, kind in fields.items()])
    if predicate is not None:
        rows = rows.where(predicate)
    columns = columns or ["seq", "key", "ts", *fields]
    rows = rows.select(*columns) if "seq" in columns else rows.select("seq", *columns)
    return rows.distinct() if dedupe else rows


def valid_views(
    raw: DataFrame,
    predicate: Column | None = None,
    columns: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Typed views, one row per valid record: seq, key, ts, _id, title, view_category.

    ``predicate`` filters decoded rows before replays are collapsed, so a
    time or movie filter shrinks the shuffle; ``columns`` prunes what the
    shuffle carries (``seq`` is always kept).
    """
    return _valid(raw, VIEW_FIELDS, _view_types, predicate, columns, dedupe)


def valid_likes(
    raw: DataFrame,
    predicate: Column | None = None,
    columns: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Typed likes, one row per valid record: seq, key, ts, _id, score."""
    return _valid(raw, LIKE_FIELDS, _like_types, predicate, columns, dedupe)


def rejected(decoded: DataFrame, topic: str) -> DataFrame:
    """Quarantine rows of one decoded topic: topic, seq, value, reason."""
    return (
        decoded.where(F.col("reason").isNotNull())
        .select(F.lit(topic).alias("topic"), "seq", "value", "reason")
        .distinct()
    )


def quarantine(view_records: DataFrame, like_records: DataFrame, fail: bool = False) -> DataFrame:
    """Every rejected view or like record once, with its reason; with ``fail``, an error for the first."""
    views, likes = decode_views(view_records), decode_likes(like_records)
    if fail:
        views, likes = strict(views, VIEWS_TOPIC), strict(likes, LIKES_TOPIC)
    return rejected(views, VIEWS_TOPIC).unionByName(rejected(likes, LIKES_TOPIC))


def strict(decoded: DataFrame, topic: str) -> DataFrame:
    """Fail the job on the first rejected record instead of quarantining it.

    The check is an expression in the same plan (``raise_error``), so it
    runs on executors while the rows stream through, with no extra pass.
    """
    failure = F.raise_error(
        F.concat(
            F.lit(f"rejected {topic} record seq="),
            F.col("seq").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
    )
    return decoded.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))


# --- reference SQL -----------------------------------------------------------

VALIDATE_RECORDS_SQL = f"""
WITH {CHECKED_TOPICS_CTE}
SELECT DISTINCT 'views' AS topic, seq, value, reason FROM views_checked WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'likes' AS topic, seq, value, reason FROM likes_checked WHERE reason IS NOT NULL
"""
