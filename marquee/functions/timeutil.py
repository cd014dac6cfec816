"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(instant: datetime | str) -> datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def ceil_to_second(instant: datetime) -> datetime:
    """Round an instant up to a whole second."""
    instant = to_utc(instant)
    whole = instant.replace(microsecond=0)
    return whole if whole == instant else whole + timedelta(seconds=1)


def epoch_seconds(ts: str | Column = "ts") -> Column:
    """Whole seconds since the Unix epoch, floored (also before 1970)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def ceil_seconds_col(ts: str | Column) -> Column:
    """Column form of ``ceil_to_second``, as epoch seconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.ceil(F.unix_micros(c) / F.lit(1_000_000)).cast("bigint")
