"""Timestamp helpers. Values are timezone-naive, interpreted as UTC and independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Clock = Callable[[], datetime]

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(ts: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. Timezone-aware values are converted to UTC first."""
    if ts.tzinfo:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(' ')}'")


def from_epoch_micros(micros: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def to_epoch_micros(column: str) -> Column:
    return F.timestamp_diff("MICROSECOND", timestamp_literal(_EPOCH), column)


def truncate_to_second(column: str) -> Column:
    return F.timestamp_add(
        "SECOND",
        F.timestamp_diff("SECOND", timestamp_literal(_EPOCH), column),
        timestamp_literal(_EPOCH),
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.to_date(column), "month")
