"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Most Spark time functions convert through the session time zone, which shifts timestamps that fall in a
daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelwatch.functions.columns import as_column

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def span(**kwargs: float) -> Column:
    """Build an interval literal from ``timedelta`` keyword arguments."""
    return F.lit(timedelta(**kwargs))


def epoch_micros(timestamp: Column | str) -> Column:
    return F.call_function(
        "div", as_column(timestamp) - timestamp_literal(_EPOCH), span(microseconds=1)
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(_EPOCH) + span(microseconds=1) * micros


def epoch_seconds(timestamp: Column | str) -> Column:
    return F.call_function(
        "div", as_column(timestamp) - timestamp_literal(_EPOCH), span(seconds=1)
    )


def window_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window of length ``minutes`` that contains ``timestamp``."""
    micros_into_window = F.pmod(epoch_micros(timestamp), F.lit(minutes * 60_000_000))
    return as_column(timestamp) - span(microseconds=1) * micros_into_window


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    return F.trunc(day_of(timestamp), "month")
