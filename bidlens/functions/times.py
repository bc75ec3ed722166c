"""UTC time features from epoch milliseconds.

Only integer and date arithmetic is used, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999

# SQL expressions for the minute index of an event and of a flat bid (which has no year column).
EVENT_MINUTE_SQL = f"eventTimestamp div {MINUTE_MS}"
BID_MINUTE_SQL = "((month * 32 + dayOfMonth) * 24 + hour) * 60 + minute"


def valid_epoch_millis(millis: Column) -> Column:
    """Return ``millis`` if it falls within the years 1 to 9999, otherwise null."""
    return F.when(millis.between(EARLIEST_MS, LATEST_MS), millis)


def periods_since_epoch(millis: Column, period_ms: int) -> Column:
    """Count whole periods since the epoch (negative before it); null for an invalid timestamp."""
    return F.floor(valid_epoch_millis(millis) / period_ms)


def event_time(millis: Column) -> Column:
    """Return the event timestamp with millisecond precision."""
    return F.timestamp_millis(valid_epoch_millis(millis))


def event_day(millis: Column) -> Column:
    """Return the UTC date of an event."""
    return F.date_from_unix_date(periods_since_epoch(millis, DAY_MS).cast("int"))


def event_hour(millis: Column) -> Column:
    """Return the UTC hour of an event, from 0 to 23."""
    return F.pmod(periods_since_epoch(millis, HOUR_MS), F.lit(24)).cast("int")


def calendar_features(millis: Column) -> dict[str, Column]:
    """Return the five calendar features by name. Day of week is 1 (Sunday) to 7 (Saturday)."""
    day = event_day(millis)
    return {
        "month": F.month(day),
        "dayOfMonth": F.dayofmonth(day),
        "hour": event_hour(millis),
        "minute": F.pmod(periods_since_epoch(millis, MINUTE_MS), F.lit(60)).cast("int"),
        "dayofweek": F.dayofweek(day),
    }
