"""Event-time parsing that does not depend on the session time zone.

Event times are text without a zone. Only ``yyyy-MM-dd HH:mm:ss`` is readable;
any other text (another layout, stray spaces, impossible dates) is unreadable
and yields null. Parsed values are ``TIMESTAMP_NTZ`` so calendar fields are the
same whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import DAY_END_HOUR, DAY_START_HOUR

EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; null for anything else."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_seconds_ntz(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, read as UTC."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86400)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
        + F.second(ts)
    )


def event_slot(text: Column, slot_seconds: int) -> Column:
    """Slot number ``floor(epoch seconds / slot_seconds)`` of an event-time text; null when unreadable."""
    secs = epoch_seconds_ntz(parse_event_time(text))
    return F.floor(secs / F.lit(slot_seconds)).cast("bigint")


def arrival_slot(ts: Column, slot_seconds: int) -> Column:
    """Slot number of a broker timestamp (an instant): ``floor(epoch seconds / slot_seconds)``."""
    return F.floor(F.unix_micros(ts) / F.lit(slot_seconds * 1_000_000)).cast("bigint")


def day_of_week0(ts: Column) -> Column:
    """Day of week 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(ts) - F.lit(1)


def is_day_hour(hour: Column) -> Column:
    """True for day-time hours; false for night hours and for unknown hours."""
    return F.coalesce(hour.between(DAY_START_HOUR, DAY_END_HOUR), F.lit(False))


def is_weekend_day(ts: Column) -> Column:
    """True on Saturday and Sunday; false on weekdays and for unknown dates."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))
