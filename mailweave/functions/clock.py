"""Date and time helpers. All timestamps are naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC_ZONE = "America/Los_Angeles"
INDIA_ZONE = "Asia/Kolkata"

# Production runs submitted at or after this hour, Pacific time, use the date in India.
ROLLOVER_HOUR = 21


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def pacific_time(utc_ts: Column) -> Column:
    """Convert a UTC timestamp to Pacific time, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(PACIFIC_ZONE), utc_ts)


def india_date(utc_ts: Column) -> Column:
    """Convert a UTC timestamp to the local date in India."""
    return F.convert_timezone(F.lit("UTC"), F.lit(INDIA_ZONE), utc_ts).cast("date")


def production_date(utc_ts: Column, rollover: bool = True) -> Column:
    """Return the launch date of a production run submitted at `utc_ts`.

    This is the Pacific date. With `rollover`, runs submitted at or after `ROLLOVER_HOUR` Pacific
    time use the date in India instead.
    """
    pacific_ts = pacific_time(utc_ts)
    should_roll_over = F.lit(rollover) & (F.hour(pacific_ts) >= ROLLOVER_HOUR)
    return F.when(should_roll_over, india_date(utc_ts)).otherwise(
        pacific_ts.cast("date")
    )


def parse_strict_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd, returning null for malformed or invalid dates."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock difference in seconds, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def time_bucket_start(timestamp: Column, interval: timedelta) -> Column:
    """Floor `timestamp` to a time bucket of size `interval`. Buckets restart at midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    bucket_index = F.floor(
        seconds_between(midnight, timestamp) / int(interval.total_seconds())
    )
    return midnight + F.lit(interval) * bucket_index
