"""Timestamp, date and age helpers. All use naive UTC and ignore the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayofmonth,
    floor,
    isnull,
    lit,
    month,
    when,
)

from tablewright.functions.text import full_match

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400

_ISO_INSTANT_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
)


def time_literal(moment: datetime) -> Column:
    """Build a timestamp literal. ``F.lit`` would interpret a naive ``datetime`` as local time."""
    return lit(naive_utc(moment).isoformat()).cast("timestamp_ntz")


def naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. A naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def in_time_range(
    time_col: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. Null is treated as later than any time."""
    meets_start = (
        isnull(time_col) | (col(time_col) >= time_literal(start))
        if start
        else lit(True)
    )
    return meets_start & (col(time_col) < time_literal(end)) if end else meets_start


def load_timestamp(load_time: datetime | None = None) -> Column:
    """Return ``load_time`` (default: now) as a literal, so it is stable across task retries."""
    return time_literal(load_time or datetime.now(UTC))


def from_epoch_seconds(seconds: Column) -> Column:
    return time_literal(EPOCH) + seconds.cast("interval second")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    return floor((timestamp - time_literal(EPOCH)).cast("decimal(20,6)")).cast("bigint")


def parse_instant(text: Column) -> Column:
    """Parse a timestamp like ``1990-05-17T08:30:00.000Z``; null for other formats or invalid dates."""
    return when(full_match(text, _ISO_INSTANT_PATTERN), text.try_cast("timestamp_ntz"))


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def birthday_in_year(year: Column, birth_ts: Column) -> Column:
    """Return the anniversary of ``birth_ts`` in ``year`` as a timestamp.

    In non-leap years, a 29 February birthday falls at the start of 1 March.
    """
    birth_date = birth_ts.cast("date")
    anniversary = add_months(birth_date, (year - F.year(birth_date)) * 12)
    time_of_day = birth_ts - birth_date.cast("timestamp_ntz")
    return when(
        dayofmonth(anniversary) == dayofmonth(birth_date),
        anniversary.cast("timestamp_ntz") + time_of_day,
    ).otherwise(date_add(anniversary, 1).cast("timestamp_ntz"))


def age_in_years(birth_ts: Column, as_of: Column) -> Column:
    """Return the age in completed years at ``as_of``, taking the time of day into account."""
    is_before_birthday = as_of < birthday_in_year(F.year(as_of), birth_ts)
    return F.year(as_of) - F.year(birth_ts) - is_before_birthday.cast("int")
