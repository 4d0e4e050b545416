"""UTC calendar parts of timestamps, independent of the session time zone.

Every report speaks of UTC hours, days and weekdays. Computing them from the
epoch seconds keeps a job correct whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(value) -> dt.datetime:
    """A parameter as an aware UTC datetime; accepts text, naive or aware datetimes."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00").replace(" UTC", ""))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def utc_day(c) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def utc_hour(c) -> Column:
    """The UTC hour of day, 0 to 23, as an int."""
    return F.pmod(F.floor(F.unix_micros(_col(c)) / 3_600_000_000), F.lit(24)).cast("int")


def utc_weekday(c) -> Column:
    """The UTC weekday, Monday = 0 to Sunday = 6, as an int (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(_col(c)) / 86_400_000_000)
    return F.pmod(days + 3, F.lit(7)).cast("int")


def utc_hour_start(c) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(_col(c)) / 3_600_000_000)
    return F.timestamp_micros(hours * 3_600_000_000)


def whole_seconds(c) -> Column:
    """Seconds since the epoch with the fraction dropped (toward the past)."""
    return F.floor(F.unix_micros(_col(c)) / 1_000_000)


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of `day`, as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def in_days(col, first: dt.date, last: dt.date) -> Column:
    """Timestamp within whole UTC days first..last, as bounds a Parquet scan can use."""
    c = _col(col)
    return (c >= F.lit(day_start(first))) & (c < F.lit(day_start(last + dt.timedelta(days=1))))
