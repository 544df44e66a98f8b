"""The report day, the lookback window and plant-time conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default report moment and lookback of the daily report (plant time, no zone).
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 14, 30, 0)
DEFAULT_HISTORY = 8
# Default moment of a recreated past board or report (plant time).
DEFAULT_PAST_AS_OF = dt.datetime(2024, 3, 10, 12, 0, 0)
# Plant clocks run at this fixed offset from UTC.
PLANT_UTC_OFFSET = dt.timedelta(hours=3)

DAY_MATCH_DATE = "date"
DAY_MATCH_DAY_OF_MONTH = "day_of_month"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text as the report moment."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def lookback_start(as_of, history: int = DEFAULT_HISTORY) -> dt.date:
    """First planning day kept: the as_of day minus `history` days."""
    return as_datetime(as_of).date() - dt.timedelta(days=int(history))


def same_day(ts, as_of, day_match: str = DAY_MATCH_DATE) -> Column:
    """Whether a stamp falls on the day of `as_of`; NULL stamps never do.

    `date` compares full calendar dates. `day_of_month` compares only the day number, whatever
    the month and year, which is how the original board decided "today".
    """
    day = as_datetime(as_of).date()
    c = _col(ts)
    if day_match == DAY_MATCH_DATE:
        return F.coalesce(F.to_date(c) == F.lit(day), F.lit(False))
    if day_match == DAY_MATCH_DAY_OF_MONTH:
        return F.coalesce(c.isNotNull() & (F.dayofmonth(c) == F.lit(day.day)), F.lit(False))
    raise ValueError(f"unknown day_match {day_match!r}")


def plant_time_to_utc(local: dt.datetime, offset: dt.timedelta = PLANT_UTC_OFFSET) -> dt.datetime:
    """A plant-time moment as an aware UTC datetime."""
    return (as_datetime(local) - offset).replace(tzinfo=dt.timezone.utc)


def utc_instant(value) -> dt.datetime:
    """An instant as an aware UTC datetime; naive input is read as UTC."""
    moment = as_datetime(value)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def plant_date(instant, offset: dt.timedelta = PLANT_UTC_OFFSET) -> Column:
    """Calendar date of a TIMESTAMP instant on plant clocks, independent of the session zone."""
    seconds = int(offset.total_seconds())
    return F.date_from_unix_date(F.floor((F.unix_seconds(_col(instant)) + F.lit(seconds)) / 86400).cast("int"))


def whole_seconds_between(start, end) -> Column:
    """end - start in whole seconds, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
