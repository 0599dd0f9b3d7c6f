"""Date and time expressions that do not depend on the session's time zone or locale."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def month_name(date: Column) -> Column:
    """Return the full English name of the month."""
    return F.get(F.split(F.lit(_MONTHS), " "), F.month(date) - 1)


def weekday_name(date: Column) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.split(F.lit(_WEEKDAYS), " "), F.weekday(date))


def month_index(date: Column) -> Column:
    """Return the number of months since year zero, for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. A naive datetime is assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the `timestamp` type that watermarks require."""
    return F.concat(timestamp.cast("string"), F.lit("Z")).cast("timestamp")
