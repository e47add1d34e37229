"""Calendar arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week that contains a timestamp."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))
