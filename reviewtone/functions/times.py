"""UTC date keys, derived from epoch time so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
    year,
)

from reviewtone.functions.numbers import ColumnOrName, column

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_9999 = 253_402_300_799


def review_timestamp(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1970 to 9999."""
    seconds = column(epoch_seconds)
    return timestamp_seconds(when(seconds.between(0, LAST_SECOND_OF_9999), seconds))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp. Group by this before formatting, as dates are cheaper keys than strings."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def day_key(timestamp: ColumnOrName) -> Column:
    """Format the UTC date of a timestamp as ``yyyy-MM-dd``."""
    return utc_day(timestamp).cast("string")


def month_key(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return regexp_replace(column(date).cast("string"), r"-\d\d$", "")


def format_review_date(date: ColumnOrName) -> Column:
    """Format a date to match the ``review_time`` field, e.g. ``03 7, 2021``."""
    month = lpad(F.month(date).cast("string"), 2, "0")
    return concat(
        month,
        lit(" "),
        F.day(date).cast("string"),
        lit(", "),
        year(date).cast("string"),
    )
