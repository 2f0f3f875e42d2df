"""UTC day and week expressions that are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.text import ColumnOrName

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on a date as a timestamp literal. Unlike ``utc_day``, this allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))
