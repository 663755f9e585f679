"""Date expressions over Unix epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, trunc, when

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799


def utc_day(column: str) -> Column:
    """Return the UTC date, or null outside the years 1970 to 9999."""
    seconds = col(column)
    days = when(seconds.between(0, MAX_EPOCH_SECONDS), floor(seconds / SECONDS_PER_DAY))
    return date_from_unix_date(days.cast("int"))


def utc_month_start(column: str) -> Column:
    """Return the first day of the UTC month, or null outside the years 1970 to 9999."""
    return trunc(utc_day(column), "month")
