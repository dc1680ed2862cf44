"""UTC date and elapsed-time functions based on epoch microseconds.

Unlike Spark's built-in date functions and intervals, these are independent of the session time
zone and its daylight saving transitions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialmart.functions.numbers import clean_integer, floor_div

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // MICROSECOND


def shift_time(instant: Column | str, span: timedelta) -> Column:
    """Shift a timestamp forward by the elapsed time `span`, or backward if it is negative."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(span))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return floor_div(F.unix_micros(instant), micros(width))


def bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return F.timestamp_micros(bucket.cast("bigint") * micros(width))


def floor_time(instant: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day or other fixed-width bucket."""
    return bucket_start(time_bucket(instant, width), width)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def date_id(instant: Column | str) -> Column:
    """Return the UTC date as a yyyyMMdd integer, or null for a null timestamp."""
    day = utc_date(instant)
    return F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def day_id(instant: Column | str) -> Column:
    """Return `date_id` as a non-null key, using the sentinel -999999 for a null timestamp."""
    return clean_integer(date_id(instant))
