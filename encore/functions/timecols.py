"""Time arithmetic on whole epoch seconds.

Dates, hours and weekdays are derived from epoch seconds with integer arithmetic,
so results are UTC whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward minus infinity, exact for |x| below 2**53."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def epoch_seconds(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Whole epoch seconds of a time column, floored; integers pass through.

    ``TIMESTAMP_NTZ`` values are read as UTC wall-clock times.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return c.cast("long")
    if isinstance(dtype, T.TimestampNTZType):
        wall = F.unix_date(c.cast("date")).cast("long") * SECONDS_PER_DAY
        return wall + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.floor(c).cast("long")
    if isinstance(dtype, T.StringType):
        return F.unix_seconds(F.try_to_timestamp(c))
    return F.unix_seconds(c)


def utc_day_number(sec: Column) -> Column:
    """Days since 1970-01-01 of a whole-second epoch time."""
    return floor_div(sec, SECONDS_PER_DAY)


def utc_date(sec: Column) -> Column:
    """UTC calendar date of a whole-second epoch time."""
    return F.date_from_unix_date(utc_day_number(sec).cast("int"))


def utc_hour(sec: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(sec, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_weekday(sec: Column) -> Column:
    """ISO weekday of the UTC date: 1 is Monday, 7 is Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(sec) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, (F.pmod(F.unix_date(date) + F.lit(3), F.lit(7))).cast("int"))
