"""UTC instants, calendar keys and reporting periods as Spark column expressions.

Every function here is independent of ``spark.sql.session.timeZone``: the
shop reports in UTC, while the session belongs to whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIODS = ("day", "month", "quarter", "year")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def utc_wall_clock(df: DataFrame, column: str) -> Column:
    """The instant in ``column`` as UTC wall-clock time without a zone.

    A zoned timestamp is turned into microseconds since the epoch and added
    to the zone-free epoch, which is exact whatever the session zone, also in
    daylight-saving overlaps.  A timestamp already without zone is taken to
    hold UTC and passes through.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(column)
    if not isinstance(dtype, T.TimestampType):
        raise TypeError(f"{column} is {dtype.simpleString()}, not a timestamp")
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(column)), _epoch_ntz())


def date_key(day: Column) -> Column:
    """The integer ``yyyymmdd`` key of a date (bigint), null for null."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast(T.LongType())


def date_of_key(key: Column) -> Column:
    """The date of an integer ``yyyymmdd`` key."""
    k = key.cast(T.LongType())
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100).cast("long") % 100).cast("int"), (k % 100).cast("int")
    )


def period_start(day: Column, period: str = "month") -> Column:
    """First day of the day, month, quarter or year containing ``day``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    if period == "day":
        return day
    return F.trunc(day, period)
