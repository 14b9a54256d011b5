"""Column expressions for timezone-naive timestamps.

Trip timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` would interpret
them in the session time zone and shift values that fall in a daylight saving gap, so this module uses date and
interval arithmetic instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.basics import ColumnOrName, as_column

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS
WEEK_HOURS = 7 * 24
TIMES_OF_WEEK = 2 * 24

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + "( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def timestamp_ntz_lit(timestamp: str | date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return _parse(text, DATE_PATTERN, "date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd[ HH:mm:ss]`` format, returning null if it is invalid."""
    return _parse(text, TIME_PATTERN, "timestamp_ntz")


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def reformat_date(text: ColumnOrName, in_format: str, out_format: str) -> Column:
    """Convert a date string from one Spark datetime pattern to another. Invalid input fails the query."""
    return F.date_format(F.to_date(text, in_format), out_format)


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than ``month_label``."""
    return F.trunc(day_of(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring_index(day_of(timestamp).cast("string"), "-", 2)


def week_period(timestamp: ColumnOrName) -> Column:
    """Return the period label of a Monday-to-Sunday week: its Tuesday at 00:00."""
    return F.date_add(F.trunc(day_of(timestamp), "week"), 1).cast("timestamp_ntz")


def week_key(period: ColumnOrName) -> Column:
    """Return the weekly run key for a period: the preceding Sunday, as ``yyyy-MM-dd``."""
    return F.date_sub(day_of(period), 2).cast("string")


def week_end(key: ColumnOrName) -> Column:
    """Return midnight seven days after a week key or period."""
    return F.date_add(day_of(key), 7).cast("timestamp_ntz")


def iso_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO week number."""
    return F.weekofyear(day_of(timestamp)).cast("bigint")


def calendar_year(timestamp: ColumnOrName) -> Column:
    """Return the calendar year, which can differ from the ISO year around New Year."""
    return F.year(day_of(timestamp)).cast("bigint")


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the hour, from 0 to 23."""
    return F.hour(timestamp).cast("bigint")


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(day_of(timestamp)) - 1).cast("bigint")


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the full English day name for a ``weekday_number``."""
    return F.get(F.lit(list(DAY_NAMES)), as_column(weekday).cast("int"))


def time_of_week(timestamp: ColumnOrName) -> Column:
    """Map a timestamp to one of ``TIMES_OF_WEEK`` hourly buckets: 0-23 on weekdays and 24-47 on weekends."""
    return F.hour(timestamp) + 24 * (F.weekday(day_of(timestamp)) >= 5).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19, 6)").cast("double")


def seconds_since_year_one(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds since 0001-01-01.

    This epoch is a Monday, so integer division gives hours, days and Monday-to-Sunday weeks.
    """
    return (as_column(timestamp) - timestamp_ntz_lit("0001-01-01")).cast("bigint")


def in_range(timestamp: ColumnOrName, start: str | date, end: str | date) -> Column:
    """Check whether a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_ntz_lit(start)) & (
        timestamp < timestamp_ntz_lit(end)
    )
