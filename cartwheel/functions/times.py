"""Calendar keys and arithmetic on local clock times.

All times are ``timestamp_ntz``. ``date_trunc`` and ``timestampdiff`` convert those through the
session's time zone and shift them around a daylight-saving change, so they are avoided here.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofyear,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    try_to_date,
    weekday,
    when,
    year,
)

from cartwheel.functions.columns import as_column

SECONDS_PER_HOUR = 3600

# The smallest step between two times.
TICK = timedelta(microseconds=1)


def at(moment: datetime) -> Column:
    """A clock-time literal. ``F.lit`` would attach the machine's time zone to it."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """The date of a time."""
    return as_column(time).cast("date")


def midnight(time: Column | str) -> Column:
    """00:00 on the date of a time."""
    return day_of(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """A time cut to the full hour."""
    return midnight(time) + make_dt_interval(hours=hour(time))


def time_slot(time: Column | str, length: timedelta) -> Column:
    """The number of the period of that length in which a time lies."""
    return call_function("div", as_column(time) - at(datetime.min), lit(length))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a decimal, exact to the microsecond."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end``, fractions kept."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def is_valid_date_key(text: Column | str) -> Column:
    """Whether a text is a real date written as exactly eight digits, yyyyMMdd."""
    return parse_date_key(text).isNotNull()


def parse_date_key(text: Column | str) -> Column:
    """The date of a yyyyMMdd text; null for any other text."""
    return when(
        as_column(text).rlike(r"\A(?!0000)[0-9]{8}\z"), try_to_date(text, "yyyyMMdd")
    )


def month_key(time: Column | str) -> Column:
    """The month of a date or time as yyyyMM."""
    return _format_period_key(day_of(time), month(day_of(time)))


def week_key(time: Column | str) -> Column:
    """Calendar year and two-digit week. Weeks start on Monday; days before the first are week 00."""
    day = day_of(time)
    return _format_period_key(day, floor((dayofyear(day) + 6 - weekday(day)) / 7))


def _format_period_key(day: Column, number: Column) -> Column:
    return lpad((year(day) * 100 + number).cast("string"), 6, "0")
