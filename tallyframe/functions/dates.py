"""Date and timestamp functions, independent of the session time zone for `timestamp_ntz` input."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    datediff,
    dayofmonth,
    get,
    last_day,
    lit,
    month,
    substring,
    trunc,
    try_make_timestamp_ntz,
    weekday,
    when,
    year,
)
from pyspark.sql.types import TimestampNTZType

from tallyframe.columns import ColumnOrName, as_column, resolve_option, typed_literal
from tallyframe.functions.numbers import floor_divide

# Bucket size: a fixed duration, or a calendar "week" (from Monday), "month", "quarter" or "year".
Step = timedelta | str

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = """January February March April May June
    July August September October November December""".split()

_FIRST_MONDAY = date(1969, 12, 29)
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
# Timestamp format fields, from year to second, with the default for each omitted field.
_FORMAT_FIELD_DEFAULTS = {"yyyy": 1970, "MM": 1, "dd": 1, "HH": 0, "mm": 0, "ss": 0}


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return typed_literal(value, TimestampNTZType())


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(date_of(timestamp), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_of(timestamp), "week")


def day_name(timestamp: ColumnOrName) -> Column:
    """Return the weekday name by array lookup, which is many times faster than `date_format`."""
    return get(lit(DAY_NAMES), weekday(date_of(timestamp)))


def month_name(timestamp: ColumnOrName) -> Column:
    return get(lit(MONTH_NAMES), month(date_of(timestamp)) - 1)


def days_in_month(timestamp: ColumnOrName) -> Column:
    return dayofmonth(last_day(date_of(timestamp)))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in whole seconds, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00."""
    elapsed = as_column(timestamp).cast("timestamp_ntz") - timestamp_ntz_literal(EPOCH)
    return call_function("div", elapsed, lit(MICROSECOND))


def time_bucket_index(timestamp: ColumnOrName, step: Step) -> Column:
    """Return the index of the bucket containing `timestamp`; bucket 0 contains 1970-01-01 00:00."""
    if isinstance(step, timedelta):
        return floor_divide(epoch_micros(timestamp), lit(step // MICROSECOND))
    if step == "week":
        return floor_divide(datediff(date_of(timestamp), lit(_FIRST_MONDAY)), lit(7))
    months = calendar_months_between(lit(EPOCH.date()), date_of(timestamp))
    return floor_divide(months, lit(resolve_option(_MONTHS_PER_UNIT, step, "step")))


def step_start(bucket_index: ColumnOrName, step: Step) -> Column:
    """Return the start timestamp of a bucket, given its index from `time_bucket_index`."""
    bucket_index = as_column(bucket_index)
    if isinstance(step, timedelta):
        return timestamp_ntz_literal(EPOCH) + lit(step) * bucket_index
    if step == "week":
        return timestamp_ntz_literal(_FIRST_MONDAY) + lit(7 * DAY) * bucket_index
    months = (bucket_index * resolve_option(_MONTHS_PER_UNIT, step, "step")).cast("int")
    return add_months(lit(EPOCH.date()), months).cast("timestamp_ntz")


def floor_time(timestamp: ColumnOrName, step: Step) -> Column:
    return step_start(time_bucket_index(timestamp, step), step)


def ceil_time(timestamp: ColumnOrName, step: Step) -> Column:
    """Round up to a bucket boundary; a timestamp already on a boundary is unchanged."""
    return step_start(
        time_bucket_index(as_column(timestamp) - lit(MICROSECOND), step) + 1, step
    )


def parse_time(text: ColumnOrName, fmt: str) -> Column:
    """Strictly parse a timestamp, from year 1 onward, in a format such as `dd.MM.yyyy HH:mm`.

    Returns null for other formats, missing zero padding, trailing text or invalid dates (31 April).
    """
    text = as_column(text)

    def field_to_regex(match: re.Match) -> str:
        return "[0-5][0-9]" if match[0] == "ss" else f"[0-9]{{{len(match[0])}}}"

    pattern = re.sub("|".join(_FORMAT_FIELD_DEFAULTS), field_to_regex, re.escape(fmt))
    fields = [
        (
            substring(text, fmt.index(field) + 1, len(field)).try_cast("int")
            if field in fmt
            else lit(default)
        )
        for field, default in _FORMAT_FIELD_DEFAULTS.items()
    ]
    return when(
        text.rlike(rf"\A{pattern}\z") & (fields[0] > 0), try_make_timestamp_ntz(*fields)
    )


def parse_date(text: ColumnOrName, fmt: str) -> Column:
    return date_of(parse_time(text, fmt))
