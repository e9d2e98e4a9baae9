"""Reading time from separate GMT date and time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns allow surrounding white space (spaces, tabs), which the study trims.
ISO_DATE = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"
MONTH_FIRST_DATE = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$"
CLOCK_TIME = r"^\s*([01]?[0-9]|2[0-3]):[0-5][0-9]\s*$"
SECONDS_PER_DAY = 86400


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def reading_time(date_text: Column | str, time_text: Column | str) -> Column:
    """GMT timestamp of a reading; null when either part is null, malformed or impossible.

    Dates are ``yyyy-MM-dd`` or month-first ``M/d/yyyy``; times ``H:mm`` or ``HH:mm``
    with hour 0-23 and minute 0-59. The wall clock is read in UTC, so the session
    time zone never shifts it.
    """
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    # Text in the usual forms is cast whole, after one match; only month-first dates are taken apart.
    month_first = F.concat_ws("-", *[_part(d, MONTH_FIRST_DATE, i) for i in (3, 1, 2)])
    day = F.when(d.rlike(ISO_DATE), d.try_cast("date")).when(d.rlike(MONTH_FIRST_DATE), month_first.try_cast("date"))
    clock = F.when(t.rlike(CLOCK_TIME), t)
    hour, minute = (F.substring_index(clock, ":", at).try_cast("int") for at in (1, -1))
    seconds = F.unix_date(day).cast("long") * SECONDS_PER_DAY + hour * 3600 + minute * 60
    return F.timestamp_seconds(seconds)


def date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def reading_date(date_text: Column | str, time_text: Column | str) -> Column:
    """GMT calendar date of :func:`reading_time`; null where the time is null."""
    return date_of(reading_time(date_text, time_text))
