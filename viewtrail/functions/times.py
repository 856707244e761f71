"""Time expressions.

Event times are stored as TIMESTAMP_NTZ: the export's ``Z`` time is kept as
written, without a zone shift, so calendar days and hours never depend on
the session time zone. Days are taken with ``cast("date")``, never with
``date_format``/``date_trunc``, which pass NTZ values through the session
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity time as exported: date, 'T', time, optional fraction, final 'Z'.
ACTIVITY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"

# A time embedded in comment text: date, optional (Unicode) white space or
# 'T', time.
EMBEDDED_TIME_PATTERN = r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:\p{IsWhite_Space}*|T)([0-9]{2}):([0-9]{2}):([0-9]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_activity_time(c) -> Column:
    """Exported activity time to TIMESTAMP_NTZ; NULL when malformed.

    The full shape is checked first (``try_cast`` alone would accept a bare
    year or silently drop an offset), then the cast rejects impossible dates
    and times such as 2021-02-30 or 24:00.
    """
    s = _col(c)
    body = F.regexp_replace(F.substring(s, 1, F.length(s) - 1), "T", " ")
    return F.when(s.rlike(ACTIVITY_TIME_PATTERN), body.try_cast("timestamp_ntz"))


def extract_embedded_time(c) -> Column:
    """First 'YYYY-MM-DD[ws|T]HH:MM:SS' inside free text, as TIMESTAMP_NTZ.

    Fraction and zone after the match are ignored. NULL when there is no
    match or the date or time is impossible.
    """
    s = _col(c)
    found = F.regexp_extract(s, EMBEDDED_TIME_PATTERN, 0)
    text = F.concat_ws(" ",
                       F.concat_ws("-", *[F.regexp_extract(s, EMBEDDED_TIME_PATTERN, i) for i in (1, 2, 3)]),
                       F.concat_ws(":", *[F.regexp_extract(s, EMBEDDED_TIME_PATTERN, i) for i in (4, 5, 6)]))
    return F.when(found != "", text.try_cast("timestamp_ntz"))


def calendar_day(c) -> Column:
    """Calendar date of an NTZ timestamp, with no zone shift."""
    return _col(c).cast("date")


def day_label(c) -> Column:
    """'YYYY-MM-DD' of an NTZ timestamp."""
    return calendar_day(c).cast("string")


def month_label(c) -> Column:
    """'YYYY-MM' of an NTZ timestamp."""
    return F.substring(day_label(c), 1, 7)


def add_months_keep_time(c, months: int) -> Column:
    """Move an NTZ timestamp by whole months, truncated to whole seconds.

    Time of day and day of month are kept, except that the last day of a
    month maps to the last day of the target month (2019-02-28 12:00 plus
    12 months is 2020-02-29 12:00). Spark's ``add_months`` works on dates
    only and keeps day 28, hence the explicit month-end rule.
    """
    ts = _col(c)
    day = ts.cast("date")
    moved = F.add_months(day, months)
    target = F.when(day == F.last_day(day), F.last_day(moved)).otherwise(moved)
    return F.make_timestamp_ntz(
        F.year(target), F.month(target), F.dayofmonth(target),
        F.hour(ts), F.minute(ts), F.floor(F.second(ts)).cast("int"))
