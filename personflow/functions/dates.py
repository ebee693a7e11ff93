"""Date arithmetic for ages and for turning instants into calendar dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def as_date_column(as_of: Column | dt.date | str | None) -> Column:
    """The date that stands for "today".

    ``None`` means ``current_date()``, which Spark fixes once per query, or
    once per micro-batch in a stream. A ``date`` or ``yyyy-MM-dd`` string
    becomes a literal, so results do not depend on when the job runs.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def _day_stamp(d: Column) -> Column:
    return F.year(d) * 10_000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Completed calendar years from ``birth`` to ``as_of`` as an INT.

    With ``birth = (y, m, d)`` and ``as_of = (Y, M, D)`` this is
    ``((Y - y) * 10000 + (M - m) * 100 + (D - d)) / 10000`` truncated toward
    zero. The age rises on the birthday itself; a 29 February birthday is
    reached on 1 March in common years; a birthday after ``as_of`` gives 0
    within a year and -1, -2, ... further out. Only the date fields are read,
    so the session time zone plays no part. A null birthday gives null.
    """
    # The difference is an integer below 10^8 in magnitude, so the double
    # quotient is exact enough for the truncating cast.
    return ((_day_stamp(as_of) - _day_stamp(birth)) / F.lit(10_000)).cast("int")


def utc_date(instant: Column) -> Column:
    """Calendar date of a TIMESTAMP in UTC, whatever the session time zone.

    Works on the epoch seconds with floor division, so instants before 1970
    fall on the right day as well.
    """
    secs = F.unix_seconds(instant)
    days = ((secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
