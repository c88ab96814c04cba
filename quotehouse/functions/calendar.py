"""Calendar arithmetic of the warehouse.

The calendar dimension covers 2020-01-01 to 2030-12-31. A day's surrogate key ``date_id`` is its
offset from 2019-12-31, so 2020-01-01 is 1 and 2030-12-31 is 4018. Because the key is pure
arithmetic, reports turn a ``date_id`` into a date with an expression instead of joining the
calendar table, which keeps every report free of that join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
# Day 0 of the date_id sequence: date_id = days since this day.
DATE_ID_ANCHOR = dt.date(2019, 12, 31)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1  # 4,018


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_id_of(day: Column | str) -> Column:
    """The calendar key of a date: days since 2019-12-31, as INT."""
    return F.datediff(_col(day), F.lit(DATE_ID_ANCHOR)).cast("int")


def date_of(date_id: Column | str) -> Column:
    """The calendar day of a ``date_id``."""
    return F.date_add(F.lit(DATE_ID_ANCHOR), _col(date_id).cast("int"))


def date_id_in_calendar(date_id: Column | str) -> Column:
    """True when a ``date_id`` names a calendar day (1 to 4,018)."""
    return _col(date_id).between(1, CALENDAR_DAYS)


def date_in_calendar(day: Column | str) -> Column:
    """True when a date lies within 2020-01-01 to 2030-12-31."""
    return _col(day).between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def is_weekday(day: Column | str) -> Column:
    """Monday to Friday. ``weekday`` counts Monday as 0, unlike ``dayofweek``."""
    return F.weekday(_col(day)) < 5


def to_date_value(value: dt.date | str | None) -> dt.date | None:
    """Normalise a date parameter given as a date or ISO text."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
