"""Date and time expressions: integer date keys, calendar parts and elapsed time.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer key of a date or timestamp; null stays null."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def weekend_flag(c: str | Column) -> Column:
    """1 on Saturday or Sunday, else 0 (weekday counts Monday as 0)."""
    return (F.weekday(_col(c)) >= 5).cast("int")


def date_parts(c: str | Column) -> dict[str, Column]:
    """Year, month, day of month and quarter of a date or timestamp."""
    c = _col(c)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "quarter": F.quarter(c),
    }


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days between the calendar dates of two timestamps (end minus start)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def elapsed(unit: str, start: str | Column, end: str | Column) -> Column:
    """Whole elapsed time in `unit` (DAY, HOUR, MINUTE, SECOND), truncated toward zero."""
    return F.timestamp_diff(unit, _col(start), _col(end))


def parse_text_date(c: str | Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "dd/MM/yyyy")
                    ) -> Column:
    """Parse trimmed text as a date by the first matching format; anything else is null.

    Impossible dates such as 31/02/1990 give null rather than an error.
    """
    text = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    parsed = [F.try_to_date(text, fmt) for fmt in formats]
    return F.coalesce(*parsed)


def full_years(birth: str | Column, on: dt.date) -> Column:
    """Completed years of age on the date `on` for a birth date."""
    birth = _col(birth)
    had_birthday = (F.month(birth) < on.month) | (
        (F.month(birth) == on.month) & (F.dayofmonth(birth) <= on.day))
    return (F.lit(on.year) - F.year(birth) - F.when(had_birthday, 0).otherwise(1)).cast("int")


def combine_date_seconds(day: str | Column, seconds: str | Column) -> Column:
    """Timestamp of a calendar day plus a number of seconds since midnight."""
    return F.timestamp_add("SECOND", _col(seconds), F.to_timestamp_ntz(F.to_date(_col(day))))
