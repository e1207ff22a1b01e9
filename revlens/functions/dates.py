"""Calendar expressions shared by reports, the calendar table and time measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "month", "quarter", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_text(d: Column | str) -> Column:
    """Four-digit year as text, e.g. ``"2024"``; NULL for a NULL date."""
    return F.date_format(_col(d), "yyyy")


def month_text(d: Column | str) -> Column:
    """Year and month as text, e.g. ``"2024-03"``."""
    return F.date_format(_col(d), "yyyy-MM")


def quarter_label(d: Column | str) -> Column:
    """``"Q1"`` .. ``"Q4"``."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def month_name(d: Column | str) -> Column:
    """English three-letter month name, ``"Jan"`` .. ``"Dec"``."""
    return F.date_format(_col(d), "MMM")


def week_no(d: Column | str) -> Column:
    """Week of the year where weeks start on Sunday and week 1 holds 1 January.

    2022-01-01 (a Saturday) is week 1 and 2022-01-02 week 2; a leap year that
    starts on Saturday reaches week 54.
    """
    day = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(day, "year"))  # Sunday = 1 .. Saturday = 7
    return (F.floor((F.dayofyear(day) + jan1_weekday - 2) / 7) + 1).cast("int")


def period_start(d: Column | str, grain: str) -> Column:
    """First day of the day, month, quarter or year holding ``d``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    day = _col(d)
    if grain == "day":
        return day
    return F.trunc(day, grain)


def period_end(start: Column | str, grain: str) -> Column:
    """Last day of the period that starts on ``start``."""
    first = _col(start)
    if grain == "day":
        return first
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return F.date_sub(F.add_months(first, months), 1)


def year_start(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))
