"""Extraction windows, batch dates and the stored text form of timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_DAYS = 7


def to_datetime(as_of: str | dt.datetime | dt.date | None) -> dt.datetime:
    """A naive UTC datetime from text ('2024-03-10' or '2024-03-10 06:00:00'), a date or None (now)."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def extraction_window(as_of, days: int = WINDOW_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """Half-open window [end - days, end) with end = as_of + 1 day; the time of day is kept."""
    end = to_datetime(as_of) + dt.timedelta(days=1)
    return end - dt.timedelta(days=days), end


def batch_date(as_of) -> str:
    """The batch a window is staged and loaded under: its end's date as 'yyyy-MM-dd'."""
    return extraction_window(as_of)[1].date().isoformat()


def run_date(as_of) -> str:
    """The date a report run is stamped with: as_of's date as 'yyyy-MM-dd'."""
    return to_datetime(as_of).date().isoformat()


def month_stamp(as_of) -> str:
    """as_of's month as 'yyyy-MM'."""
    return to_datetime(as_of).strftime("%Y-%m")


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """start <= ts < end; NULL is outside every window."""
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def timestamp_text(ts: Column) -> Column:
    """Fixed-format text of a TIMESTAMP_NTZ: 'yyyy-MM-dd HH:mm:ss' and six fraction digits.

    A cast keeps the clock time as it is; ``date_format`` would take it through the
    session time zone, which has no such time when clocks go forward.
    """
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def next_day(ts: Column) -> Column:
    """The day after a TIMESTAMP_NTZ's date, as 'yyyy-MM-dd'."""
    return F.date_add(F.to_date(ts), 1).cast("string")


def calendar_day(text: Column) -> Column:
    """The date of text written 'yyyy-MM-dd'; NULL for any other text."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def text_timestamp(text: Column) -> Column:
    """Parse the stored text form back into a TIMESTAMP_NTZ; NULL when it does not parse."""
    return text.try_cast("timestamp_ntz")
