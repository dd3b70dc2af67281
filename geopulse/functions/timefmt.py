"""Event-time helpers that never depend on the session time zone.

Days are UTC calendar days. Labels are built from whole days since the epoch,
so a session configured for another zone still labels 23:30 UTC with its UTC
date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z:
# event times must fall in [MIN_EVENT_MILLIS, MAX_EVENT_MILLIS_EXCLUSIVE).
MIN_EVENT_MILLIS = -62_135_596_800_000
MAX_EVENT_MILLIS_EXCLUSIVE = 253_402_300_800_000


def utc_day_number(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp (INT, floor for negatives)."""
    return F.floor(F.unix_millis(F.col(ts) if isinstance(ts, str) else ts) / MILLIS_PER_DAY).cast("int")


def day_label(day_number: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a day number from utc_day_number()."""
    col = F.col(day_number) if isinstance(day_number, str) else day_number
    return F.date_from_unix_date(col).cast("string")


def utc_day(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` UTC date of a timestamp."""
    return day_label(utc_day_number(ts))


def window_start_label(window: Column | str) -> Column:
    """``yyyy-MM-dd`` UTC date of a ``window`` struct's start."""
    col = F.col(window) if isinstance(window, str) else window
    return utc_day(col.getField("start"))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds (BIGINT)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_millis(a) - F.unix_millis(b)
