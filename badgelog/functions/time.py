"""Time expressions.

Stored scan times are site time, which is UTC plus a fixed offset (three
hours); feed envelopes carry UTC.  All values are ``TIMESTAMP_NTZ`` so no
expression here depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_OFFSET_HOURS = 3
_EPOCH = _dt.datetime(1970, 1, 1)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_time(c: Column | str, offset_hours: int = SITE_OFFSET_HOURS) -> Column:
    """Shift a UTC arrival time to site time."""
    return _c(c) + F.make_dt_interval(hours=F.lit(offset_hours))


def site_day(c: Column | str, offset_hours: int = SITE_OFFSET_HOURS) -> Column:
    """Calendar day, in site time, of a UTC arrival time."""
    return F.to_date(site_time(c, offset_hours))


def iso_millis(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` with the milliseconds truncated."""
    return F.date_format(_c(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def display_time(c: Column | str, with_date: bool = True) -> Column:
    """Panel format (``09 Mar 2026, 07:08:09``), or an em dash for no time."""
    fmt = "dd MMM yyyy, HH:mm:ss" if with_date else "HH:mm:ss"
    return F.coalesce(F.date_format(_c(c), fmt), F.lit("—"))


def epoch_millis(c: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 of a zone-less UTC time, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _c(c))
    return F.floor(micros / F.lit(1000)).cast("bigint")
