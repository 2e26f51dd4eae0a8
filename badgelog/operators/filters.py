"""Optional report filters: search term, status, direction and day bound."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.status import status_key
from badgelog.functions.text import ilike_any, like_pattern

ALL = "ALL"  # sentinel that disables a status or direction filter (case-sensitive)


def search(df: DataFrame, term: str | None, columns: list[str]) -> DataFrame:
    """Rows where any one of ``columns`` contains the term, ignoring case.

    ``%`` and ``_`` in the term are wildcards and a backslash escapes the
    next character.  Each column is matched on its own, so a full name that
    spans two columns finds nothing.  An empty or absent term keeps all rows.
    """
    pattern = like_pattern(term)
    if pattern is None:
        return df
    return df.where(ilike_any(columns, pattern))


def _active_filter(value: str | None) -> bool:
    return value is not None and value != "" and value != ALL


def filter_status(workers: DataFrame, status: str | None, column: str = "status") -> DataFrame:
    """Workers whose status, NULL read as ACTIVE, equals the parameter ignoring case."""
    if not _active_filter(status):
        return workers
    return workers.where(status_key(column) == F.lit(status.upper()))


def filter_direction(logs: DataFrame, direction: str | None, column: str = "direction") -> DataFrame:
    """Log rows whose direction equals the parameter ignoring case; NULL never matches."""
    if not _active_filter(direction):
        return logs
    return logs.where(F.upper(F.col(column)) == F.lit(direction.upper()))


def as_date(day: _dt.date | str) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(day)


def since_day(logs: DataFrame, today: _dt.date | str, column: str = "scanned_at") -> DataFrame:
    """Rows stamped at or after midnight of ``today`` (site time), with no upper bound.

    The bound is a literal timestamp, so Parquet row groups and date
    partitions before the day are skipped at the scan.
    """
    day = as_date(today)
    midnight = _dt.datetime.combine(day, _dt.time())
    kept = logs.where(F.col(column) >= F.lit(midnight).cast("timestamp_ntz"))
    if "scan_date" in logs.columns:
        # A log written partitioned by site day: the same bound prunes whole folders.
        kept = kept.where(F.col("scan_date") >= F.lit(day))
    return kept
