"""Working time, occupancy and badge use over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgelog.operators import stays
from badgelog.sources.tables import Tables


def worker_timesheets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stays.timesheets(t.attendance_logs, t.workers)


def site_occupancy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stays.occupancy(t.attendance_logs, t.workers)


def shared_badge_pairs_report(spark: SparkSession, tables_dir: str, gap_seconds: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stays.shared_badges(t.attendance_logs, t.workers, gap_seconds)
