"""The one-row site dashboard.

The dashboard joins four independent one-row results (worker counts, log
counts, the present count and the five newest scans).  Each branch is an
aggregation with partial aggregation or a top-k, so every branch reduces to
one row before the branches meet; the final joins are between one-row
tables on a constant key, never between data sets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog.operators import aggregates as agg
from badgelog.operators.alerts import open_alerts
from badgelog.plans.reports import DEFAULT_DAY, recent_scans
from badgelog.sources import sinks
from badgelog.sources.tables import Tables

RECENT_FIELDS = ["id", "card_id", "direction", "scanned_at", "name", "surname", "status"]


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def dashboard(workers: DataFrame, logs: DataFrame, today: _dt.date | str, k: int = 5) -> DataFrame:
    """Counters plus the ``k`` newest scans, as one row."""
    recent = recent_scans(logs, workers, k)
    feed = recent.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("position", *RECENT_FIELDS))),
        lambda r: F.struct(*[r[f].alias(f) for f in RECENT_FIELDS])).alias("recent_scans"))
    parts = [agg.worker_counts(workers), agg.log_counts(logs, today),
             agg.currently_present(logs, workers), feed]
    out = _one(parts[0])
    for p in parts[1:]:
        out = out.join(F.broadcast(_one(p)), "_one")   # every side is exactly one row
    return out.select("total_workers", "passive_workers", "scans_today", "currently_present",
                      "active_devices", "recent_scans")


def dashboard_report(spark: SparkSession, tables_dir: str, today=DEFAULT_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard(t.workers, t.attendance_logs, today)


def run_dashboard(spark: SparkSession, tables_dir: str, out_dir: str, today=DEFAULT_DAY) -> str:
    """Write the dashboard row and, beside it, every open unknown-card alert.

    The alert list has no bound, so it stays a table (``unknown_scans``) and is
    not packed into the row.  Returns the run folder.
    """
    t = Tables(spark, tables_dir)
    run = sinks.new_run_folder(out_dir)
    sinks.write_table(dashboard(t.workers, t.attendance_logs, today), f"{run}/dashboard")
    sinks.write_table(open_alerts(t.scan_requests, t.workers, t.worker_commands, t.dismissals),
                      f"{run}/unknown_scans")
    return run
