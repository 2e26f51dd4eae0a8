"""Closing site days: one run a day takes in its events and stores what the next run starts from."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog import schemas
from badgelog.functions.text import clean
from badgelog.functions.time import SITE_OFFSET_HOURS
from badgelog.operators import registry as reg
from badgelog.operators.admission import LOG_ROW
from badgelog.operators.alerts import accepted_registrations, open_alerts_from
from badgelog.operators.day_close import day_figures, unknown_scans
from badgelog.operators.replay import gated_events, with_log_values
from badgelog.session import checkpoint_root
from badgelog.sources import sinks
from badgelog.sources.files import exists, names_in
from badgelog.sources.tables import Tables

GATED = ["event_id", "received_at", "feed", "card_id", "outcome", "explicit_direction", "serial", "ip", "fw", "_desk"]
ALERT_SCANS = "event_id bigint, received_at timestamp_ntz, card_id string, serial string, ip string"


def nightly_close_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closing figures of every site day in the feeds."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    decided = reg.command_outcomes(t.workers, t.worker_commands).checkpoint()
    gated = gated_events(t.scan_requests, t.manual_punches, t.workers, decided).select(*GATED).checkpoint()
    return day_figures(gated, _log_rows(with_log_values(gated, t.attendance_logs)), t.workers, decided, t.dismissals,
                       t.attendance_logs, spark.createDataFrame([], ALERT_SCANS))


def _log_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "accepted").withColumnRenamed("event_id", "id").select(*LOG_ROW)


def _last_close(spark: SparkSession, out_dir: str, day: _dt.date) -> str | None:
    """Folder of the newest completed close of a day before ``day``.

    A close is complete with its registry, which is written last.
    """
    closes = [f"{out_dir}/closes/{name}" for name in names_in(spark, f"{out_dir}/closes") if name < day.isoformat()]
    return next((c for c in reversed(closes) if exists(spark, f"{c}/registry/_SUCCESS")), None)


def _alert_scans(unknown: DataFrame, registrations: DataFrame, dismissals: DataFrame) -> DataFrame:
    """First and latest scan behind each open alert: all that a later run needs of it."""
    at = F.struct("received_at", "event_id")
    clears = (dismissals.select(clean("card_id").alias("card_id"), at.alias("at"))
              .unionByName(registrations.select("card_id", at.alias("at")))
              .groupBy("card_id").agg(F.max("at").alias("cleared")))
    scan = F.struct("received_at", "event_id", "serial", "ip")
    return (unknown.join(clears, "card_id", "left").where(F.col("cleared").isNull() | (at > F.col("cleared")))
            .groupBy("card_id").agg(F.min(scan).alias("first"), F.max(scan).alias("last"))
            .select("card_id", F.explode(F.array_distinct(F.array("first", "last"))).alias("s"))
            .select("s.event_id", "s.received_at", "card_id", "s.serial", "s.ip"))


def run_nightly_close(spark: SparkSession, tables_dir: str, out_dir: str, day: _dt.date) -> str:
    """Close one site day; days are closed in order.  Returns the folder of the close.

    The folder holds the outcomes of all scans, punches and commands, the new log
    rows, the open alerts, the day's figures and the new registry.  The log rows are
    also appended to ``<out_dir>/attendance_logs``.  A stopped run is repeated
    whole: it starts from the day before again and appends no row twice.
    """
    t = Tables(spark, tables_dir)
    start = _dt.datetime.combine(day, _dt.time()) - _dt.timedelta(hours=SITE_OFFSET_HOURS)
    bound = lambda hours: F.lit(start + _dt.timedelta(hours=hours)).cast("timestamp_ntz")
    of_day = lambda feed: feed.where((F.col("received_at") >= bound(0)) & (F.col("received_at") < bound(24)))
    commands, dismissals = of_day(t.worker_commands), of_day(t.dismissals)
    last = _last_close(spark, out_dir, day)
    workers = spark.read.schema(schemas.WORKERS).parquet(f"{last}/registry") if last else t.workers
    carried = (spark.read.schema(ALERT_SCANS).parquet(f"{last}/alert_scans") if last
               else spark.createDataFrame([], ALERT_SCANS))
    earlier = sinks.appended_logs(spark, f"{out_dir}/attendance_logs").where(F.col("scan_date") < F.lit(day))
    logs = t.attendance_logs.select(*sinks.LOG_COLUMNS).unionByName(earlier.select(*sinks.LOG_COLUMNS))

    close = f"{out_dir}/closes/{day.isoformat()}-{uuid.uuid4().hex[:8]}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        sinks.write_table(rows, f"{close}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{close}/{name}")

    decided = stored(reg.command_outcomes(workers, commands), "command_outcomes")
    gated = stored(gated_events(of_day(t.scan_requests), of_day(t.manual_punches), workers, decided)
                   .select(*GATED), "gated_events")
    outcomes = stored(with_log_values(gated, logs), "outcomes")
    new_rows = stored(_log_rows(outcomes), "log_rows")
    registrations = accepted_registrations(decided)
    unknown = carried.unionByName(unknown_scans(gated))
    stored(open_alerts_from(unknown, registrations, dismissals), "unknown_card_alerts")
    stored(_alert_scans(unknown, registrations, dismissals), "alert_scans")
    stored(day_figures(gated, new_rows, workers, decided, dismissals, logs, carried), "figures")
    sinks.append_logs(new_rows, f"{out_dir}/attendance_logs")
    stored(reg.apply_commands(workers, commands, decided), "registry")
    return close
