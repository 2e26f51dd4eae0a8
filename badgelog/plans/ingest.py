"""Admission, alert and reader jobs over a dataset folder.

The ``*_report`` functions return the result DataFrame; the ``run_*`` jobs
additionally write the outputs a deployment keeps (new log rows, outcomes,
quarantined bodies, exports) under a given location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog import schemas
from badgelog.functions.messages import punch_message
from badgelog.operators import admission as adm
from badgelog.operators import alerts as al
from badgelog.operators import reads as rd
from badgelog.operators import requests as rq
from badgelog.operators.lateness import replay_bounds
from badgelog.operators.replay import ingest_with_registry_changes
from badgelog.session import checkpoint_root
from badgelog.sources import sinks
from badgelog.sources.tables import Tables


def ingest_scans_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return adm.ingest_scans(t.scan_requests, t.workers, t.attendance_logs)


def ingest_manual_punches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return adm.ingest_punches(t.manual_punches, t.workers)


def punch_outcome_messages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return adm.punch_outcomes(t.manual_punches, t.workers).select(
        "event_id", "outcome", punch_message().alias("message"))


def streaming_replay_bounds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replay_bounds({"scan_requests": t.scan_requests, "manual_punches": t.manual_punches,
                          "worker_commands": t.worker_commands, "dismissals": t.dismissals,
                          "raw_reads": t.raw_reads})


def ingest_all_feeds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    # Directions take two passes over the scans, so they are decoded and looked up once before.
    scans = (adm.scan_outcomes(t.scan_requests, t.workers).where(F.col("outcome") == "accepted")
             .select("event_id", "received_at", "card_id", "outcome", "explicit_direction", "serial", "ip", "fw").checkpoint())
    rows = adm.new_log_rows(scans, adm.punch_outcomes(t.manual_punches, t.workers), t.attendance_logs)
    return rows.select(*adm.LOG_ROW)


def ingest_with_registry_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest_with_registry_changes(t.scan_requests, t.manual_punches, t.workers,
                                        t.worker_commands, t.attendance_logs)


def parse_scan_bodies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.body_fields(Tables(spark, tables_dir).scan_requests)


def scan_outcome_messages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rq.outcome_messages(t.scan_requests, t.workers)


def unregistered_scans_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rq.unregistered_scans(t.scan_requests, t.workers)


def denied_scan_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rq.denied_summary(t.scan_requests, t.workers)


def scan_worker_lookup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rq.scan_worker_lookup(t.scan_requests, t.workers)


def repeated_scan_requests_report(spark: SparkSession, tables_dir: str, window_ms: int = 5000) -> DataFrame:
    return rq.repeated_requests(Tables(spark, tables_dir).scan_requests, window_ms)


def out_of_order_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.out_of_order_requests(Tables(spark, tables_dir).scan_requests)


def passive_denials_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rq.passive_denials(t.scan_requests, t.workers)


def card_text_mismatches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rq.card_text_mismatches(t.scan_requests, t.workers)


def unknown_card_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return al.unknown_card_frequency(t.scan_requests, t.workers)


def alert_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return al.alert_events(t.scan_requests, t.workers, t.worker_commands, t.dismissals)


def unknown_card_alerts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return al.open_alerts(t.scan_requests, t.workers, t.worker_commands, t.dismissals)


def alert_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_ids(unknown_card_alerts_report(spark, tables_dir))


def debounce_reads_report(spark: SparkSession, tables_dir: str, gap_ms: int = rd.GAP_MS) -> DataFrame:
    return rd.debounce(Tables(spark, tables_dir).raw_reads, gap_ms)


def reads_to_scan_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.reads_to_requests(Tables(spark, tables_dir).raw_reads)


def ingest_raw_reads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    admitted = adm.admit_reads(rd.reads_to_requests(t.raw_reads), t.workers)
    return admitted.select("event_id", "card_id", "outcome", "direction", "scanned_at")


# --------------------------------------------------------------------------- jobs that write

def _history(t: Tables, out_dir: str, *feeds: DataFrame) -> DataFrame:
    """The imported history and what earlier runs appended, without the events of this run's feeds.

    Directions continue from it.  Leaving out the feeds' own events gives a
    repeated run the answer of the first one.
    """
    log = sinks.appended_logs(t.spark, f"{out_dir}/attendance_logs").select(*sinks.LOG_COLUMNS)
    for feed in feeds:
        log = log.join(feed.select(F.col("event_id").alias("id")), "id", "left_anti")
    return t.attendance_logs.select(*sinks.LOG_COLUMNS).unionByName(log)


def append_run(rows: DataFrame, run: str, out_dir: str) -> int:
    """Keep a run's log rows in its folder and append them to the attendance log."""
    sinks.write_table(rows, f"{run}/log_rows")
    return sinks.append_logs(rows.sparkSession.read.parquet(f"{run}/log_rows"), f"{out_dir}/attendance_logs")


def run_scan_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Admit the request feed: write outcomes, quarantine bad bodies, append accepted rows.

    The decoded and gated requests are written once (``decoded_requests``)
    and every later step reads them, so each body is parsed once however
    many outputs use it.  Appending skips ids already in the log, so
    rerunning after a stop does not log a request twice.  Unregistered
    requests are written as the input of the unknown-card alert list.
    """
    t = Tables(spark, tables_dir)
    run = sinks.new_run_folder(out_dir)
    keep = ["event_id", "received_at", "body", "parsed", "card_id", "serial", "ip", "fw",
            "explicit_direction", "outcome", "name", "surname", "status"]
    sinks.write_table(adm.scan_outcomes(t.scan_requests, t.workers).select(*keep), f"{run}/decoded_requests")
    outcomes = spark.read.parquet(f"{run}/decoded_requests")
    history = _history(t, out_dir, outcomes)
    sinks.write_table(adm.ingest_from_outcomes(outcomes, history), f"{run}/scan_outcomes")
    sinks.quarantine(outcomes.where(~F.col("parsed")).select("event_id", "received_at", "body"),
                     f"{out_dir}/quarantine/scan_requests")
    sinks.write_table(al.unknown_scans(t.scan_requests, t.workers, outcomes), f"{run}/unknown_scans")
    rows = adm.new_log_rows(outcomes, None, history).select(*adm.LOG_ROW)
    return {"appended": append_run(rows, run, out_dir), "run": run}


def run_all_feeds_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Admit device requests and manual punches together and append the new log rows.

    Both feeds are gated once and written (``decoded_requests``,
    ``punch_outcomes``); outcomes and log rows are then computed from the
    written tables, so each body is parsed once.
    """
    t = Tables(spark, tables_dir)
    run = sinks.new_run_folder(out_dir)
    keep = ["event_id", "received_at", "body", "parsed", "card_id", "serial", "ip", "fw",
            "explicit_direction", "outcome", "name", "surname", "status"]
    sinks.write_table(adm.scan_outcomes(t.scan_requests, t.workers).select(*keep), f"{run}/decoded_requests")
    sinks.write_table(adm.punch_outcomes(t.manual_punches, t.workers), f"{run}/gated_punches")
    scans = spark.read.parquet(f"{run}/decoded_requests")
    punches = spark.read.parquet(f"{run}/gated_punches")
    history = _history(t, out_dir, scans, punches)
    sinks.write_table(adm.ingest_from_outcomes(scans, history), f"{run}/scan_outcomes")
    sinks.write_table(punches.select("event_id", "outcome", "card_id", F.col("explicit_direction").alias("direction"),
                                     F.col("log_serial").alias("device_serial"), F.col("log_ip").alias("ip_address"),
                                     F.col("log_firmware").alias("firmware"), F.col("log_time").alias("scanned_at")),
                      f"{run}/punch_outcomes")
    rows = adm.new_log_rows(scans, punches, history).select(*adm.LOG_ROW)
    return {"appended": append_run(rows, run, out_dir), "run": run}


def run_reads_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Terminal path end to end: debounce, build requests, admit, append accepted reads.

    The requests are also written as a feed of terminal requests (``scan_requests``).
    """
    t = Tables(spark, tables_dir)
    run = sinks.new_run_folder(out_dir)
    sinks.write_table(rd.reads_to_requests(t.raw_reads), f"{run}/kept_reads")
    requests = spark.read.parquet(f"{run}/kept_reads")
    sinks.write_table(requests.select(*schemas.SCAN_REQUESTS.names), f"{run}/scan_requests")
    sinks.write_table(adm.admit_reads(requests, t.workers), f"{run}/read_outcomes")
    admitted = spark.read.parquet(f"{run}/read_outcomes")
    rows = admitted.where(F.col("outcome") == "accepted").select(
        F.col("event_id").alias("id"), "card_id", "direction", F.col("serial").alias("device_serial"),
        F.col("ip").alias("ip_address"), F.col("fw").alias("firmware"), "scanned_at")
    return {"appended": append_run(rows, run, out_dir), "run": run}


def run_alerts(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the open unknown-card alerts, so that they outlive a restart; returns the run folder."""
    run = sinks.new_run_folder(out_dir)
    sinks.write_table(unknown_card_alerts_report(spark, tables_dir), f"{run}/unknown_card_alerts")
    return run
