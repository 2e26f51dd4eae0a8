"""Registry, presence and history reports.

Defaults of the dataset-level functions (``today``, ``search``, ``status``,
``page``...) reproduce the standard report run over the sample dataset; pass
other values for other days and filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog.functions.ids import salted_sha256
from badgelog.functions.status import (
    can_be_present, device_admitted, in_passive, in_total, initial, presence_label,
    punch_admitted, status_key, status_label, status_or_active, worker_label, badge,
)
from badgelog.functions.text import WHITE_SPACE, ilike_any, like_pattern
from badgelog.functions.time import display_time, iso_millis
from badgelog.operators import aggregates as agg
from badgelog.operators.filters import filter_direction, filter_status, search, since_day
from badgelog.operators.joins import enrich_logs, registered_logs
from badgelog.operators.latest import (
    LOG_COLUMNS, history_seeds, last_scan_for_card, latest_scan, next_inferred, with_last_scan,
)
from badgelog.operators.ordering import hours_of_page, newest_first, rows_in_range, top_k, with_position
from badgelog.sources import sinks
from badgelog.sources.tables import Tables

DEFAULT_DAY = _dt.date(2026, 4, 20)
DEFAULT_SEARCH = " an "
DEFAULT_STATUS = "active"
DEFAULT_DIRECTION = "in"

# --------------------------------------------------------------------------- registry views


def roster(workers: DataFrame, logs: DataFrame, term: str | None = None,
           status: str | None = None) -> DataFrame:
    """Filtered workers with their newest scan, in name order with a position.

    Filters apply to the registry before the log is touched; the newest scan
    per card is reduced before the join.
    """
    kept = filter_status(search(workers, term, ["card_id", "name", "surname"]), status)
    rows = with_last_scan(kept, logs).withColumn("status", status_or_active("status"))
    order = [F.col("name").asc_nulls_last(), F.col("surname").asc_nulls_last(), F.col("card_id").asc()]
    return with_position(rows, order).select(
        "card_id", "name", "surname", "status", "last_direction", "last_scanned_at", "position")


def worker_access_flags(workers: DataFrame) -> DataFrame:
    return workers.select(
        "card_id", "status",
        device_admitted().alias("device_admitted"), punch_admitted().alias("punch_admitted"),
        in_total().alias("in_total"), in_passive().alias("in_passive"),
        can_be_present().alias("can_be_present"))


def roster_labels(workers: DataFrame, logs: DataFrame) -> DataFrame:
    rows = with_last_scan(workers, logs)
    return rows.select("card_id", status_label().alias("status_label"),
                       presence_label("last_direction").alias("presence_label"),
                       initial("name").alias("initial"))


def next_inferred_direction(workers: DataFrame, logs: DataFrame) -> DataFrame:
    """The direction an undirected scan of each worker's card would get now."""
    seeds = history_seeds(logs)
    rows = workers.select("card_id").join(seeds, "card_id", "left")
    has = F.coalesce(F.col("has_history"), F.lit(False))
    return rows.select("card_id", has.alias("has_history"),
                       F.col("seed_direction").alias("last_direction"),
                       next_inferred(F.col("seed_direction"), has).alias("next_direction"))


def present_workers(workers: DataFrame, logs: DataFrame) -> DataFrame:
    """Who is on site now: active registered workers whose newest scan is IN."""
    return agg.present_cards(logs, workers).select(
        "card_id", "name", "surname", status_or_active("status").alias("status"),
        F.col("scanned_at").alias("last_scanned_at"), F.lit("PRESENT (IN)").alias("label"))


# --------------------------------------------------------------------------- log views

HISTORY_COLUMNS = LOG_COLUMNS + ["worker_name", "worker_surname", "worker_status"]


def filtered_history(logs: DataFrame, workers: DataFrame, term: str | None,
                     direction: str | None) -> DataFrame:
    """Enriched log rows passing the direction filter and the search term.

    The term is looked for once in each worker's card and names.  Only the cards of
    rows without a worker are searched row by row.
    """
    rows, pattern = filter_direction(logs, direction), like_pattern(term)
    if pattern is None:
        return enrich_logs(rows, workers)
    found = workers.withColumn("_found", ilike_any(["card_id", "name", "surname"], pattern))
    return enrich_logs(rows, found, "_found").where(
        F.coalesce("_found", ilike_any(["card_id"], pattern))).drop("_found")


def page_bounds(page, limit) -> tuple[int, int]:
    """Page number and size; zero, empty or non-numeric values fall back to 1 and 50."""
    def parse(v, default):
        try:
            n = int(float(str(v).strip()))      # "2.0" is page 2
        except (OverflowError, ValueError):
            return default
        if n < 0:
            raise ValueError("page and limit must not be negative")
        return n or default
    return parse(page, 1), parse(limit, 50)


def history_page(logs: DataFrame, workers: DataFrame, term: str | None = None,
                 direction: str | None = None, page=1, limit=50) -> DataFrame:
    """One page of the enriched history, newest first, with positions."""
    p, n = page_bounds(page, limit)
    rows = filtered_history(logs, workers, term, direction).select(*HISTORY_COLUMNS)
    if p > 1:
        rows, before = hours_of_page(rows, (p - 1) * n + 1, p * n)
        return rows_in_range(rows, newest_first(), (p - 1) * n + 1, p * n, before=before)
    return rows_in_range(rows, newest_first(), 1, n)


def history_page_info(logs: DataFrame, workers: DataFrame, term: str | None = None,
                      direction: str | None = None, page=1, limit=50) -> DataFrame:
    """Total rows, page, page size and page count (at least 1) of a history query."""
    p, n = page_bounds(page, limit)
    rows = filter_direction(logs, direction)
    if term not in (None, ""):
        rows = filtered_history(logs, workers, term, direction)   # the join is only needed to search names
    total = rows.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return total.select(
        "total", F.lit(p).cast("int").alias("page"), F.lit(n).cast("int").alias("limit"),
        F.greatest(F.ceil(F.col("total") / F.lit(n)), F.lit(1)).cast("bigint").alias("total_pages"))


def recent_scans(logs: DataFrame, workers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest scans with the worker's name; the top-k runs before the join."""
    head = top_k(logs.select("id", "card_id", "direction", "scanned_at"), newest_first(), k)
    w = workers.select("card_id", "name", "surname", F.col("status").alias("_ws"))
    return (head.join(w, "card_id", "left")
            .select("id", "card_id", "direction", "scanned_at", "name", "surname",
                    status_or_active("_ws").alias("status"), "position"))


def history_display_rows(logs: DataFrame, workers: DataFrame) -> DataFrame:
    rows = enrich_logs(logs, workers)
    return rows.select(
        "id", worker_label("worker_name", "worker_surname").alias("worker_label"),
        badge("direction").alias("badge"),
        F.coalesce(F.upper("direction") == "IN", F.lit(False)).alias("is_in"),
        (status_key("worker_status") == "PASSIVE").alias("is_passive"),
        display_time("scanned_at").alias("shown_time"))


EXPORT_HEADER = ["Log ID", "Timestamp", "Card ID", "First Name", "Last Name", "Worker Status",
                 "Direction", "Device Serial", "IP Address", "Firmware"]
EXPORT_COLUMNS = ["log_id", "timestamp", "card_id", "first_name", "last_name", "worker_status",
                  "direction", "device_serial", "ip_address", "firmware"]


def export_rows(logs: DataFrame, workers: DataFrame) -> DataFrame:
    """The whole enriched log as text columns, NULL as "", with newest-first positions."""
    rows = enrich_logs(logs, workers)
    text = {
        "log_id": F.col("id").cast("string"),
        "timestamp": iso_millis("scanned_at"),
        "card_id": F.col("card_id"),
        "first_name": F.col("worker_name"),
        "last_name": F.col("worker_surname"),
        "worker_status": F.col("worker_status"),
        "direction": F.col("direction"),
        "device_serial": F.col("device_serial"),
        "ip_address": F.col("ip_address"),
        "firmware": F.col("firmware"),
    }
    out = rows.select("id", "scanned_at", *[F.coalesce(c, F.lit("")).alias(n) for n, c in text.items()])
    return with_position(out, newest_first()).select(*EXPORT_COLUMNS, "position")


def pseudonymized_logs(logs: DataFrame, workers: DataFrame, salt: str) -> DataFrame:
    """Log rows with card ids and names replaced by salted SHA-256 hashes."""
    rows = enrich_logs(logs, workers)
    return rows.select("id", salted_sha256("card_id", salt).alias("card_hash"),
                       salted_sha256("worker_name", salt).alias("name_hash"),
                       salted_sha256("worker_surname", salt).alias("surname_hash"),
                       "direction", "scanned_at")


def roster_documents(workers: DataFrame, logs: DataFrame) -> DataFrame:
    """Each worker with its newest scan as one JSON document (NULL as JSON null)."""
    rows = with_last_scan(workers, logs)
    doc = F.to_json(F.struct(
        "card_id", "name", "surname", status_or_active("status").alias("status"),
        "last_direction", iso_millis("last_scanned_at").alias("last_scanned_at")),
        {"ignoreNullFields": "false"})
    return rows.select("card_id", doc.alias("doc"))


def validation_problems(logs: DataFrame) -> DataFrame:
    """Log rows that break the log's column rules, with the names of the broken rules."""
    def longer(c: str, n: int) -> Column:
        return F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False))
    ws = rf"\A{WHITE_SPACE}|{WHITE_SPACE}\z"
    checks = [
        ("no_card", F.col("card_id").isNull() | (F.col("card_id") == "")),
        ("padded_card", F.coalesce(F.col("card_id").rlike(ws), F.lit(False))),
        ("bad_direction", ~F.coalesce(F.col("direction").isin("IN", "OUT"), F.lit(False))),
        ("no_time", F.col("scanned_at").isNull()),
        ("too_long", longer("card_id", 50) | longer("direction", 10) | longer("device_serial", 50)
         | longer("ip_address", 45) | longer("firmware", 10)),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return (logs.select("id", problems.alias("problems"))
            .where(F.size("problems") > 0))


# --------------------------------------------------------------------------- dataset level

def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def total_workers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.worker_counts(_t(spark, tables_dir).workers).select("total_workers")


def passive_workers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.worker_counts(_t(spark, tables_dir).workers).select("passive_workers")


def scans_today_report(spark: SparkSession, tables_dir: str, today=DEFAULT_DAY) -> DataFrame:
    return agg.row_count(since_day(_t(spark, tables_dir).attendance_logs, today), "scans_today")


def currently_present_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return agg.currently_present(t.attendance_logs, t.workers)


def active_devices_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = _t(spark, tables_dir).attendance_logs
    return logs.agg(F.count_distinct("device_serial").cast("bigint").alias("active_devices"))


def roster_size_report(spark: SparkSession, tables_dir: str, term=DEFAULT_SEARCH,
                       status=DEFAULT_STATUS) -> DataFrame:
    w = _t(spark, tables_dir).workers
    return agg.row_count(filter_status(search(w, term, ["card_id", "name", "surname"]), status))


def latest_scan_per_card_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_scan(_t(spark, tables_dir).attendance_logs).select(
        "card_id", "id", "direction", "device_serial", "ip_address", "firmware", "scanned_at")


def last_scan_for_card_report(spark: SparkSession, tables_dir: str, card: str | None = None) -> DataFrame:
    """Newest row of one card; by default the card of the log's first row (smallest id)."""
    logs = _t(spark, tables_dir).attendance_logs
    if card is not None:
        return last_scan_for_card(logs, card)
    first_card = logs.agg(F.min_by("card_id", "id").alias("card_id"))
    mine = logs.join(F.broadcast(first_card), "card_id", "left_semi")   # one row: size bound is 1
    return latest_scan(mine, ["id", "card_id", "direction", "scanned_at"]).select(
        "id", "direction", "scanned_at")


def workers_with_last_scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return with_last_scan(t.workers, t.attendance_logs).select(
        "card_id", "name", "surname", "status", "last_direction", "last_scanned_at")


def enriched_logs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return enrich_logs(t.attendance_logs, t.workers).select(*HISTORY_COLUMNS)


def present_workers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return present_workers(t.workers, t.attendance_logs)


def recent_scans_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = _t(spark, tables_dir)
    return recent_scans(t.attendance_logs, t.workers, k)


def roster_json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return roster_documents(t.workers, t.attendance_logs)


def pseudonymized_log_report(spark: SparkSession, tables_dir: str, salt: str = "export-salt") -> DataFrame:
    t = _t(spark, tables_dir)
    return pseudonymized_logs(t.attendance_logs, t.workers, salt)


def daily_scan_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.daily_scan_counts(_t(spark, tables_dir).attendance_logs)


def device_daily_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.device_daily_activity(_t(spark, tables_dir).attendance_logs)


def device_fleet_inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.device_fleet_inventory(_t(spark, tables_dir).attendance_logs)


def approx_distinct_cards_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_distinct_cards_per_day(_t(spark, tables_dir).attendance_logs)


def approx_cards_per_device_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_cards_per_device(_t(spark, tables_dir).attendance_logs)


def worker_search_report(spark: SparkSession, tables_dir: str, term=DEFAULT_SEARCH) -> DataFrame:
    return search(_t(spark, tables_dir).workers, term, ["card_id", "name", "surname"])


def workers_by_status_report(spark: SparkSession, tables_dir: str, status=DEFAULT_STATUS) -> DataFrame:
    return filter_status(_t(spark, tables_dir).workers, status)


def logs_by_direction_report(spark: SparkSession, tables_dir: str, direction=DEFAULT_DIRECTION) -> DataFrame:
    return filter_direction(_t(spark, tables_dir).attendance_logs, direction)


def scans_since_midnight_report(spark: SparkSession, tables_dir: str, today=DEFAULT_DAY) -> DataFrame:
    return since_day(_t(spark, tables_dir).attendance_logs, today)


def registered_logs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return registered_logs(t.attendance_logs, t.workers).select(*LOG_COLUMNS, "status")


def next_inferred_direction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return next_inferred_direction(t.workers, t.attendance_logs)


def worker_access_flags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worker_access_flags(_t(spark, tables_dir).workers)


def history_display_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history_display_rows(t.attendance_logs, t.workers)


def roster_labels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return roster_labels(t.workers, t.attendance_logs)


def worker_roster_report(spark: SparkSession, tables_dir: str, term=DEFAULT_SEARCH,
                         status=DEFAULT_STATUS) -> DataFrame:
    t = _t(spark, tables_dir)
    return roster(t.workers, t.attendance_logs, term, status)


def attendance_history_page_report(spark: SparkSession, tables_dir: str, term=DEFAULT_SEARCH,
                                   direction=DEFAULT_DIRECTION, page=3, limit=50) -> DataFrame:
    t = _t(spark, tables_dir)
    return history_page(t.attendance_logs, t.workers, term, direction, page, limit)


def attendance_history_page_info_report(spark: SparkSession, tables_dir: str, term=DEFAULT_SEARCH,
                                        direction=DEFAULT_DIRECTION, page=3, limit=50) -> DataFrame:
    t = _t(spark, tables_dir)
    return history_page_info(t.attendance_logs, t.workers, term, direction, page, limit)


def attendance_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return export_rows(t.attendance_logs, t.workers)


def attendance_log_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_problems(_t(spark, tables_dir).attendance_logs)


# --------------------------------------------------------------------------- export jobs

def run_csv_export(spark: SparkSession, tables_dir: str, location: str) -> None:
    """Write the whole enriched log as CSV, newest first, across ordered part files.

    The order comes from a range partitioning on the sort key, so the export
    needs no positions and no single-task sort.
    """
    t = _t(spark, tables_dir)
    rows = enrich_logs(t.attendance_logs, t.workers)
    text = rows.select("id", "scanned_at", *[F.coalesce(c, F.lit("")).alias(n) for n, c in {
        "log_id": F.col("id").cast("string"), "timestamp": iso_millis("scanned_at"),
        "card_id": F.col("card_id"), "first_name": F.col("worker_name"), "last_name": F.col("worker_surname"),
        "worker_status": F.col("worker_status"), "direction": F.col("direction"),
        "device_serial": F.col("device_serial"), "ip_address": F.col("ip_address"),
        "firmware": F.col("firmware")}.items()])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = text.repartitionByRange(n, *newest_first()).sortWithinPartitions(*newest_first())
    (ordered.select(*[F.col(c).alias(h) for c, h in zip(EXPORT_COLUMNS, EXPORT_HEADER)])
     .write.mode("errorifexists").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").csv(location))


def run_roster_json_export(spark: SparkSession, tables_dir: str, location: str) -> int:
    """Write one JSON document per worker and the roster count beside them; returns the count."""
    t = _t(spark, tables_dir)
    return sinks.export_json_documents(roster_documents(t.workers, t.attendance_logs), location)


def run_pseudonymized_export(spark: SparkSession, tables_dir: str, location: str, salt: str) -> None:
    """Write the log with hashed card ids and names; no clear-text id or name is written."""
    t = _t(spark, tables_dir)
    sinks.write_table(pseudonymized_logs(t.attendance_logs, t.workers, salt), location)


def run_log_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Split the imported log into clean rows and quarantined rows with their problems.

    Returns the run folder holding ``problems``, ``clean_logs`` and ``quarantine``.
    """
    logs = _t(spark, tables_dir).attendance_logs
    run = sinks.new_run_folder(out_dir)
    sinks.write_table(validation_problems(logs), f"{run}/problems")
    found = spark.read.parquet(f"{run}/problems")
    sinks.write_table(logs.join(found.select("id"), "id", "left_anti"), f"{run}/clean_logs")
    sinks.write_table(logs.join(found, "id", "inner"), f"{run}/quarantine")
    return run
