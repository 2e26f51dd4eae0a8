"""Counts and summaries over the registry and the attendance log.

Each count is a single aggregation with partial (map-side) aggregation, so
no count funnels raw rows into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.status import can_be_present, in_passive, in_total
from badgelog.operators.filters import as_date
from badgelog.operators.latest import latest_scan


def worker_counts(workers: DataFrame) -> DataFrame:
    """One row: ``total_workers`` (status NULL or exactly ACTIVE) and ``passive_workers``."""
    return workers.agg(F.count_if(in_total()).cast("bigint").alias("total_workers"),
                       F.count_if(in_passive()).cast("bigint").alias("passive_workers"))


def log_counts(logs: DataFrame, today: _dt.date | str) -> DataFrame:
    """One row: ``scans_today`` (rows from midnight on) and ``active_devices``."""
    midnight = F.lit(_dt.datetime.combine(as_date(today), _dt.time())).cast("timestamp_ntz")
    return logs.agg(F.count_if(F.col("scanned_at") >= midnight).cast("bigint").alias("scans_today"),
                    F.count_distinct("device_serial").cast("bigint").alias("active_devices"))


def present_cards(logs: DataFrame, workers: DataFrame) -> DataFrame:
    """Registered, active workers whose newest log row is an IN.

    The newest row per card is reduced before the join, so the join sees one
    row per card instead of the whole log.
    """
    latest = latest_scan(logs, ["card_id", "direction", "scanned_at"])
    return (latest.join(workers, "card_id", "inner")
            .where((F.upper(F.col("direction")) == "IN") & can_be_present("status")))


def currently_present(logs: DataFrame, workers: DataFrame) -> DataFrame:
    return present_cards(logs, workers).agg(F.count(F.lit(1)).cast("bigint").alias("currently_present"))


def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def daily_scan_counts(logs: DataFrame) -> DataFrame:
    """Per site day: rows, distinct cards and the IN/OUT split."""
    return (logs.where(F.col("scanned_at").isNotNull())
            .groupBy(F.to_date("scanned_at").alias("scan_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("scans"),
                 F.count_distinct("card_id").cast("bigint").alias("distinct_cards"),
                 F.count_if(F.upper("direction") == "IN").cast("bigint").alias("ins"),
                 F.count_if(F.upper("direction") == "OUT").cast("bigint").alias("outs")))


def device_daily_activity(logs: DataFrame) -> DataFrame:
    """Per terminal and site day: scans, distinct cards, first and last scan."""
    return (logs.where(F.col("scanned_at").isNotNull())
            .groupBy("device_serial", F.to_date("scanned_at").alias("scan_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("scans"),
                 F.count_distinct("card_id").cast("bigint").alias("distinct_cards"),
                 F.min("scanned_at").alias("first_scan"), F.max("scanned_at").alias("last_scan")))


def device_fleet_inventory(logs: DataFrame) -> DataFrame:
    """Per terminal: activity span, scans, and the firmware and address it last reported."""
    last_key = F.when(F.col("scanned_at").isNotNull(), F.struct("scanned_at", "id"))
    return (logs.where(F.col("device_serial").isNotNull())
            .groupBy("device_serial")
            .agg(F.count(F.lit(1)).cast("bigint").alias("scans"),
                 F.min("scanned_at").alias("first_seen"), F.max("scanned_at").alias("last_seen"),
                 F.max_by(F.struct("firmware", "ip_address"), last_key).alias("_last"),
                 F.count_distinct("firmware").cast("bigint").alias("firmware_versions"))
            .select("device_serial", "scans", "first_seen", "last_seen",
                    F.col("_last.firmware").alias("firmware"),
                    F.col("_last.ip_address").alias("ip_address"), "firmware_versions"))


def approx_distinct_cards_per_day(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site day, a HyperLogLog++ estimate of the distinct cards scanned."""
    return (logs.where(F.col("scanned_at").isNotNull())
            .groupBy(F.to_date("scanned_at").alias("scan_day"))
            .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("approx_cards")))


def approx_cards_per_device(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per terminal, a HyperLogLog++ estimate of the distinct cards it has seen."""
    return (logs.where(F.col("device_serial").isNotNull())
            .groupBy("device_serial")
            .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("approx_cards")))
