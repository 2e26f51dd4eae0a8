"""Replaying scans, punches and registry changes together.

Admission reads the registry as it stands when the scan arrives, while the
reports read it as it stands now.  To replay a period in which the registry
changed, every scan must be gated against the registry version of its own
moment.  That is an as-of lookup per card: the accepted registry changes
and the scans are put in one arrival-ordered stream per card, and each
scan carries forward the card's last known existence, name and status with
a bucketed running "last non-NULL" scan -- no join on time ranges and no
per-event loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.status import device_admitted, punch_admitted
from badgelog.functions.text import blank, clean
from badgelog.functions.time import site_time
from badgelog.operators.admission import WEB_FIRMWARE, WEB_IP, WEB_SERIAL
from badgelog.operators.direction import resolve_directions
from badgelog.operators.registry import command_outcomes
from badgelog.operators.scan import filled_hour_bucket, keyed_running
from badgelog.sources.bodies import decoded_requests


def _as_of_registry(events: DataFrame, workers: DataFrame, decided: DataFrame) -> DataFrame:
    """Attach to each event the registry entry of its card as of the event's arrival."""
    changes = (decided.where(F.col("outcome") == "accepted")
               .select(F.col("card").alias("card_id"), "received_at", "event_id",
                       F.lit(True).alias("_exists"), "sets_names",
                       F.col("new_name").alias("_name"), F.col("new_surname").alias("_surname"),
                       F.col("new_status").alias("_status"), F.lit(True).alias("_is_change")))
    base = workers.select("card_id", F.lit(True).alias("_snap"), F.col("name").alias("_sname"),
                          F.col("surname").alias("_ssurname"), F.col("status").alias("_sstatus"))
    ev = events.withColumn("_is_change", F.lit(False))
    allrows = ev.unionByName(changes, allowMissingColumns=True)
    allrows = allrows.withColumn("_names", F.when(F.col("sets_names"), F.struct("_name", "_surname")))
    run = keyed_running(allrows, ["card_id"], filled_hour_bucket("received_at"), ["received_at", "event_id"],
                        lasts=("_exists", "_names", "_status"), sparse=True, per_key=base)
    return (run.where(~F.col("_is_change"))
            .withColumn("registered", F.coalesce(F.col("_snap"), F.col("_last__exists"), F.lit(False)))
            .withColumn("name", F.coalesce(F.col("_last__names._name"), F.col("_sname")))
            .withColumn("surname", F.coalesce(F.col("_last__names._surname"), F.col("_ssurname")))
            .withColumn("status", F.when(F.col("_last__status").isNotNull(), F.col("_last__status"))
                        .otherwise(F.col("_sstatus"))))


def gated_events(requests: DataFrame, punches: DataFrame, workers: DataFrame, decided: DataFrame) -> DataFrame:
    """Every distinct scan and every punch with its ``outcome`` under the registry of its moment.

    ``decided`` are the registry commands with their outcomes.
    """
    scans = decoded_requests(requests).select(
        "event_id", "received_at", "card_id", "parsed", "serial", "ip", "fw", "explicit_direction",
        "bad_direction", "too_long", F.lit("scan").alias("feed"),
        F.lit(False).alias("_missing"), F.lit(False).alias("_bad_dir"), F.lit(None).cast("string").alias("_desk"))
    p_up = F.upper("direction")
    punch_rows = punches.select(
        "event_id", "received_at", clean("card_id").alias("card_id"), F.lit(True).alias("parsed"),
        F.lit(None).cast("string").alias("serial"), F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("string").alias("fw"), F.when(p_up.isin("IN", "OUT"), p_up).alias("explicit_direction"),
        F.lit(False).alias("bad_direction"),
        F.coalesce(F.length(F.rtrim("device_serial")) > 50, F.lit(False)).alias("too_long"),
        F.lit("punch").alias("feed"), (blank("card_id") | blank("direction")).alias("_missing"),
        (~F.coalesce(p_up.isin("IN", "OUT"), F.lit(False))).alias("_bad_dir"),
        F.col("device_serial").alias("_desk"))
    events = _as_of_registry(scans.unionByName(punch_rows), workers, decided)
    is_scan = F.col("feed") == "scan"
    outcome = (F.when(is_scan & ~F.col("parsed"), F.lit("malformed"))
               .when(is_scan & (F.col("card_id").isNull() | F.col("serial").isNull()), F.lit("missing_field"))
               .when(~is_scan & F.col("_missing"), F.lit("missing_field"))
               .when(~is_scan & F.col("_bad_dir"), F.lit("bad_direction"))
               .when(~F.col("registered"), F.lit("unregistered"))
               .when(is_scan & ~device_admitted("status"), F.lit("passive"))
               .when(~is_scan & ~punch_admitted("status"), F.lit("passive"))
               .when(F.col("bad_direction") | F.col("too_long"), F.lit("invalid_value"))
               .otherwise(F.lit("accepted")))
    return events.withColumn("outcome", outcome)


def with_log_values(gated: DataFrame, logs: DataFrame) -> DataFrame:
    """Outcome and log values of gated events, with directions continued from ``logs``."""
    is_scan = F.col("feed") == "scan"
    accepted = gated.where(F.col("outcome") == "accepted").select(
        "event_id", "received_at", "card_id", "explicit_direction", "feed",
        F.when(is_scan, F.col("serial")).when(blank("_desk"), F.lit(WEB_SERIAL)).otherwise(F.col("_desk"))
        .alias("device_serial"),
        F.when(is_scan, F.col("ip")).otherwise(F.lit(WEB_IP)).alias("ip_address"),
        F.when(is_scan, F.col("fw")).otherwise(F.lit(WEB_FIRMWARE)).alias("firmware"))
    resolved = resolve_directions(accepted, logs).select(
        "event_id", "feed", F.lit("accepted").alias("outcome"), "card_id", "direction", "device_serial",
        "ip_address", "firmware", site_time("received_at").alias("scanned_at"))
    refused = gated.where(F.col("outcome") != "accepted").select(
        "event_id", "feed", "outcome", "card_id", F.lit(None).cast("string").alias("direction"),
        F.lit(None).cast("string").alias("device_serial"), F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("string").alias("firmware"), F.lit(None).cast("timestamp_ntz").alias("scanned_at"))
    return refused.unionByName(resolved)


def ingest_with_registry_changes(requests: DataFrame, punches: DataFrame, workers: DataFrame,
                                 commands: DataFrame, logs: DataFrame) -> DataFrame:
    """Outcome and log values of every scan and punch, gated by the registry of its moment."""
    return with_log_values(gated_events(requests, punches, workers, command_outcomes(workers, commands)), logs)
