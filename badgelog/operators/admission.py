"""Admission of device scans and manual punches.

Device scans (terminal requests) and administrator punches are checked in a
fixed order; the first failing check decides the outcome:

* device scan: ``malformed`` (not a JSON object), ``missing_field`` (card or
  serial absent, null, false, 0 or ""), ``unregistered`` (no worker with
  exactly that card text), ``passive`` (status PASSIVE or INACTIVE in any
  case), ``invalid_value`` (a truthy non-text direction, or a serial, address
  or firmware longer than the log columns), else ``accepted``;
* manual punch: ``missing_field``, ``bad_direction``, ``unregistered``,
  ``passive`` (only PASSIVE blocks a punch), ``invalid_value``, else
  ``accepted``.

Accepted events become attendance log rows with ``id = event_id`` and
``scanned_at`` = arrival time plus the site offset.  Directions of device
scans that do not name IN or OUT are resolved by ``resolve_directions``,
over both feeds together when punches are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.status import device_admitted, punch_admitted
from badgelog.functions.text import blank, clean, default
from badgelog.functions.time import site_time
from badgelog.operators.direction import resolve_directions
from badgelog.operators.joins import lookup_worker
from badgelog.sources.bodies import decoded_requests

WEB_SERIAL = "WEB-ADMIN"
WEB_IP = "127.0.0.1"
WEB_FIRMWARE = "WEB-1.0"

LOG_ROW = ["id", "card_id", "direction", "device_serial", "ip_address", "firmware", "scanned_at"]


def gate_requests(decoded: DataFrame, workers: DataFrame) -> DataFrame:
    """Registry lookup and outcome for requests already split into their fields."""
    d = lookup_worker(decoded, workers)
    outcome = (F.when(~F.col("parsed"), F.lit("malformed"))
               .when(F.col("card_id").isNull() | F.col("serial").isNull(), F.lit("missing_field"))
               .when(~F.col("registered"), F.lit("unregistered"))
               .when(~device_admitted("status"), F.lit("passive"))
               .when(F.col("bad_direction") | F.col("too_long"), F.lit("invalid_value"))
               .otherwise(F.lit("accepted")))
    return d.withColumn("outcome", outcome)


def scan_outcomes(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Every distinct request with its decoded fields, registry entry and outcome."""
    return gate_requests(decoded_requests(requests), workers)


def punch_outcomes(punches: DataFrame, workers: DataFrame) -> DataFrame:
    """Every punch with its trimmed card, registry entry and outcome."""
    p = punches.withColumn("_sent_card", F.col("card_id")).withColumn("card_id", clean("card_id"))
    p = lookup_worker(p, workers)
    upper = F.upper(F.col("direction"))
    outcome = (F.when(blank("_sent_card") | blank("direction"), F.lit("missing_field"))
               .when(~upper.isin("IN", "OUT"), F.lit("bad_direction"))
               .when(~F.col("registered"), F.lit("unregistered"))
               .when(~punch_admitted("status"), F.lit("passive"))
               .when(F.coalesce(F.length(F.rtrim("device_serial")) > 50, F.lit(False)),
                     F.lit("invalid_value"))
               .otherwise(F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    return (p.withColumn("outcome", outcome)
            .withColumn("explicit_direction", F.when(ok, upper))
            .withColumn("log_serial", F.when(ok, default("device_serial", WEB_SERIAL, empty_is_null=True)))
            .withColumn("log_ip", F.when(ok, F.lit(WEB_IP)))
            .withColumn("log_firmware", F.when(ok, F.lit(WEB_FIRMWARE)))
            .withColumn("log_time", F.when(ok, site_time("received_at"))))


def _accepted_scans(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("outcome") == "accepted")
            .select("event_id", "received_at", "card_id", "explicit_direction",
                    F.col("serial").alias("device_serial"), F.col("ip").alias("ip_address"),
                    F.col("fw").alias("firmware")))


def _accepted_punches(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("outcome") == "accepted")
            .select("event_id", "received_at", "card_id", "explicit_direction",
                    F.col("log_serial").alias("device_serial"), F.col("log_ip").alias("ip_address"),
                    F.col("log_firmware").alias("firmware")))


def new_log_rows(scan_results: DataFrame | None, punch_results: DataFrame | None,
                 logs: DataFrame) -> DataFrame:
    """Log rows of all accepted events, with directions resolved across both feeds."""
    parts = []
    if scan_results is not None:
        parts.append(_accepted_scans(scan_results))
    if punch_results is not None:
        parts.append(_accepted_punches(punch_results))
    accepted = parts[0]
    for p in parts[1:]:
        accepted = accepted.unionByName(p)
    resolved = resolve_directions(accepted, logs)
    return resolved.select(F.col("event_id").alias("id"), "card_id", "direction", "device_serial",
                           "ip_address", "firmware", site_time("received_at").alias("scanned_at"),
                           "received_at")


def ingest_scans(requests: DataFrame, workers: DataFrame, logs: DataFrame) -> DataFrame:
    """Outcome of every distinct request, with direction and log time for accepted ones.

    Refused requests and resolved accepted ones are unioned rather than
    joined back, so the request set is never shuffled a second time.
    """
    return ingest_from_outcomes(scan_outcomes(requests, workers), logs)


def ingest_from_outcomes(outcomes: DataFrame, logs: DataFrame) -> DataFrame:
    """``ingest_scans`` for requests that were already decoded and gated.

    Refused requests travel through the direction scan with weight 0, so
    every request is decoded and shuffled once on its way to the result.
    """
    ok = F.col("outcome") == "accepted"
    rows = outcomes.select("event_id", "received_at", "card_id", "outcome",
                           F.when(ok, F.col("explicit_direction")).alias("explicit_direction"),
                           ok.cast("int").alias("_take"))
    resolved = resolve_directions(rows, logs, weight="_take")
    return resolved.select("event_id", "outcome", "card_id",
                           F.when(ok, F.col("direction")).alias("direction"),
                           F.when(ok, site_time("received_at")).alias("scanned_at"))


def ingest_punches(punches: DataFrame, workers: DataFrame) -> DataFrame:
    """Outcome of every punch, with the log values of accepted ones."""
    p = punch_outcomes(punches, workers)
    return p.select("event_id", "outcome", "card_id",
                    F.col("explicit_direction").alias("direction"),
                    F.col("log_serial").alias("device_serial"), F.col("log_ip").alias("ip_address"),
                    F.col("log_firmware").alias("firmware"), F.col("log_time").alias("scanned_at"))


def admit_reads(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Admission of reader-generated requests (card, in/out, serial, ip, fw as columns).

    These come from the terminal itself, so they are always well formed and
    always name a direction.
    """
    decoded = requests.select(
        "event_id", "received_at", F.lit(True).alias("parsed"),
        F.when(~blank("card_id"), F.col("card_id")).alias("card_id"),
        F.when(~blank("serial"), F.col("serial")).alias("serial"), "ip", "fw",
        F.upper("direction").alias("explicit_direction"), F.lit(False).alias("bad_direction"),
        F.coalesce((F.length(F.rtrim("serial")) > 50) | (F.length(F.rtrim("ip")) > 45)
                   | (F.length(F.rtrim("fw")) > 10), F.lit(False)).alias("too_long"))
    g = gate_requests(decoded, workers)
    ok = F.col("outcome") == "accepted"
    return g.select("event_id", "received_at", "card_id", "outcome",
                    F.when(ok, F.col("explicit_direction")).alias("direction"),
                    F.when(ok, site_time("received_at")).alias("scanned_at"),
                    "serial", "ip", "fw")
