"""Analyses of the raw terminal request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.messages import scan_message
from badgelog.functions.text import clean
from badgelog.functions.time import site_day
from badgelog.operators.admission import scan_outcomes
from badgelog.operators.alerts import by_hour
from badgelog.operators.joins import lookup_worker
from badgelog.operators.scan import hour_bucket, keyed_running
from badgelog.sources.bodies import decoded_requests, parse_scan_bodies


def body_fields(requests: DataFrame) -> DataFrame:
    """Every request row (repeats kept) with its five fields as text and the card's JSON type."""
    p = parse_scan_bodies(requests)
    on = F.col("parsed")
    return p.select("event_id", "received_at", "parsed",
                    *[F.when(on, F.col(c)).alias(c)
                      for c in ["card_id", "card_id_type", "direction", "serial", "ip", "fw"]])


def scan_worker_lookup(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Registry entry (exact card text) of every distinct request that names a card."""
    d = decoded_requests(requests).where(F.col("card_id").isNotNull())
    return lookup_worker(d, workers).select("event_id", "card_id", "registered", "name", "surname", "status")


def outcome_messages(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """The text the terminal shows for each distinct request."""
    return scan_outcomes(requests, workers).select("event_id", "outcome", scan_message().alias("message"))


def unregistered_scans(requests: DataFrame, workers: DataFrame) -> DataFrame:
    o = scan_outcomes(requests, workers)
    return o.where(F.col("outcome") == "unregistered").select("event_id", "received_at", "card_id",
                                                               "serial", "ip")


def denied_summary(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Requests per site day (arrival time plus the site offset) and outcome."""
    o = scan_outcomes(requests, workers)
    return (o.groupBy(site_day("received_at").alias("scan_day"), "outcome")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))


def repeated_requests(requests: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Requests that repeat the previous request of the same card at the same terminal.

    The previous request per (card, serial) comes from a bucketed running
    scan, so a terminal that replays one card endlessly does not end up in
    one task.
    """
    d = (decoded_requests(requests)
         .where(F.col("parsed") & F.col("card_id").isNotNull() & F.col("serial").isNotNull())
         .select("event_id", "received_at", "card_id", "serial"))
    r = keyed_running(d, ["card_id", "serial"], hour_bucket("received_at"), ["received_at", "event_id"],
                      previous=("event_id", "received_at"))
    gap_us = F.timestamp_diff("MICROSECOND", F.col("_prev.received_at"), F.col("received_at"))
    return (r.where(F.col("_prev").isNotNull() & (gap_us <= F.lit(window_ms * 1000)))
            .select("event_id", "card_id", "serial", F.col("_prev.event_id").alias("previous_event_id"),
                    F.floor(gap_us / F.lit(1000)).cast("bigint").alias("gap_ms")))


def out_of_order_requests(requests: DataFrame, id_bucket_bits: int = 16) -> DataFrame:
    """Requests that arrived after a request of the same card with a smaller event id."""
    d = (decoded_requests(requests).where(F.col("parsed") & F.col("card_id").isNotNull())
         .select("event_id", "received_at", "card_id"))
    r = keyed_running(d, ["card_id"], F.shiftright(F.col("event_id"), id_bucket_bits), ["event_id"],
                      maxes=("received_at",), exclusive_max=True)
    return (r.where(F.col("_max_received_at") > F.col("received_at"))
            .select("event_id", "card_id", "received_at",
                    F.col("_max_received_at").alias("ahead_received_at")))


def passive_denials(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Per disabled worker, the device requests refused because of the status.

    Disabled badges that keep being presented point to cards that were not
    collected when a worker was deactivated.
    """
    refused = scan_outcomes(requests, workers).where(F.col("outcome") == "passive")
    worker = ["card_id", "name", "surname", "status"]
    per_hour = by_hour(refused).groupBy(*worker, "_hour", "serial").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return (per_hour.groupBy(*worker)
            .agg(F.sum("n").cast("bigint").alias("attempts"),
                 F.count_distinct("serial").cast("bigint").alias("devices"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
            .select("card_id", "attempts", "devices", "first_seen", "last_seen", "name", "surname", "status"))


def card_text_mismatches(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Unregistered card texts that equal a registered card after trimming and upper-casing.

    Card lookup is exact, so a terminal or import that pads or lower-cases
    ids makes known workers look unknown.  Refused requests are reduced to
    one row per card text before they meet the registry.
    """
    refused = scan_outcomes(requests, workers).where(F.col("outcome") == "unregistered")
    per_hour = by_hour(refused).groupBy("card_id", "_hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    refused = (per_hour.groupBy("card_id")
               .agg(F.sum("n").cast("bigint").alias("attempts"),
                    F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
               .withColumn("_norm", F.upper(clean("card_id"))))
    known = workers.select(F.col("card_id").alias("registered_card"),
                           F.upper(clean("card_id")).alias("_norm"))
    return (refused.join(known, "_norm", "inner")
            .select("card_id", "registered_card", "attempts", "first_seen", "last_seen"))
