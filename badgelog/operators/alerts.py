"""Unknown-card alerts.

Three writers change the alert list: an unregistered device scan opens or
refreshes the alert of its exact card text, and an administrator dismissal
or an accepted registration of the (trimmed) card clears it.  In arrival
order, an alert is open at the end when its card has a scan after the
card's last clear; its values come from the latest such scan, and the list
is ordered by the first scan since the last clear.  A scan after the card's
first accepted registration is no longer unknown.

All of this reduces to per-card aggregates (last clear, first and last open
scan) and joins; nothing is replayed event by event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.ids import alert_id
from badgelog.functions.text import clean
from badgelog.functions.time import iso_millis
from badgelog.operators.admission import scan_outcomes
from badgelog.operators.ordering import with_position
from badgelog.operators.registry import command_outcomes

ALERT_COLUMNS = ["card_id", "id", "serial", "ip", "timestamp", "position"]


def unknown_scans(requests: DataFrame, workers: DataFrame,
                  outcomes: DataFrame | None = None) -> DataFrame:
    """Distinct requests refused because the card is not in the registry snapshot."""
    o = outcomes if outcomes is not None else scan_outcomes(requests, workers)
    return (o.where(F.col("outcome") == "unregistered")
            .select("event_id", "received_at", "card_id", "serial", "ip"))


def accepted_registrations(decided: DataFrame) -> DataFrame:
    """Accepted registrations among commands with outcomes."""
    return (decided.where((F.col("op") == "register") & (F.col("outcome") == "accepted"))
            .select("event_id", "received_at", F.col("card").alias("card_id")))


def by_hour(scans: DataFrame) -> DataFrame:
    """Scans dealt out by card and hour (``_hour``), whatever the join before them did."""
    return scans.withColumn("_hour", F.date_trunc("hour", "received_at")).repartition("card_id", "_hour")


def alert_events(requests: DataFrame, workers: DataFrame, commands: DataFrame,
                 dismissals: DataFrame) -> DataFrame:
    """The three alert writers as one ordered event table with a ``kind`` column."""
    scans = unknown_scans(requests, workers).select(
        "event_id", "received_at", "card_id", F.lit("scan").alias("kind"))
    dismiss = dismissals.select("event_id", "received_at", clean("card_id").alias("card_id"),
                                F.lit("dismiss").alias("kind"))
    regs = accepted_registrations(command_outcomes(workers, commands)).withColumn("kind", F.lit("register"))
    events = scans.unionByName(dismiss).unionByName(regs)
    return with_position(events, [F.col("received_at"), F.col("event_id")])


def open_alerts(requests: DataFrame, workers: DataFrame, commands: DataFrame,
                dismissals: DataFrame) -> DataFrame:
    """One row per open alert: id, serial, ip and time of its latest scan, and list position."""
    return open_alerts_from(unknown_scans(requests, workers), accepted_registrations(command_outcomes(workers, commands)),
                            dismissals)


def open_alerts_from(unknown: DataFrame, registrations: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Open alerts from unknown scans, accepted registrations and dismissals."""
    rows = alert_rows(unknown, registrations, dismissals)
    return with_position(rows, [F.col("first_scan")]).select(*ALERT_COLUMNS)


def alert_rows(unknown: DataFrame, registrations: DataFrame, dismissals: DataFrame) -> DataFrame:
    """One row per open alert with its values and ``first_scan``, the key of its list order.

    Everything here is per card text, so it can be recomputed for a subset
    of cards; only the list positions need the whole set.
    """
    ord_ = F.struct("received_at", "event_id")
    regs = registrations.withColumn("_ord", ord_)
    first_reg = regs.groupBy("card_id").agg(F.min("_ord").alias("_reg"))
    clears = (dismissals.select(clean("card_id").alias("card_id"), ord_.alias("_ord"))
              .unionByName(regs.select("card_id", "_ord"))
              .groupBy("card_id").agg(F.max("_ord").alias("_clear")))
    scans = (unknown.withColumn("_ord", ord_)
             .join(first_reg, "card_id", "left")
             .where(F.col("_reg").isNull() | (F.col("_ord") < F.col("_reg")))
             .join(clears, "card_id", "left")
             .where(F.col("_clear").isNull() | (F.col("_ord") > F.col("_clear"))))
    # By card and hour first, so that a card tried all day is spread over many tasks.
    per_hour = by_hour(scans).groupBy("card_id", "_hour").agg(
        F.min("_ord").alias("_first"),
        F.max(F.struct("received_at", "event_id", "serial", "ip")).alias("_last"))
    per_card = per_hour.groupBy("card_id").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return alert_values(per_card)


def alert_values(cards: DataFrame) -> DataFrame:
    """Alerts of cards with their first and last open scan (``_first``, ``_last``)."""
    ip = F.col("_last.ip")
    return cards.select(
        "card_id",
        alert_id("_last.received_at", "_last.event_id", "card_id").alias("id"),
        F.col("_last.serial").alias("serial"),
        F.when(ip.isNull() | (ip == ""), F.lit("—")).otherwise(ip).alias("ip"),
        iso_millis("_last.received_at").alias("timestamp"),
        F.col("_first").alias("first_scan"))


def alert_ids(alerts: DataFrame) -> DataFrame:
    """Alert ids with their time part (epoch milliseconds of the latest scan)."""
    return alerts.select("card_id", "id", F.split("id", "_").getItem(1).alias("id_time"))


def unknown_card_frequency(requests: DataFrame, workers: DataFrame) -> DataFrame:
    """Per unregistered card text: attempts, distinct terminals, first and last attempt."""
    per_hour = by_hour(unknown_scans(requests, workers)).groupBy("card_id", "_hour", "serial").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return per_hour.groupBy("card_id").agg(
        F.sum("n").cast("bigint").alias("attempts"), F.count_distinct("serial").cast("bigint").alias("devices"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
