"""The figures that each site day ends with.

Registry, attendance log and alert list only change at events, so each figure
is a running sum of daily changes: how many cards came to count and how many
ceased to.  A card's state at the end of a day is its newest one so far; the
events of a busy card are reduced to one row a day before any window sees them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgelog.functions.status import can_be_present, in_passive, in_total
from badgelog.functions.text import clean
from badgelog.functions.time import site_day
from badgelog.operators.alerts import accepted_registrations
from badgelog.operators.latest import newest_key

COUNTED = ("logged", "refused")
STANDING = ("total_workers", "passive_workers", "currently_present", "open_alerts")


def _before() -> Column:
    """What was there before the first event has no day, and sorts before all days."""
    return F.lit(None).cast("date").alias("site_day")


def _daily_changes(states: DataFrame, newest: list[str], figures: dict[str, Column]) -> DataFrame:
    """By how much numbers of cards change each day.

    ``states`` holds, for cards and days, values of the columns ``newest``, of
    which the largest so far is the one in force; each of ``figures`` tells from
    them whether a card counts.
    """
    days = Window.partitionBy("card_id").orderBy("site_day")
    state = (states.groupBy("card_id", "site_day").agg(*[F.max(c).alias(c) for c in newest])
             .select("card_id", "site_day", *[F.max(c).over(days).alias(c) for c in newest])
             .select("card_id", "site_day", *[F.coalesce(counts, F.lit(False)).cast("long").alias(name)
                                              for name, counts in figures.items()]))
    return state.select("site_day", *[(F.col(name) - F.coalesce(F.lag(name).over(days), F.lit(0))).alias(name)
                                      for name in figures])


def _worker_changes(workers: DataFrame, decided: DataFrame, logs: DataFrame, new_rows: DataFrame) -> DataFrame:
    scan = F.struct(newest_key().alias("key"), "direction").alias("scan")
    scans = (logs.select("card_id", _before(), scan)
             .unionByName(new_rows.select("card_id", F.to_date("scanned_at").alias("site_day"), scan)))
    # Every accepted command sets a status; the stored one has no time and is older than all.
    stored = F.struct(F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(None).cast("bigint").alias("event_id"),
                      F.col("status"))
    entries = workers.select("card_id", _before(), stored.alias("entry")).unionByName(
        decided.where(F.col("outcome") == "accepted").select(
            F.col("card").alias("card_id"), site_day("received_at").alias("site_day"),
            F.struct("received_at", "event_id", F.col("new_status").alias("status")).alias("entry")))
    known, status = F.col("entry").isNotNull(), "entry.status"
    return _daily_changes(
        scans.where(F.col("card_id").isNotNull()).unionByName(entries, allowMissingColumns=True), ["scan", "entry"],
        {"total_workers": known & in_total(status), "passive_workers": known & in_passive(status),
         "currently_present": known & (F.upper("scan.direction") == "IN") & can_be_present(status)})


def unknown_scans(gated: DataFrame) -> DataFrame:
    """Gated scans of cards that were not registered at that moment."""
    return (gated.where((F.col("feed") == "scan") & (F.col("outcome") == "unregistered"))
            .select("event_id", "received_at", "card_id", "serial", "ip"))


def _alert_changes(gated: DataFrame, open_scans: DataFrame, registrations: DataFrame,
                   dismissals: DataFrame) -> DataFrame:
    at = F.struct("received_at", "event_id")
    opened = (open_scans.select("card_id", _before(), at.alias("opened"))
              .unionByName(unknown_scans(gated).select("card_id", site_day("received_at").alias("site_day"), at.alias("opened"))))
    cleared = (dismissals.select(clean("card_id").alias("card_id"), "received_at", "event_id")
               .unionByName(registrations.select("card_id", "received_at", "event_id"))
               .select("card_id", site_day("received_at").alias("site_day"), at.alias("cleared")))
    is_open = F.col("opened").isNotNull() & (F.col("cleared").isNull() | (F.col("opened") > F.col("cleared")))
    return _daily_changes(opened.unionByName(cleared, allowMissingColumns=True), ["opened", "cleared"],
                          {"open_alerts": is_open})


def day_figures(gated: DataFrame, new_rows: DataFrame, workers: DataFrame, decided: DataFrame,
                dismissals: DataFrame, logs: DataFrame, open_scans: DataFrame) -> DataFrame:
    """One row for each site day with events.

    ``gated`` are the days' scans and punches with outcomes, ``new_rows`` the log
    rows made of them, and ``decided`` their commands with outcomes.  ``workers``, ``logs`` and ``open_scans`` (the scans
    behind the open alerts) are as they stood before the first of these days.
    """
    accepted = F.col("outcome") == "accepted"
    parts = [
        gated.select(site_day("received_at").alias("site_day"), accepted.cast("long").alias("logged"),
                     (~accepted).cast("long").alias("refused")),
        # Refused commands and dismissals without an alert also make a day one with events.
        decided.select(site_day("received_at").alias("site_day")),
        dismissals.select(site_day("received_at").alias("site_day")),
        _worker_changes(workers, decided, logs, new_rows),
        _alert_changes(gated, open_scans, accepted_registrations(decided), dismissals),
    ]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = changes.groupBy("site_day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTED + STANDING])
    # One row a day is left here.
    so_far = Window.orderBy("site_day")
    return (sums.select("site_day", *COUNTED, *[F.sum(c).over(so_far).alias(c) for c in STANDING])
            .where(F.col("site_day").isNotNull()))
