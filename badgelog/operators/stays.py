"""Stays on site and badges presented together, from the attendance log.

A card is present while its latest row says IN.  Only the rows at which that
changes matter: they begin and end its stays, and they raise and lower the
number of people on site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from badgelog.functions.status import can_be_present
from badgelog.operators.scan import hour_bucket, keyed_running, recent_previous

ORDER = ["scanned_at", "id"]
MANUAL_FIRMWARE = "WEB-1.0"


def presence_changes(logs: DataFrame) -> DataFrame:
    """The timed rows at which a card comes (``is_in``) or goes: card_id, id, scanned_at, is_in."""
    rows = logs.where(F.col("scanned_at").isNotNull() & F.col("card_id").isNotNull()).select(
        "card_id", "id", "scanned_at", F.coalesce(F.upper("direction") == "IN", F.lit(False)).alias("is_in"))
    seen = keyed_running(rows, ["card_id"], hour_bucket("scanned_at"), ORDER, previous=("is_in",))
    return seen.where(F.col("is_in") != F.coalesce("_prev.is_in", F.lit(False))).drop("_prev")


def timesheets(logs: DataFrame, workers: DataFrame) -> DataFrame:
    """Stays per worker and the day on which they began, for payroll.

    A stay's beginning counts towards its own day, and so does its end, which
    knows the beginning as the change before it.
    """
    changes = keyed_running(presence_changes(logs), ["card_id"], hour_bucket("scanned_at"), ORDER,
                            previous=("scanned_at",))
    came = F.col("is_in")
    began = F.when(came, F.col("scanned_at")).otherwise(F.col("_prev.scanned_at"))
    length = F.timestamp_diff("MICROSECOND", F.col("_prev.scanned_at"), F.col("scanned_at"))
    days = (changes.groupBy("card_id", F.to_date(began).alias("work_day"))
            .agg(F.count_if(came).alias("stays"), F.count_if(~came).alias("ended"),
                 F.min(F.when(came, F.col("scanned_at"))).alias("first_in"),
                 F.max(F.when(~came, F.col("scanned_at"))).alias("last_out"),
                 F.sum(F.when(~came, length)).alias("micros")))
    return days.join(workers.select("card_id", "name", "surname"), "card_id").select(
        "card_id", "work_day", "name", "surname", "stays", "first_in", "last_out",
        F.coalesce(F.floor(F.col("micros") / 1_000_000), F.lit(0)).cast("bigint").alias("on_site_seconds"),
        (F.col("stays") > F.col("ended")).alias("still_in"))


def occupancy(logs: DataFrame, workers: DataFrame) -> DataFrame:
    """Active workers on site, by clock hour: the most at once, and the number at the end.

    Hours without scans are left out, as nothing changes in them.
    """
    active = workers.where(can_be_present()).select("card_id")
    rows = logs.where(F.col("scanned_at").isNotNull()).join(active, "card_id", "left_semi")
    hour = F.date_trunc("hour", F.col("scanned_at")).alias("hour")
    step = F.when(F.col("is_in"), 1).otherwise(-1)
    instants = presence_changes(rows).groupBy("scanned_at").agg(F.sum(step).alias("step")).select(hour, "*")
    so_far = F.sum("step").over(Window.partitionBy("hour").orderBy("scanned_at"))
    changed = (instants.withColumn("so_far", so_far).groupBy("hour")
               .agg(F.sum("step").alias("change"), F.max("so_far").alias("most")))
    hours = rows.select(hour).distinct().join(changed, "hour", "left").fillna(0, ["change", "most"])
    # One row for each hour of the calendar is left here, however many scans there are.
    before = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return hours.withColumn("before", before).select(
        "hour", (F.col("before") + F.greatest("most", F.lit(0))).alias("peak"),
        (F.col("before") + F.col("change")).alias("at_end"))


def shared_badges(logs: DataFrame, workers: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Pairs of workers whose cards follow one another at a terminal within ``gap_seconds``.

    Manual punches are left out.  The smaller card of a pair is ``card_a``.
    """
    scans = (logs.where(F.col("scanned_at").isNotNull() & F.col("device_serial").isNotNull()
                        & ~F.col("firmware").eqNullSafe(MANUAL_FIRMWARE))
             .join(workers.select("card_id"), "card_id", "left_semi")
             .select("device_serial", "id", "scanned_at", "card_id"))
    r = recent_previous(scans, ["device_serial"], "scanned_at", ORDER, ("card_id",), gap_seconds * 1_000_000)
    hits = r.where(F.col("card_id") != F.col("_prev.card_id"))
    # Most pairs meet once.  Sets keep one row for each hit, where distinct counts would make three.
    different = lambda c: F.size(F.collect_set(c)).cast("bigint")
    return (hits.groupBy(F.least("card_id", "_prev.card_id").alias("card_a"),
                         F.greatest("card_id", "_prev.card_id").alias("card_b"))
            .agg(F.count("*").alias("hits"), different("device_serial").alias("devices"),
                 different(F.to_date("scanned_at")).alias("days"),
                 F.min("scanned_at").alias("first_hit"), F.max("scanned_at").alias("last_hit")))
