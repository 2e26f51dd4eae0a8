"""How late the rows of the feeds arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.time import site_day
from badgelog.operators.scan import keyed_running


def replay_bounds(feeds: dict[str, DataFrame], id_bucket_bits: int = 16) -> DataFrame:
    """Per feed and site day: events, late ones, the greatest delay, and the last day that late rows arrived.

    Rows arrive in event_id order, and a row is late if one before it has a
    later time.  Repeated events count once.
    """
    rows = reduce(DataFrame.unionByName, [
        feed.select(F.lit(name).alias("feed"), "event_id", "received_at") for name, feed in feeds.items()])
    once = rows.groupBy("feed", "event_id").agg(F.min("received_at").alias("received_at"))
    seen = keyed_running(once, ["feed"], F.shiftright("event_id", id_bucket_bits), ["event_id"],
                         maxes=("received_at",), exclusive_max=True)
    arrived = F.when(F.col("_max_received_at") > F.col("received_at"), F.col("_max_received_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("arrived"))
    return (seen.withColumn("arrived", arrived).groupBy("feed", site_day("received_at").alias("site_day"))
            .agg(F.count("*").alias("events"), F.count("arrived").alias("late_events"),
                 F.coalesce(F.floor(F.max(delay) / 1000), F.lit(0)).cast("bigint").alias("max_late_ms"),
                 F.max(site_day("arrived")).alias("_last"))
            .withColumn("open_until", F.coalesce("_last", "site_day")).drop("_last"))
