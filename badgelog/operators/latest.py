"""Newest attendance row per card and the lookups built on it.

"Newest" follows the log's ordering rule: greatest ``scanned_at``, where a
NULL ``scanned_at`` counts as newer than any time, and ties go to the highest
``id``.  The newest row is found with ``max_by`` over a grouping on
``card_id``; the aggregate runs partially before the shuffle, so a card that
scans very often is reduced to one row per input partition before any
exchange, and no window has to buffer its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["id", "card_id", "direction", "device_serial", "ip_address", "firmware", "scanned_at"]


def newest_key() -> Column:
    """Sort key of the log's "newest row" rule (larger is newer)."""
    return F.struct(F.col("scanned_at").isNull().alias("undated"),
                    F.col("scanned_at").alias("t"), F.col("id").alias("i"))


def latest_scan(logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``card_id``: the card's newest log row."""
    cols = [c for c in (columns or LOG_COLUMNS) if c != "card_id"]
    latest = (logs.where(F.col("card_id").isNotNull())
              .groupBy("card_id")
              .agg(F.max_by(F.struct(*cols), newest_key()).alias("_l")))
    return latest.select("card_id", *[F.col(f"_l.{c}").alias(c) for c in cols])


def last_scan_for_card(logs: DataFrame, card_id: str) -> DataFrame:
    """Zero or one row: the newest log row of one card (exact match)."""
    return (latest_scan(logs.where(F.col("card_id") == F.lit(card_id)),
                        ["id", "card_id", "direction", "scanned_at"])
            .select("id", "direction", "scanned_at"))


def with_last_scan(workers: DataFrame, logs: DataFrame) -> DataFrame:
    """Every worker with the direction and time of its newest log row (NULL if never seen)."""
    latest = latest_scan(logs, ["card_id", "direction", "scanned_at"]).select(
        "card_id", F.col("direction").alias("last_direction"),
        F.col("scanned_at").alias("last_scanned_at"))
    return workers.join(latest, "card_id", "left")


def history_seeds(logs: DataFrame) -> DataFrame:
    """Per card, what direction inference needs from history.

    ``seed_direction`` is the stored direction of the newest row.  When that
    row has no time (``pinned``), it stays the newest row forever, because
    appended rows always carry a time, so it keeps deciding every inferred
    direction of the card.
    """
    latest = latest_scan(logs, ["card_id", "direction", "scanned_at", "id"])
    return latest.select("card_id", F.col("direction").alias("seed_direction"),
                         F.col("scanned_at").isNull().alias("pinned"),
                         F.lit(True).alias("has_history"))


def next_inferred(previous: Column, has_previous: Column) -> Column:
    """Direction an undirected scan gets: IN after exactly OUT or no history, else OUT."""
    return F.when(~F.coalesce(has_previous, F.lit(False)) | (previous == "OUT"), F.lit("IN")) \
        .otherwise(F.lit("OUT"))
