"""Joins between the attendance log, the request feeds and the worker registry.

All joins are equi-joins on the exact card text (no trimming or case
folding).  The registry is a dimension table: Spark broadcasts it when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffled join otherwise, with adaptive skew splitting for cards
that scan very often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.functions.status import status_or_active


def lookup_worker(df: DataFrame, workers: DataFrame, key: str = "card_id") -> DataFrame:
    """Attach the registry entry of ``key`` and a ``registered`` flag (left join)."""
    w = workers.select(F.col("card_id").alias(key), "name", "surname", "status",
                       F.lit(True).alias("registered"))
    out = df.join(w, key, "left")
    return out.withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))


def enrich_logs(logs: DataFrame, workers: DataFrame, *more: str) -> DataFrame:
    """Every log row with the current name and status of its card's worker, and ``more`` columns of workers.

    Rows without a worker keep NULL names and read as ACTIVE.
    """
    w = workers.select("card_id", F.col("name").alias("worker_name"),
                       F.col("surname").alias("worker_surname"),
                       F.col("status").alias("_wstatus"), *more)
    return (logs.join(w, "card_id", "left")
            .withColumn("worker_status", status_or_active("_wstatus")).drop("_wstatus"))


def registered_logs(logs: DataFrame, workers: DataFrame) -> DataFrame:
    """Log rows whose card belongs to a registered worker, with its stored status."""
    return logs.join(workers.select("card_id", "status"), "card_id", "inner")


def unregistered(df: DataFrame, workers: DataFrame, key: str = "card_id") -> DataFrame:
    """Rows whose card has no registry entry."""
    return df.join(workers.select(F.col("card_id").alias(key)), key, "left_anti")


def already_registered(df: DataFrame, workers: DataFrame, key: str = "card_id") -> DataFrame:
    """Rows whose card is already in the registry."""
    return df.join(workers.select(F.col("card_id").alias(key)), key, "left_semi")
