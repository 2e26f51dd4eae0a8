"""Every version of the registry entries, to see who was authorised when."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.operators.registry import command_outcomes
from badgelog.operators.scan import keyed_running

ORDER = ["received_at", "event_id"]


def registry_history(workers: DataFrame, commands: DataFrame) -> DataFrame:
    """One row per card and version, with its values and its period of validity.

    The snapshot's rows are first versions without a beginning.  An accepted
    command begins a version if it changes the entry; the last version has no end.
    """
    names = lambda name, surname: F.struct(F.col(name).alias("name"), F.col(surname).alias("surname"))
    stored = workers.select("card_id", F.lit(None).cast("timestamp_ntz").alias("received_at"),
                            F.lit(None).cast("bigint").alias("event_id"), names("name", "surname").alias("names"), "status")
    accepted = command_outcomes(workers, commands).where(F.col("outcome") == "accepted").select(
        F.col("card").alias("card_id"), "received_at", "event_id",
        F.when(F.col("sets_names"), names("new_name", "new_surname")).alias("names"), F.col("new_status").alias("status"))
    # Snapshot rows have no time and come first, in a bucket before all others.
    start = F.lit(_dt.datetime(1, 1, 1)).cast("timestamp_ntz")
    bucket = F.coalesce(F.date_trunc("day", F.col("received_at")), start)
    entries = keyed_running(stored.unionByName(accepted), ["card_id"], bucket, ORDER, lasts=("names",)).select(
        "card_id", *ORDER, F.struct("_last_names.name", "_last_names.surname", "status").alias("entry"))
    compared = keyed_running(entries, ["card_id"], bucket, ORDER, previous=("entry",))
    changes = compared.where(F.col("_prev").isNull() | ~F.col("entry").eqNullSafe(F.col("_prev.entry"))).drop("_prev")
    numbered = keyed_running(changes, ["card_id"], bucket, ORDER, count=True)
    # Each version also tells the one before it when that ended.
    begins = F.struct(F.col("_n").alias("version"), F.struct("entry", *ORDER).alias("begun"),
                      F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    ends = F.struct((F.col("_n") - 1).alias("version"), F.lit(None).alias("begun"), F.col("received_at").alias("valid_to"))
    return (numbered.select("card_id", F.explode(F.array(begins, ends)).alias("v")).select("card_id", "v.*")
            .where("version > 0").groupBy("card_id", "version")
            .agg(F.max("begun").alias("begun"), F.max("valid_to").alias("valid_to"))
            .select("card_id", F.col("version").cast("bigint").alias("version"), "begun.entry.*", "begun.event_id",
                    F.col("begun.received_at").alias("valid_from"), "valid_to"))
