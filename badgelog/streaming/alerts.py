"""The unknown-card alert list maintained from three streams.

Unregistered device requests, dismissals and valid registrations are merged into
one event stream.  For each card and hour, a stored row that never expires holds the
open scans of that hour, its last dismissal, and whether the card was registered.  So a
micro-batch reads only new events, a dismissal that arrives late still finds the
scans after it, repeated events change nothing, and a card that is tried all day
is spread over its hours.  A micro-batch that is repeated after a failure starts from
the rows of the one before it, as it did the first time.

The alerts of the cards in a micro-batch follow from the rows of their hours.  Changed alerts are stored with the kind of the
change: ``open`` for new or refreshed ones and ``cleared`` for those that disappeared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog.functions.text import clean
from badgelog.operators.admission import gate_requests
from badgelog.operators.alerts import ALERT_COLUMNS, alert_values
from badgelog.operators.ordering import with_position
from badgelog.operators.registry import registration_candidates
from badgelog.sources.bodies import decode_fields
from badgelog.sources.tables import Tables, read_stream
from badgelog.streaming.common import run_folder, run_to_end, start, write_version
from badgelog.streaming.keyed import KeyedTable

HOUR_US = 3_600_000_000
HOUR_SCHEMA = ("card_id string, hour long, registered boolean, clear_t long, clear_id long, "
               "first_t long, first_id long, last_t long, last_id long, serial string, ip string, "
               "scans array<struct<t:bigint,event_id:bigint,serial:string,ip:string>>")
ALERT_STATE = ("card_id string, id string, serial string, ip string, timestamp string, "
               "first_scan struct<received_at:timestamp_ntz,event_id:bigint>, cleared boolean")


def card_hours(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/hours", HOUR_SCHEMA, ["card_id", "hour"])


def alert_table(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/alerts", ALERT_STATE, ["card_id"], gone="cleared")


def alert_event_stream(spark: SparkSession, tables_dir: str, workers: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Unknown scans, dismissals and valid registrations of unknown cards as one stream by card text."""
    read = lambda name: read_stream(spark, name, tables_dir, max_files_per_trigger)
    unknown = (gate_requests(decode_fields(read("scan_requests")), workers).where(F.col("outcome") == "unregistered")
               .select("event_id", "received_at", F.lit("scan").alias("kind"), "card_id", "serial", "ip"))
    dismissals = read("dismissals").select("event_id", "received_at", F.lit("dismiss").alias("kind"),
                                           clean("card_id").alias("card_id"))
    registrations = (registration_candidates(read("worker_commands")).join(workers.select("card_id"), "card_id", "left_anti")
                     .select("event_id", "received_at", F.lit("register").alias("kind"), "card_id"))
    events = (unknown.unionByName(dismissals, allowMissingColumns=True)
              .unionByName(registrations, allowMissingColumns=True))
    t = F.unix_micros(F.col("received_at").cast("timestamp"))
    return events.where(F.col("card_id").isNotNull()).select(
        "card_id", F.floor(t / F.lit(HOUR_US)).alias("hour"), t.alias("t"), "event_id", "kind", "serial", "ip")


def hours_after(events: DataFrame, before: DataFrame) -> DataFrame:
    """The hours that new events name, as they stand with these; ``before`` has the hours so far."""
    at = F.struct("t", "event_id")
    kind = lambda name: F.col("kind") == name
    new = events.groupBy("card_id", "hour").agg(
        F.max(kind("register")).alias("_registered"), F.max(F.when(kind("dismiss"), at)).alias("_clear"),
        F.collect_set(F.when(kind("scan"), F.struct("t", "event_id", "serial", "ip"))).alias("_scans"))
    was = before.select("card_id", "hour", "registered", "scans", F.when(F.col("clear_t").isNotNull(), F.struct(
        F.col("clear_t").alias("t"), F.col("clear_id").alias("event_id"))).alias("clear"))
    both = new.join(was, ["card_id", "hour"], "left").select(
        "card_id", "hour", (F.col("_registered") | F.coalesce("registered", F.lit(False))).alias("registered"),
        F.greatest("clear", "_clear").alias("clear"),
        F.when(F.col("scans").isNull(), F.col("_scans")).otherwise(F.array_union("scans", "_scans")).alias("scans"))
    is_open = lambda scan: F.col("clear").isNull() | (F.struct(scan["t"].alias("t"), scan["event_id"].alias("event_id"))
                                                      > F.col("clear"))
    left = both.withColumn("scans", F.filter("scans", is_open)).withColumns(
        {"_first": F.array_min("scans"), "_last": F.array_max("scans")})
    return left.select("card_id", "hour", "registered", F.col("clear.t").alias("clear_t"),
                       F.col("clear.event_id").alias("clear_id"), F.col("_first.t").alias("first_t"),
                       F.col("_first.event_id").alias("first_id"), F.col("_last.t").alias("last_t"),
                       F.col("_last.event_id").alias("last_id"), "_last.serial", "_last.ip", "scans")


def alerts_of(hours: DataFrame) -> DataFrame:
    """Open alerts (with their order key) from all hours of their cards."""
    cleared = hours.groupBy("card_id").agg(F.max("registered").alias("registered"),
                                           F.max(F.when(F.col("clear_t").isNotNull(), F.struct("clear_t", "clear_id")))
                                           .alias("clear"))
    opened = (hours.where(F.col("first_t").isNotNull()).join(cleared.where(~F.col("registered")).drop("registered"), "card_id")
              .where(F.col("clear").isNull() | (F.struct("first_t", "first_id") > F.col("clear"))))
    at = lambda t: F.timestamp_micros(t).cast("timestamp_ntz").alias("received_at")
    return alert_values(opened.groupBy("card_id").agg(
        F.min(F.struct(at("first_t"), F.col("first_id").alias("event_id"))).alias("_first"),
        F.max(F.struct(at("last_t"), F.col("last_id").alias("event_id"), "serial", "ip")).alias("_last")))


def run_alerts_stream(spark: SparkSession, tables_dir: str, out_dir: str, once: bool = True,
                      max_files_per_trigger: int | None = None):
    """Maintain the alert list; each micro-batch decides the alerts of the cards that it names."""
    workers = Tables(spark, tables_dir).workers
    hours, alerts = card_hours(out_dir), alert_table(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed_hours = hours_after(batch, hours.rows(session, batch_id - 1))
        touched = hours.update(changed_hours, batch_id).select("card_id").distinct()
        now = alerts_of(hours.rows(session, batch_id).join(touched, "card_id", "left_semi"))
        before = alerts.rows(session, batch_id - 1).join(touched, "card_id", "left_semi")
        cleared = before.join(now.select("card_id"), "card_id", "left_anti").withColumn("cleared", F.lit(True))
        opened = now.join(before.select("card_id", "id"), ["card_id", "id"], "left_anti")
        # An alert can also begin earlier or later than before with the same last scan.
        moved = (now.join(before.select("card_id", "id", F.col("first_scan").alias("_was")), ["card_id", "id"])
                 .where(F.col("first_scan") != F.col("_was")).drop("_was"))
        changed = alerts.update(opened.unionByName(moved).withColumn("cleared", F.lit(False)).unionByName(cleared), batch_id)
        write_version(changed.select("card_id", "id", _change().alias("change")), f"{out_dir}/changes", batch_id)

    events = alert_event_stream(spark, tables_dir, workers, max_files_per_trigger)
    q = start(events.writeStream.foreachBatch(publish), f"{out_dir}/_checkpoint", once)
    if once:
        run_to_end(q)
    return q


def _change() -> Column:
    return F.when(F.col("cleared"), F.lit("cleared")).otherwise(F.lit("open"))


def streamed_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The open alerts as the stream last left them, with their positions in the list."""
    return with_position(alert_table(out_dir).rows(spark), [F.col("first_scan")]).select(*ALERT_COLUMNS)


def unknown_card_alerts_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "alerts-stream")
    run_alerts_stream(spark, tables_dir, out)
    return streamed_alerts(spark, out)
