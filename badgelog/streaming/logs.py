"""Streams over the growing attendance log: daily counts, presence and the dashboard.

All three are associative, so they need no ordering: the streaming state
holds one row per day, per card or per terminal, and late rows simply fold
in.  Of the tables that grow with cards or terminals, a micro-batch writes only
the rows that it changes; the others are a few rows, written whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from badgelog.functions.status import can_be_present, status_or_active
from badgelog.operators import aggregates as agg
from badgelog.operators.filters import as_date
from badgelog.operators.latest import newest_key
from badgelog.plans.dashboard import RECENT_FIELDS
from badgelog.plans.reports import DEFAULT_DAY
from badgelog.sources.tables import Tables, read_stream
from badgelog.streaming.common import latest_version, run_folder, run_to_end, start, write_version
from badgelog.streaming.keyed import KeyedTable

DAILY_SCHEMA = T.StructType([T.StructField("scan_day", T.DateType()), T.StructField("scans", T.LongType())])
LATEST_SCHEMA = "card_id string, id long, direction string, scanned_at timestamp_ntz"
COUNT_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("present", T.LongType())])


def _upsert(previous: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    return previous.join(updates.select(key), key, "left_anti").unionByName(updates)


def latest_scans(out_dir: str) -> KeyedTable:
    """The newest row of every card, however late it came."""
    return KeyedTable(f"{out_dir}/latest", LATEST_SCHEMA, ["card_id"], order=newest_key())


def terminals(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/serials", "device_serial string", ["device_serial"])


def _before(spark, root, schema, batch_id):
    return latest_version(spark, root, schema, before=batch_id)


# --------------------------------------------------------------------------- daily counts

def daily_counts_stream(logs: DataFrame) -> DataFrame:
    """Scans per one-day window of the scan time; no watermark, so late days still count."""
    return (logs.where(F.col("scanned_at").isNotNull())
            .groupBy(F.window("scanned_at", "1 day"))
            .agg(F.count(F.lit(1)).alias("scans"))
            .select(F.to_date(F.col("window.start")).alias("scan_day"), F.col("scans").cast("long")))


def run_daily_counts(spark: SparkSession, tables_dir: str, out_dir: str, once: bool = True,
                     max_files_per_trigger: int | None = None):
    root = f"{out_dir}/daily_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        prev = _before(spark, root, DAILY_SCHEMA, batch_id)
        write_version(_upsert(prev, batch, "scan_day"), root, batch_id)

    stream = read_stream(spark, "attendance_logs", tables_dir, max_files_per_trigger)
    q = start(daily_counts_stream(stream).writeStream.outputMode("update").foreachBatch(publish),
              f"{out_dir}/_checkpoint_daily", once)
    if once:
        run_to_end(q)
    return q


def daily_scan_counts_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "daily-stream")
    run_daily_counts(spark, tables_dir, out)
    return latest_version(spark, f"{out}/daily_counts", DAILY_SCHEMA)


# --------------------------------------------------------------------------- presence

def latest_per_card_stream(logs: DataFrame) -> DataFrame:
    """Newest row per card as streaming state that never expires."""
    return (logs.where(F.col("card_id").isNotNull())
            .groupBy("card_id")
            .agg(F.max_by(F.struct("id", "direction", "scanned_at"), newest_key()).alias("_l"))
            .select("card_id", "_l.id", "_l.direction", "_l.scanned_at"))


def present_from_latest(latest: DataFrame, workers: DataFrame) -> DataFrame:
    rows = latest.join(workers, "card_id", "inner").where(
        (F.upper("direction") == "IN") & can_be_present("status"))
    return rows.select("card_id", "name", "surname", status_or_active("status").alias("status"),
                       F.col("scanned_at").alias("last_scanned_at"), F.lit("PRESENT (IN)").alias("label"))


def run_presence(spark: SparkSession, tables_dir: str, out_dir: str, once: bool = True,
                 max_files_per_trigger: int | None = None):
    """Keep the newest row per card; every trigger publishes the state and the present count."""
    workers = Tables(spark, tables_dir).workers
    latest = latest_scans(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest.update(batch, batch_id)
        count = present_from_latest(latest.rows(batch.sparkSession, batch_id), workers).agg(F.count(F.lit(1)).alias("present"))
        write_version(count.select(F.lit(batch_id).cast("long").alias("batch"), F.col("present").cast("long")),
                      f"{out_dir}/present_count", batch_id)

    stream = read_stream(spark, "attendance_logs", tables_dir, max_files_per_trigger)
    q = start(latest_per_card_stream(stream).writeStream.outputMode("update").foreachBatch(publish),
              f"{out_dir}/_checkpoint_presence", once)
    if once:
        run_to_end(q)
    return q


def presence_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "presence-stream")
    run_presence(spark, tables_dir, out)
    return present_from_latest(latest_scans(out).rows(spark), Tables(spark, tables_dir).workers)


# --------------------------------------------------------------------------- dashboard

RECENT_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("card_id", T.StringType()),
                              T.StructField("direction", T.StringType()),
                              T.StructField("scanned_at", T.TimestampNTZType())])
TOTALS_SCHEMA = T.StructType([T.StructField("scans_today", T.LongType())])


def _recent_order():
    return [F.col("scanned_at").desc_nulls_first(), F.col("id").desc()]


def run_dashboard(spark: SparkSession, tables_dir: str, out_dir: str, today=DEFAULT_DAY,
                  once: bool = True, max_files_per_trigger: int | None = None, k: int = 5):
    """Refresh the dashboard on every trigger (every five seconds when running continuously).

    State tables: the newest row per card and the terminals, of which a micro-batch
    adds its own, and the count of rows from ``today`` on and the ``k`` newest
    rows, written anew each time.
    """
    t = Tables(spark, tables_dir)
    workers = t.workers
    midnight = F.lit(_dt.datetime.combine(as_date(today), _dt.time())).cast("timestamp_ntz")
    roots = {n: f"{out_dir}/{n}" for n in ("totals", "recent", "dashboard")}
    latest, serials = latest_scans(out_dir), terminals(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        latest_b = (b.where(F.col("card_id").isNotNull()).groupBy("card_id")
                    .agg(F.max_by(F.struct("id", "direction", "scanned_at"), newest_key()).alias("_l"))
                    .select("card_id", "_l.id", "_l.direction", "_l.scanned_at"))
        latest.update(latest_b, batch_id)
        serials.update(b.where(F.col("device_serial").isNotNull()).select("device_serial").distinct(), batch_id)
        prev_total = _before(spark, roots["totals"], TOTALS_SCHEMA, batch_id)
        totals = (prev_total.unionByName(b.agg(F.count_if(F.col("scanned_at") >= midnight).cast("long")
                                               .alias("scans_today")))
                  .agg(F.sum("scans_today").cast("long").alias("scans_today")))
        written = {"totals": write_version(totals, roots["totals"], batch_id)}
        recent = (_before(spark, roots["recent"], RECENT_SCHEMA, batch_id)
                  .unionByName(b.select("id", "card_id", "direction", "scanned_at"))
                  .orderBy(*_recent_order()).limit(k))
        written["recent"] = write_version(recent, roots["recent"], batch_id)
        b.unpersist()
        board = dashboard_from_state(spark, latest.rows(spark, batch_id), serials.rows(spark, batch_id), written, workers)
        write_version(board, roots["dashboard"], batch_id)

    stream = read_stream(spark, "attendance_logs", tables_dir, max_files_per_trigger)
    q = start(stream.writeStream.foreachBatch(publish), f"{out_dir}/_checkpoint_dashboard", once)
    if once:
        run_to_end(q)
    return q


def dashboard_from_state(spark: SparkSession, latest: DataFrame, serials: DataFrame, written: dict,
                         workers: DataFrame) -> DataFrame:
    """The dashboard row from the state after one micro-batch (``written`` maps name to folder)."""
    read = lambda n, s: spark.read.schema(s).parquet(written[n])
    present = present_from_latest(latest, workers).agg(
        F.count(F.lit(1)).cast("long").alias("currently_present"))
    devices = serials.agg(F.count(F.lit(1)).cast("long").alias("active_devices"))
    totals = read("totals", TOTALS_SCHEMA)
    w = workers.select("card_id", "name", "surname", F.col("status").alias("_ws"))
    recent = (read("recent", RECENT_SCHEMA).join(w, "card_id", "left")
              .withColumn("status", status_or_active("_ws")))
    # Descending on (undated, time, id): undated rows first, then newest, then highest id.
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("scanned_at").isNull().alias("_u"), F.col("scanned_at").alias("_t"), F.col("id").alias("_i"),
        *RECENT_FIELDS)), asc=False)
    feed = recent.agg(F.transform(ordered, lambda r: F.struct(*[r[f].alias(f) for f in RECENT_FIELDS]))
                      .alias("recent_scans"))
    parts = [agg.worker_counts(workers), totals, present, devices, feed]
    out = parts[0].withColumn("_one", F.lit(1))
    for p in parts[1:]:
        out = out.join(F.broadcast(p.withColumn("_one", F.lit(1))), "_one")   # one-row tables
    return out.select("total_workers", "passive_workers", F.coalesce("scans_today", F.lit(0)).cast("long")
                      .alias("scans_today"), "currently_present", "active_devices", "recent_scans")


DASHBOARD_SCHEMA = ("total_workers bigint, passive_workers bigint, scans_today bigint, "
                    "currently_present bigint, active_devices bigint, recent_scans array<struct<"
                    "id:bigint,card_id:string,direction:string,scanned_at:timestamp_ntz,name:string,"
                    "surname:string,status:string>>")


def dashboard_stream_report(spark: SparkSession, tables_dir: str, today=DEFAULT_DAY) -> DataFrame:
    out = run_folder(spark, "dashboard-stream")
    run_dashboard(spark, tables_dir, out, today)
    return latest_version(spark, f"{out}/dashboard", DASHBOARD_SCHEMA)
