"""Writers for logs, outcomes, quarantined input, exports and registry versions.

All writers are executed by the executors; nothing is gathered on the
driver.  Writes that a rerun could repeat are made idempotent by key.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from badgelog import schemas
from badgelog.sources.files import exists, names_in

LOG_COLUMNS = [f.name for f in schemas.ATTENDANCE_LOGS.fields]


def appended_logs(spark: SparkSession, location: str) -> DataFrame:
    """The rows that earlier runs appended to the log at ``location``; none if there is no such log."""
    stored = T.StructType(schemas.ATTENDANCE_LOGS.fields + [T.StructField("scan_date", T.DateType())])
    if not exists(spark, location):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(location)


def append_logs(rows: DataFrame, location: str) -> int:
    """Append attendance rows to a log partitioned by site day, skipping ids already there.

    Skipping existing ids makes a rerun after a failure idempotent: a row
    whose id (the event id) was written before is not written again.  The days
    of the new rows (a short list) are a filter on the stored log, so only their
    partitions are read.  ``rows`` are read twice and should come from storage.
    A busy day is written by several tasks.  Returns the number of rows appended.
    """
    new = rows.select(*LOG_COLUMNS).withColumn("scan_date", F.to_date("scanned_at"))
    days = [r["scan_date"] for r in new.select("scan_date").distinct().collect()]
    touched = F.col("scan_date").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("scan_date").isNull()
    have = appended_logs(rows.sparkSession, location).where(touched).select("id")
    obs = Observation(f"append-{uuid.uuid4().hex[:8]}")
    (new.join(have, "id", "left_anti").observe(obs, F.count(F.lit(1)).alias("n"))
     .hint("rebalance", F.col("scan_date")).write.mode("append").partitionBy("scan_date").parquet(location))
    return _observed(obs, "n")


def _observed(obs: Observation, name: str) -> int:
    """An observed count; a write that ran no task reports no metrics, which means zero rows."""
    try:
        return int(obs.get.get(name, 0))
    except Exception as exc:
        if "assertion failed" in str(exc):
            return 0
        raise


def new_run_folder(location: str) -> str:
    """A folder name for one run of a job under ``location``; nothing is ever written over."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{location.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, location: str) -> None:
    """Write a new table; an existing table at ``location`` is an error, never replaced."""
    df.write.mode("errorifexists").parquet(location)


def quarantine(rows: DataFrame, location: str) -> None:
    """Keep rejected input (for example bodies that are not JSON objects) apart for inspection.

    Events that an earlier run has put there are not added again.
    """
    if exists(rows.sparkSession, location):
        rows = rows.join(rows.sparkSession.read.parquet(location).select("event_id"), "event_id", "left_anti")
    rows.write.mode("append").parquet(location)


def export_csv(rows: DataFrame, location: str, header: list[str], columns: list[str],
               order_column: str = "position") -> None:
    """Write text rows as CSV in ``order_column`` order across ordered part files.

    Every value is quoted, embedded quotes are doubled, and leading and
    trailing spaces are kept.  Each part file starts with the header line.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = (rows.repartitionByRange(n, order_column).sortWithinPartitions(order_column)
           .select(*[F.col(c).alias(h) for c, h in zip(columns, header)]))
    (out.write.mode("errorifexists")
     .option("header", True).option("quoteAll", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "")
     .csv(location))


def export_json_documents(docs: DataFrame, location: str, doc_column: str = "doc") -> int:
    """Write one JSON document per line and record the document count beside them."""
    spark = docs.sparkSession
    obs = Observation(f"json-{uuid.uuid4().hex[:8]}")
    docs.observe(obs, F.count(F.lit(1)).alias("count")).select(doc_column).write.mode("errorifexists").text(location)
    count = _observed(obs, "count")
    spark.createDataFrame([(json.dumps({"count": count}),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(location.rstrip("/") + "_count")
    return count


def registry_version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def registry_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the completely written versions of a registry or log, in the order of their names."""
    tables = [f"{root.rstrip('/')}/{name}" for name in names_in(spark, root) if name.startswith("version=")]
    beside = ("_outcomes", "_changes", "_alert_clears", "_deleted", "_quarantine", "_corrections")
    return [t for t in tables if not t.endswith(beside) and exists(spark, f"{t}/_SUCCESS")]


def write_registry_version(registry: DataFrame, root: str, version: str) -> str:
    """Write a registry snapshot as a new version folder; earlier versions stay untouched."""
    path = registry_version_path(root, version)
    registry.write.mode("errorifexists").parquet(path)
    return path
