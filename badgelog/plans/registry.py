"""Registry jobs over a dataset folder: change feeds, idempotent loads and backfills."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog import schemas
from badgelog.operators import registry as reg
from badgelog.operators.registry_history import registry_history
from badgelog.sources import sinks
from badgelog.sources.files import exists
from badgelog.sources.tables import Tables

ORDER = ["received_at", "event_id"]


def apply_worker_commands_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.apply_commands(t.workers, t.worker_commands)


def worker_command_outcomes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.outcome_rows(t.workers, t.worker_commands)


def registry_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.registry_changes(t.workers, reg.apply_commands(t.workers, t.worker_commands))


def register_workers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.registrations(t.workers, t.worker_commands)


def update_workers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.apply_commands(t.workers, reg.only(t.worker_commands, "update"))


def set_worker_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.apply_commands(t.workers, reg.only(t.worker_commands, "set_status"))


def deactivate_workers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.apply_commands(t.workers, reg.only(t.worker_commands, "deactivate"))


def insert_workers_if_absent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = reg.registration_candidates(t.worker_commands)
    return reg.insert_if_absent(t.workers, rows.select(*reg.REGISTRY_COLUMNS, *ORDER), "card_id", ORDER) \
        .select(*reg.REGISTRY_COLUMNS)


def registry_backfill_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.backfill_default(Tables(spark, tables_dir).workers).select(*reg.REGISTRY_COLUMNS)


def run_registry_update(spark: SparkSession, tables_dir: str, registry_root: str,
                        version: str | None = None) -> dict:
    """Apply the new commands to the newest registry version and publish the next one.

    The outcome of every command, the field-by-field change log and the accepted
    registrations (which clear unknown-card alerts) are written beside it.  The
    snapshot comes last: a stopped run leaves no version, and the next run takes
    its commands in again.
    """
    workers, commands = _current(spark, tables_dir, registry_root)
    version = _version(version)
    path = sinks.registry_version_path(registry_root, version)
    outcomes = reg.command_outcomes(workers, commands)
    new = reg.apply_commands(workers, commands, outcomes)
    sinks.write_table(reg.outcome_rows(workers, commands), f"{path}_outcomes")
    sinks.write_table(reg.registry_changes(workers, new), f"{path}_changes")
    sinks.write_table(outcomes.where((F.col("op") == "register") & (F.col("outcome") == "accepted"))
                      .select("event_id", "received_at", F.col("card").alias("card_id")),
                      f"{path}_alert_clears")
    return {"version": sinks.write_registry_version(new, registry_root, version)}


def registry_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry_history(t.workers, t.worker_commands)


def _current(spark: SparkSession, tables_dir: str, registry_root: str) -> tuple[DataFrame, DataFrame]:
    """The newest registry version and the commands that no version has taken in yet.

    Without versions, that is the imported registry and every command.
    """
    t = Tables(spark, tables_dir)
    versions = sinks.registry_versions(spark, registry_root)
    if not versions:
        return t.workers, t.worker_commands
    workers = spark.read.schema(schemas.WORKERS).parquet(versions[-1])
    taken = [f"{v}_outcomes" for v in versions if exists(spark, f"{v}_outcomes")]
    if not taken:
        return workers, t.worker_commands
    return workers, t.worker_commands.join(spark.read.parquet(*taken).select("event_id"), "event_id", "left_anti")


def _version(version: str | None) -> str:
    return version or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def run_registry_backfill(spark: SparkSession, tables_dir: str, registry_root: str,
                          version: str | None = None) -> dict:
    """Publish the registry with a status column, missing statuses set to ACTIVE, as a new version."""
    rows = reg.backfill_default(_current(spark, tables_dir, registry_root)[0]).select(*reg.REGISTRY_COLUMNS)
    return {"version": sinks.write_registry_version(rows, registry_root, _version(version))}


def run_registrations_load(spark: SparkSession, tables_dir: str, registry_root: str,
                           version: str | None = None) -> dict:
    """Publish the newest version plus the first valid registration of every new card.

    Re-running the load changes nothing, because cards already present are
    never inserted again.
    """
    workers, commands = _current(spark, tables_dir, registry_root)
    version = _version(version)
    sinks.write_table(reg.registrations(workers, commands),
                      f"{sinks.registry_version_path(registry_root, version)}_outcomes")
    rows = reg.insert_if_absent(workers, reg.registration_candidates(commands), "card_id", ORDER)
    return {"version": sinks.write_registry_version(rows, registry_root, version)}


def run_guarded_deletion(table: DataFrame, requests: DataFrame, key: str, order: list[str], root: str,
                         version: str | None = None) -> dict:
    """Delete keys of a small table in request order, never its last row, and publish what remains.

    The outcome of every request is written beside the new version.  The
    remaining table comes last, so a stopped run leaves no version and can be repeated.
    """
    version = _version(version)
    path = sinks.registry_version_path(root, version)
    remaining, outcomes = reg.delete_keys(table, requests, key, order)
    sinks.write_table(outcomes, f"{path}_outcomes")
    return {"outcomes": f"{path}_outcomes", "table": sinks.write_registry_version(remaining, root, version)}
