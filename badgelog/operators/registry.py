"""Worker registry maintenance from an ordered change feed.

Commands (``register``, ``update``, ``set_status``, ``deactivate``) apply in
arrival order ``(received_at, event_id)``.  Card ids are trimmed of Unicode
white space (case kept).  Workers are never removed, so a card's existence
only goes from false to true: a card exists if it is in the snapshot, or
from its first registration that passes the field checks.  Every other
command's outcome depends only on whether its card existed at that moment,
so the whole feed is evaluated with per-card aggregates and joins instead of
a sequential loop:

* register: ``missing_field`` (card, name or surname NULL or "" before
  trimming), ``duplicate`` (card exists), ``invalid_value`` (trimmed card
  over 50 or a trimmed name over 100 characters), else ``accepted``;
* update: ``missing_field`` (name or surname blank), ``not_found``,
  ``invalid_value``, else ``accepted`` -- sets both names and the status,
  where an omitted status reactivates the worker;
* set_status: ``bad_status`` (not ACTIVE or PASSIVE in any case),
  ``not_found``, else ``accepted``;
* deactivate: ``not_found``, else ``accepted`` (soft delete: PASSIVE).

For each field, the last accepted assignment wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgelog.functions.status import normal_status
from badgelog.functions.text import blank, clean
from badgelog.operators.ordering import with_position

REGISTRY_COLUMNS = ["card_id", "name", "surname", "status"]
OPS = ("register", "update", "set_status", "deactivate")


def _order() -> Column:
    return F.struct("received_at", "event_id")


def command_outcomes(workers: DataFrame, commands: DataFrame) -> DataFrame:
    """Each command with its trimmed card, outcome and the values it assigns."""
    c = (commands.withColumn("card", clean("card_id"))
         .withColumn("ord", _order())
         .withColumn("_names_missing", blank("name") | blank("surname"))
         .withColumn("_wide", F.coalesce(F.length("card") > 50, F.lit(False))
                     | F.coalesce(F.length(clean("name")) > 100, F.lit(False))
                     | F.coalesce(F.length(clean("surname")) > 100, F.lit(False))))
    known = workers.select(F.col("card_id").alias("card"), F.lit(True).alias("in_snapshot"))
    c = c.join(known, "card", "left").withColumn("in_snapshot", F.coalesce("in_snapshot", F.lit(False)))
    creates = (c.where((F.col("op") == "register") & ~F.col("in_snapshot") & ~blank("card_id")
                       & ~F.col("_names_missing") & ~F.col("_wide"))
               .groupBy("card").agg(F.min("ord").alias("created")))
    c = c.join(creates, "card", "left")
    exists = F.col("in_snapshot") | F.coalesce(F.col("created") < F.col("ord"), F.lit(False))
    op = F.col("op")
    status_up = F.upper("status")
    outcome = (
        F.when(op == "register",
               F.when(blank("card_id") | F.col("_names_missing"), F.lit("missing_field"))
               .when(exists, F.lit("duplicate"))
               .when(F.col("_wide"), F.lit("invalid_value"))
               .otherwise(F.lit("accepted")))
        .when(op == "update",
              F.when(F.col("_names_missing"), F.lit("missing_field"))
              .when(~exists, F.lit("not_found"))
              .when(F.col("_wide"), F.lit("invalid_value"))
              .otherwise(F.lit("accepted")))
        .when(op == "set_status",
              F.when(~F.coalesce(status_up.isin("ACTIVE", "PASSIVE"), F.lit(False)), F.lit("bad_status"))
              .when(~exists, F.lit("not_found"))
              .otherwise(F.lit("accepted")))
        .when(op == "deactivate", F.when(~exists, F.lit("not_found")).otherwise(F.lit("accepted")))
        .otherwise(F.lit("bad_op")))
    c = c.withColumn("outcome", outcome)
    ok = F.col("outcome") == "accepted"
    sets_names = ok & op.isin("register", "update")
    new_status = (F.when(op.isin("register", "update"), normal_status("status"))
                  .when(op == "set_status", status_up)
                  .when(op == "deactivate", F.lit("PASSIVE")))
    return (c.withColumn("new_name", F.when(sets_names, clean("name")))
            .withColumn("new_surname", F.when(sets_names, clean("surname")))
            .withColumn("sets_names", sets_names)
            .withColumn("new_status", F.when(ok, new_status))
            .drop("_names_missing", "_wide", "created"))


def outcome_rows(workers: DataFrame, commands: DataFrame) -> DataFrame:
    """One row per command: ``event_id, op, card_id`` (trimmed) and ``outcome``."""
    return command_outcomes(workers, commands).select(
        "event_id", "op", F.col("card").alias("card_id"), "outcome")


def apply_commands(workers: DataFrame, commands: DataFrame,
                   outcomes: DataFrame | None = None) -> DataFrame:
    """The registry after the commands: one row per card, untouched rows exactly as stored."""
    o = outcomes if outcomes is not None else command_outcomes(workers, commands)
    changes = (o.where(F.col("outcome") == "accepted")
               .groupBy(F.col("card").alias("card_id"))
               .agg(F.max_by(F.struct("new_name", "new_surname"),
                             F.when(F.col("sets_names"), F.col("ord"))).alias("_names"),
                    F.max_by("new_status", F.col("ord")).alias("_status")))
    merged = workers.join(changes, "card_id", "full")
    return merged.select(
        "card_id",
        F.when(F.col("_names").isNotNull(), F.col("_names.new_name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_names").isNotNull(), F.col("_names.new_surname")).otherwise(F.col("surname")).alias("surname"),
        F.coalesce(F.col("_status"), F.col("status")).alias("status"))


def only(commands: DataFrame, op: str) -> DataFrame:
    return commands.where(F.col("op") == op)


def registrations(workers: DataFrame, commands: DataFrame) -> DataFrame:
    """Registration requests alone: outcome and, for accepted ones, the stored values."""
    o = command_outcomes(workers, only(commands, "register"))
    ok = F.col("outcome") == "accepted"
    return o.select("event_id", F.col("card").alias("card_id"), "outcome",
                    F.when(ok, F.col("new_name")).alias("name"),
                    F.when(ok, F.col("new_surname")).alias("surname"),
                    F.when(ok, F.col("new_status")).alias("status"))


def registry_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cards the new registry added or changed (NULL-safe, exact comparison)."""
    o = old.select(*[F.col(c).alias(f"old_{c}") if c != "card_id" else F.col(c) for c in REGISTRY_COLUMNS],
                   F.lit(True).alias("_was"))
    n = new.select(*[F.col(c).alias(f"new_{c}") if c != "card_id" else F.col(c) for c in REGISTRY_COLUMNS])
    j = n.join(o, "card_id", "left")
    same = (F.col("old_name").eqNullSafe(F.col("new_name"))
            & F.col("old_surname").eqNullSafe(F.col("new_surname"))
            & F.col("old_status").eqNullSafe(F.col("new_status")))
    change = F.when(F.col("_was").isNull(), F.lit("added")).when(~same, F.lit("updated"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("card_id", "change", "old_name", "new_name", "old_surname", "new_surname",
                    "old_status", "new_status"))


def insert_if_absent(table: DataFrame, rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Idempotent load: for each key not in ``table``, insert its first row in ``order``."""
    cols = table.columns
    first = (rows.groupBy(key)
             .agg(F.min_by(F.struct(*[c for c in cols if c != key]), F.struct(*order)).alias("_r"))
             .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key]))
    new = first.join(table.select(key), key, "left_anti")
    return table.unionByName(new.select(*cols))


def registration_candidates(commands: DataFrame) -> DataFrame:
    """Registrations that pass the field checks, as registry rows with their arrival order."""
    r = only(commands, "register")
    ok = (~blank("card_id") & ~blank("name") & ~blank("surname")
          & (F.length(clean("card_id")) <= 50) & (F.length(clean("name")) <= 100)
          & (F.length(clean("surname")) <= 100))
    return r.where(ok).select(clean("card_id").alias("card_id"), clean("name").alias("name"),
                              clean("surname").alias("surname"), normal_status("status").alias("status"),
                              "received_at", "event_id")


def backfill_default(table: DataFrame, column: str = "status", default: str = "ACTIVE") -> DataFrame:
    """Bring a table to the current schema: add ``column`` if missing and fill NULLs."""
    if column not in table.columns:
        return table.withColumn(column, F.lit(default))
    return table.withColumn(column, F.coalesce(F.col(column), F.lit(default)))


def delete_keys(table: DataFrame, requests: DataFrame, key: str, order: list[str],
                keep_at_least: int = 1) -> tuple[DataFrame, DataFrame]:
    """Hard-delete keys in request order, never shrinking the table below ``keep_at_least``.

    Returns ``(remaining_table, outcomes)``.  Outcomes are ``last_row`` when
    the table is already at its minimum (checked first), ``not_found`` when
    the key is absent or already deleted, else ``accepted``.  The first
    request for each present key is a deletion candidate; candidates are
    ranked in request order and the first ``size - keep_at_least`` succeed.
    After the last allowed deletion every later request is ``last_row``.
    """
    present = table.select(F.col(key).alias("_k")).distinct()
    size = table.count()
    allowed = max(size - keep_at_least, 0)
    r = requests.withColumn("_ord", F.struct(*order))
    firsts = (r.join(present, r[key] == present["_k"], "left_semi")
              .groupBy(key).agg(F.min("_ord").alias("_ord")))
    ranked = with_position(firsts, [F.col("_ord")], "_rank")
    winners = ranked.where(F.col("_rank") <= allowed)
    cutoff_rows = ranked.where(F.col("_rank") == allowed).select("_ord").collect() if allowed > 0 else []
    cutoff = cutoff_rows[0]["_ord"] if cutoff_rows else None
    marked = r.join(winners.select(key, "_ord", F.lit(True).alias("_win")), [key, "_ord"], "left")
    full = F.lit(allowed == 0)
    if cutoff is not None:
        bound = F.struct(*[F.lit(v).alias(n) for n, v in cutoff.asDict().items()])
        full = F.col("_ord") > bound.cast(r.schema["_ord"].dataType)
    outcome = (F.when(F.coalesce(F.col("_win"), F.lit(False)), F.lit("accepted"))
               .when(full, F.lit("last_row")).otherwise(F.lit("not_found")))
    outcomes = marked.withColumn("outcome", outcome).drop("_ord", "_win")
    remaining = table.join(winners.select(key), key, "left_anti")
    return remaining, outcomes
