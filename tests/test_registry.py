"""Registry command evaluation against the sequential model and hand-made cases.

Names and card ids in the hand-made cases are made up for the tests.
"""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from badgelog.operators import registry as R
from badgelog.operators.registry_history import registry_history
from badgelog.plans import registry as plans
from badgelog.sources.tables import Tables

from tests import models


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_commands_match_sequential_model(spark, data_root, dataset):
    t = Tables(spark, os.path.join(data_root, dataset))
    want_reg, want_out = models.apply_commands(_rows(t.workers), _rows(t.worker_commands))
    got_out = {r.event_id: (r.op, r.card_id, r.outcome) for r in R.outcome_rows(t.workers, t.worker_commands).collect()}
    assert got_out == want_out
    got_reg = {r.card_id: r.asDict() for r in R.apply_commands(t.workers, t.worker_commands).collect()}
    assert got_reg == want_reg


def _cmds(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(i + 1, t0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "event_id bigint, received_at timestamp_ntz, op string, card_id string, name string, surname string, status string")


def test_new_card_update_register_register_deactivate(spark):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", "PASSIVE")], "card_id string, name string, surname string, status string")
    cmds = _cmds(spark, [("update", "N1", "a", "b", None), ("register", "N1", "a", "b", None),
                         ("register", " N1 ", "c", "d", None), ("deactivate", "N1", None, None, None),
                         ("update", "A1", "Jane", "Smith", None), ("register", "N2", " ", "x", "passive")])
    out = {r.event_id: r.outcome for r in R.outcome_rows(workers, cmds).collect()}
    assert out == {1: "not_found", 2: "accepted", 3: "duplicate", 4: "accepted", 5: "accepted", 6: "accepted"}
    reg = {r.card_id: (r.name, r.surname, r.status) for r in R.apply_commands(workers, cmds).collect()}
    assert reg == {"A1": ("Jane", "Smith", "ACTIVE"), "N1": ("a", "b", "PASSIVE"), "N2": ("", "x", "PASSIVE")}


def test_insert_if_absent_is_idempotent(spark, odd):
    t = Tables(spark, odd)
    cand = R.registration_candidates(t.worker_commands)
    once = R.insert_if_absent(t.workers, cand, "card_id", ["received_at", "event_id"])
    twice = R.insert_if_absent(once, cand, "card_id", ["received_at", "event_id"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == once.select("card_id").distinct().count()


def test_delete_keys_guard_runs_before_not_found(spark):
    table = spark.createDataFrame([("1",), ("2",)], "k string")
    reqs = spark.createDataFrame([(1, "9"), (2, "1"), (3, "2"), (4, "9")], "seq bigint, k string")
    remaining, outcomes = R.delete_keys(table, reqs, "k", ["seq"])
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "not_found", 2: "accepted", 3: "last_row", 4: "last_row"}
    assert [r.k for r in remaining.collect()] == ["2"]


def test_backfill_adds_or_fills_status(spark):
    df = spark.createDataFrame([("A", None), ("B", "")], "card_id string, status string")
    assert [r.status for r in R.backfill_default(df).orderBy("card_id").collect()] == ["ACTIVE", ""]
    assert [r.status for r in R.backfill_default(df.drop("status")).collect()] == ["ACTIVE", "ACTIVE"]


def _history(workers, commands):
    """Versions of every card, one command at a time."""
    fields = ("name", "surname", "status")
    versions = {w["card_id"]: [(*(w[f] for f in fields), None, None)] for w in workers}
    for c in sorted(commands, key=lambda c: (c["received_at"], c["event_id"])):
        card = models.js_trim(c["card_id"])
        before = versions.get(card, [])
        entry = [dict(zip(fields, v), card_id=card) for v in before[-1:]]
        after = models.apply_commands(entry, [c])[0].get(card)
        if after and (not before or before[-1][:3] != tuple(after[f] for f in fields)):
            versions[card] = before + [(*(after[f] for f in fields), c["event_id"], c["received_at"])]
    return {(card, i + 1, *v, rows[i + 1][4] if i + 1 < len(rows) else None)
            for card, rows in versions.items() for i, v in enumerate(rows)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_history_matches_sequential_model(spark, data_root, dataset):
    t = Tables(spark, os.path.join(data_root, dataset))
    got = registry_history(t.workers, t.worker_commands)
    assert got.columns == ["card_id", "version", "name", "surname", "status", "event_id", "valid_from", "valid_to"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _history(_rows(t.workers), _rows(t.worker_commands))


def test_two_daily_updates_equal_one(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    cut = t.worker_commands.selectExpr("percentile_approx(event_id, 0.5)").first()[0]
    days = [str(tmp_path / "one"), str(tmp_path / "both")]
    for folder, commands in zip(days, (t.worker_commands.where(F.col("received_at") < t.worker_commands.where(
            F.col("event_id") == cut).first()["received_at"]), t.worker_commands)):
        t.workers.write.parquet(f"{folder}/workers.parquet")
        commands.write.parquet(f"{folder}/worker_commands.parquet")
    root = str(tmp_path / "registry")
    for version, folder in enumerate(days):
        last = plans.run_registry_update(spark, folder, root, version=str(version))
    want = R.apply_commands(t.workers, t.worker_commands)
    assert sorted(map(repr, spark.read.parquet(last["version"]).collect())) == sorted(map(repr, want.collect()))
    assert 0 < spark.read.parquet(last["version"] + "_outcomes").count() < t.worker_commands.count()
