"""Admission and direction inference against the sequential model.

Names and card ids in the hand-made cases are made up for the tests.
"""

import os

import pytest

from badgelog.operators.admission import ingest_punches, ingest_scans, new_log_rows, punch_outcomes, scan_outcomes
from badgelog.sources.tables import Tables

from tests import models


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_scans_matches_sequential_model(spark, data_root, dataset):
    t = Tables(spark, os.path.join(data_root, dataset))
    expected = models.ingest(_rows(t.scan_requests), None, _rows(t.workers), _rows(t.attendance_logs))
    got = {r.event_id: r for r in ingest_scans(t.scan_requests, t.workers, t.attendance_logs).collect()}
    assert set(got) == set(expected)
    bad = [(k, expected[k], got[k]) for k in expected
           if (expected[k][1], expected[k][2], expected[k][3]) != (got[k].outcome, got[k].card_id, got[k].direction)]
    assert bad == []


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_all_feeds_match_sequential_model(spark, data_root, dataset):
    t = Tables(spark, os.path.join(data_root, dataset))
    expected = models.ingest(_rows(t.scan_requests), _rows(t.manual_punches), _rows(t.workers),
                             _rows(t.attendance_logs))
    rows = new_log_rows(scan_outcomes(t.scan_requests, t.workers),
                        punch_outcomes(t.manual_punches, t.workers), t.attendance_logs).collect()
    got = {r.id: (r.card_id, r.direction) for r in rows}
    want = {k: (v[2], v[3]) for k, v in expected.items() if v[1] == "accepted"}
    assert got == want


def test_punch_outcomes_match_model(spark, odd):
    t = Tables(spark, odd)
    workers = {w["card_id"]: w for w in _rows(t.workers)}
    got = {r.event_id: (r.outcome, r.card_id) for r in ingest_punches(t.manual_punches, t.workers).collect()}
    want = {p["event_id"]: models.admit_punch(p, workers) for p in _rows(t.manual_punches)}
    assert got == want


def test_direction_rules_on_hand_made_cases(spark):
    # Directions: none, none, in, in, none, sideways, none with no history.
    schema = "event_id bigint, received_at timestamp_ntz, body string"
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 8)
    bodies = [None, None, "in", "in", None, "sideways", None]
    req = []
    for i, d in enumerate(bodies):
        b = {"card_id": "A1", "serial": "S1"}
        if d is not None:
            b["direction"] = d
        import json
        req.append((i + 1, t0 + dt.timedelta(minutes=i), json.dumps(b)))
    requests = spark.createDataFrame(req, schema)
    workers = spark.createDataFrame([("A1", "Jane", "Smith", None)], "card_id string, name string, surname string, status string")
    logs = spark.createDataFrame([], "id bigint, card_id string, direction string, device_serial string, ip_address string, firmware string, scanned_at timestamp_ntz")
    got = [r.direction for r in ingest_scans(requests, workers, logs).orderBy("event_id").collect()]
    assert got == ["IN", "OUT", "IN", "IN", "OUT", "IN", "OUT"]
    # History ending in lower-case "out" makes the next inferred scan OUT.
    logs2 = spark.createDataFrame([(9, "A1", "out", "S", "ip", "fw", t0)], logs.schema)
    first = ingest_scans(requests.where("event_id = 1"), workers, logs2).collect()[0]
    assert first.direction == "OUT"


def test_passive_denials_and_card_mismatches_match_model(spark, odd):
    from badgelog.operators.requests import card_text_mismatches, passive_denials
    t = Tables(spark, odd)
    workers = {w["card_id"]: w for w in _rows(t.workers)}
    seen, per_card, unknown = set(), {}, {}
    for r in _rows(t.scan_requests):
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        outcome, card, _ = models.admit_scan(r["body"], workers)
        if outcome == "passive":
            per_card[card] = per_card.get(card, 0) + 1
        if outcome == "unregistered":
            unknown[card] = unknown.get(card, 0) + 1
    got = {r.card_id: r.attempts for r in passive_denials(t.scan_requests, t.workers).collect()}
    assert got == per_card
    norm = lambda c: models.js_trim(c).upper()
    want = {(c, w, n) for c, n in unknown.items() for w in workers if norm(c) == norm(w)}
    got = {(r.card_id, r.registered_card, r.attempts) for r in card_text_mismatches(t.scan_requests, t.workers).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_replay_with_registry_changes_matches_model(spark, data_root, dataset):
    from badgelog.operators.replay import ingest_with_registry_changes
    t = Tables(spark, os.path.join(data_root, dataset))
    want = models.replay(_rows(t.scan_requests), _rows(t.manual_punches), _rows(t.workers),
                         _rows(t.worker_commands), _rows(t.attendance_logs))
    got = {r.event_id: (r.feed, r.outcome, r.card_id, r.direction) for r in
           ingest_with_registry_changes(t.scan_requests, t.manual_punches, t.workers, t.worker_commands,
                                        t.attendance_logs).collect()}
    bad = {k: (want.get(k), got.get(k)) for k in set(want) | set(got) if want.get(k) != got.get(k)}
    assert list(bad.items())[:5] == []
