"""Feed analyses against brute-force Python versions of their rules (sf0.01 and the odd dataset)."""

import datetime as dt
import json
import os

import pytest

from badgelog.operators import alerts as al
from badgelog.operators import registry as reg
from badgelog.operators import requests as rq
from badgelog.operators.admission import admit_reads
from badgelog.sources.tables import Tables

from tests import models

DATASETS = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _distinct(rows):
    seen, out = set(), []
    for r in rows:
        if r["event_id"] not in seen:
            seen.add(r["event_id"])
            out.append(r)
    return out


@pytest.fixture(scope="module", params=DATASETS)
def data(request, spark, data_root):
    t = Tables(spark, os.path.join(data_root, request.param))
    workers = _rows(t.workers)
    return t, {
        "requests": _rows(t.scan_requests), "workers": workers,
        "by_card": {w["card_id"]: w for w in workers},
        "commands": _rows(t.worker_commands), "dismissals": _rows(t.dismissals),
    }


def test_parse_scan_bodies(data):
    t, d = data
    got = sorted((r.event_id, r.parsed, r.card_id, r.card_id_type, r.direction, r.serial, r.ip, r.fw)
                 for r in rq.body_fields(t.scan_requests).collect())
    want = []
    for r in d["requests"]:
        ok, f = models.decode(r["body"])
        val = lambda k: f[k][1] if ok and k in f else None
        want.append((r["event_id"], ok, val("card_id"), f["card_id"][0] if ok and "card_id" in f else None,
                     val("direction"), val("serial"), val("ip"), val("fw")))
    assert got == sorted(want)


def test_lookup_messages_unregistered_and_daily_refusals(data):
    t, d = data
    lookup, messages, unregistered, per_day = {}, {}, {}, {}
    for r in _distinct(d["requests"]):
        outcome, card, _ = models.admit_scan(r["body"], d["by_card"])
        ok, f = models.decode(r["body"])
        w = d["by_card"].get(card)
        if card is not None and ok and not models.falsy(f.get("card_id")):
            lookup[r["event_id"]] = (card, w is not None, w and w["name"], w and w["surname"], w and w["status"])
        text = lambda v: "null" if v is None else v
        messages[r["event_id"]] = (outcome, {
            "accepted": w and "Welcome, " + text(w["name"]),
            "passive": w and f"Access Denied: {text(w['name'])} {text(w['surname'])} is marked as PASSIVE",
            "unregistered": "Access Denied: Unregistered card", "missing_field": "Missing card_id or serial",
            "invalid_value": "Internal Server Error", "malformed": "Malformed request"}[outcome])
        if outcome == "unregistered":
            ip = f.get("ip")
            unregistered[r["event_id"]] = (r["received_at"], card, f["serial"][1], ip[1] if ip else None)
        key = ((r["received_at"] + dt.timedelta(hours=3)).date(), outcome)
        per_day[key] = per_day.get(key, 0) + 1
    got = {r.event_id: (r.card_id, r.registered, r.name, r.surname, r.status)
           for r in rq.scan_worker_lookup(t.scan_requests, t.workers).collect()}
    assert got == {k: (v[0], v[1], v[2] or None, v[3] or None, v[4] or None) if not v[1] else v
                   for k, v in lookup.items()}
    assert {r.event_id: (r.outcome, r.message) for r in rq.outcome_messages(t.scan_requests, t.workers).collect()} == messages
    assert {r.event_id: (r.received_at, r.card_id, r.serial, r.ip)
            for r in rq.unregistered_scans(t.scan_requests, t.workers).collect()} == unregistered
    assert {(r.scan_day, r.outcome): r.requests for r in rq.denied_summary(t.scan_requests, t.workers).collect()} == per_day


def _usable(d, need_serial):
    out = []
    for r in _distinct(d["requests"]):
        ok, f = models.decode(r["body"])
        if not ok or models.falsy(f.get("card_id")) or (need_serial and models.falsy(f.get("serial"))):
            continue
        out.append((r, f["card_id"][1], f["serial"][1] if need_serial else None))
    return out


def test_repeated_and_out_of_order_requests(data):
    t, d = data
    last, want = {}, {}
    for r, card, serial in sorted(_usable(d, True), key=lambda x: (x[0]["received_at"], x[0]["event_id"])):
        prev = last.get((card, serial))
        if prev is not None:
            gap = (r["received_at"] - prev["received_at"]) // dt.timedelta(microseconds=1)
            if gap <= 5_000_000:
                want[r["event_id"]] = (card, serial, prev["event_id"], gap // 1000)
        last[(card, serial)] = r
    got = {r.event_id: (r.card_id, r.serial, r.previous_event_id, r.gap_ms)
           for r in rq.repeated_requests(t.scan_requests).collect()}
    assert got == want
    ahead, want = {}, {}
    for r, card, _ in sorted(_usable(d, False), key=lambda x: x[0]["event_id"]):
        m = ahead.get(card)
        if m is not None and m > r["received_at"]:
            want[r["event_id"]] = (card, r["received_at"], m)
        ahead[card] = max(m, r["received_at"]) if m is not None else r["received_at"]
    got = {r.event_id: (r.card_id, r.received_at, r.ahead_received_at)
           for r in rq.out_of_order_requests(t.scan_requests).collect()}
    assert got == want


def test_alert_events_frequency_and_ids(data):
    t, d = data
    _, cmd_out = models.apply_commands(d["workers"], d["commands"])
    events = []
    freq = {}
    for r in _distinct(d["requests"]):
        outcome, card, _ = models.admit_scan(r["body"], d["by_card"])
        if outcome == "unregistered":
            events.append((r["event_id"], r["received_at"], card, "scan"))
            f = freq.setdefault(card, [0, set(), r["received_at"], r["received_at"]])
            f[0] += 1
            f[1].add(models.decode(r["body"])[1]["serial"][1])
            f[2], f[3] = min(f[2], r["received_at"]), max(f[3], r["received_at"])
    events += [(x["event_id"], x["received_at"], models.js_trim(x["card_id"]), "dismiss") for x in d["dismissals"]]
    events += [(c["event_id"], c["received_at"], cmd_out[c["event_id"]][1], "register") for c in d["commands"]
               if cmd_out[c["event_id"]][0] == "register" and cmd_out[c["event_id"]][2] == "accepted"]
    events.sort(key=lambda e: (e[1], e[0]))
    want = {e[0]: (e[2], e[3], i + 1) for i, e in enumerate(events)}
    got = {r.event_id: (r.card_id, r.kind, r.position)
           for r in al.alert_events(t.scan_requests, t.workers, t.worker_commands, t.dismissals).collect()}
    assert got == want
    got = {r.card_id: (r.attempts, r.devices, r.first_seen, r.last_seen)
           for r in al.unknown_card_frequency(t.scan_requests, t.workers).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in freq.items()}
    open_ = models.open_alerts(d["requests"], d["workers"], d["commands"], d["dismissals"])
    alerts = al.open_alerts(t.scan_requests, t.workers, t.worker_commands, t.dismissals)
    ids = {r.card_id: r for r in al.alert_ids(alerts).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for pos, a in enumerate(open_, start=1):
        ms = (a["received_at"] - epoch) // dt.timedelta(milliseconds=1)
        assert ids[a["card_id"]].id_time == str(ms)
        assert ids[a["card_id"]].id.startswith(f"unk_{ms}_")
    got = {r.card_id: (r.position, r.timestamp) for r in alerts.collect()}
    assert got == {a["card_id"]: (i, a["received_at"].strftime("%Y-%m-%dT%H:%M:%S.") +
                                  f"{a['received_at'].microsecond // 1000:03d}Z") for i, a in enumerate(open_, 1)}


def test_single_op_registry_jobs(data):
    t, d = data
    for op in ("update", "set_status", "deactivate", "register"):
        cmds = [c for c in d["commands"] if c["op"] == op]
        want_reg, want_out = models.apply_commands(d["workers"], cmds)
        got = {r.card_id: r.asDict() for r in reg.apply_commands(t.workers, reg.only(t.worker_commands, op)).collect()}
        assert got == want_reg, op
        if op == "register":
            rows = {r.event_id: (r.card_id, r.outcome, r.status) for r in reg.registrations(t.workers, t.worker_commands).collect()}
            assert {k: (v[1], v[2]) for k, v in want_out.items()} == {k: (v[0], v[1]) for k, v in rows.items()}
    cand = reg.registration_candidates(t.worker_commands)
    ins = {r.card_id: r.asDict() for r in
           reg.insert_if_absent(t.workers, cand.select(*reg.REGISTRY_COLUMNS, "received_at", "event_id"),
                                "card_id", ["received_at", "event_id"]).select(*reg.REGISTRY_COLUMNS).collect()}
    want_reg, _ = models.apply_commands(d["workers"], [c for c in d["commands"] if c["op"] == "register"])
    assert ins == want_reg
    new, _ = models.apply_commands(d["workers"], d["commands"])
    changes = {r.card_id: r.change for r in
               reg.registry_changes(t.workers, reg.apply_commands(t.workers, t.worker_commands)).collect()}
    want = {}
    for card, row in new.items():
        old = d["by_card"].get(card)
        if old is None:
            want[card] = "added"
        elif (old["name"], old["surname"], old["status"]) != (row["name"], row["surname"], row["status"]):
            want[card] = "updated"
    assert changes == want
