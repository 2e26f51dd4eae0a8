"""Property tests: random event sequences against the sequential models.

Each example packs many independent cases (one per card or terminal) into
one DataFrame, so one Spark job checks hundreds of sequences.  All ids and
names are generated for the tests.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from badgelog.operators.admission import ingest_scans
from badgelog.operators.alerts import open_alerts
from badgelog.operators.registry import apply_commands, outcome_rows

from tests import models

T0 = dt.datetime(2024, 3, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
WORKERS = "card_id string, name string, surname string, status string"
LOGS = ("id bigint, card_id string, direction string, device_serial string, ip_address string, "
        "firmware string, scanned_at timestamp_ntz")
REQUESTS = "event_id bigint, received_at timestamp_ntz, body string"
COMMANDS = ("event_id bigint, received_at timestamp_ntz, op string, card_id string, name string, "
            "surname string, status string")

directions = st.sampled_from([None, "in", "out", "IN", "OUT", "x", ""])
seed = st.sampled_from(["none", "IN", "OUT", "out", None, "SCAN", "undated-OUT", "undated-in"])


@SETTINGS
@given(st.lists(st.tuples(seed, st.lists(st.tuples(directions, st.integers(0, 5)), min_size=1, max_size=12)),
                min_size=1, max_size=60))
def test_direction_inference_matches_model(spark, cases):
    workers, logs, reqs = [], [], []
    eid = 1
    for c, (history, scans) in enumerate(cases):
        card = f"C{c}"
        workers.append((card, "N", "S", None))
        if history != "none":
            undated = isinstance(history, str) and history.startswith("undated-")
            d = history.split("-", 1)[1] if undated else history
            logs.append((1000 + c, card, d, "D", "ip", "fw", None if undated else T0))
        t = T0 + dt.timedelta(days=1)
        for d, gap in scans:
            t += dt.timedelta(seconds=gap)   # equal times are ordered by event id
            body = {"card_id": card, "serial": "S"}
            if d is not None:
                body["direction"] = d
            reqs.append((eid, t, json.dumps(body)))
            eid += 1
    w = spark.createDataFrame(workers, WORKERS)
    l = spark.createDataFrame(logs, LOGS)
    r = spark.createDataFrame(reqs, REQUESTS)
    want = models.ingest([{"event_id": a, "received_at": b, "body": c} for a, b, c in reqs], None,
                         [dict(zip(["card_id", "name", "surname", "status"], x)) for x in workers],
                         [dict(zip(["id", "card_id", "direction", "device_serial", "ip_address", "firmware",
                                    "scanned_at"], x)) for x in logs])
    got = {x.event_id: x.direction for x in ingest_scans(r, w, l).collect()}
    assert got == {k: v[3] for k, v in want.items()}


ops = st.sampled_from(["register", "update", "set_status", "deactivate"])
texts = st.sampled_from([None, "", " ", "Ann", " Bo ", "x" * 101])
statuses = st.sampled_from([None, "", "active", "PASSIVE", "passive", "INACTIVE", "Passive "])


@SETTINGS
@given(st.lists(st.tuples(st.booleans(), st.lists(st.tuples(ops, st.sampled_from(["", " ", "  "]), texts,
                                                            texts, statuses), max_size=8)),
                min_size=1, max_size=40))
def test_registry_commands_match_model(spark, cases):
    workers, cmds = [], []
    eid = 1
    for c, (known, commands) in enumerate(cases):
        card = f"K{c}"
        if known:
            workers.append((card, "Old", "Name", "PASSIVE"))
        for op, pad, name, surname, status in commands:
            cmds.append((eid, T0 + dt.timedelta(minutes=eid % 7), op, pad + card + pad, name, surname, status))
            eid += 1
    w = spark.createDataFrame(workers, WORKERS)
    k = spark.createDataFrame(cmds, COMMANDS)
    cols = ["event_id", "received_at", "op", "card_id", "name", "surname", "status"]
    want_reg, want_out = models.apply_commands([dict(zip(["card_id", "name", "surname", "status"], x)) for x in workers],
                                               [dict(zip(cols, x)) for x in cmds])
    assert {x.event_id: (x.op, x.card_id, x.outcome) for x in outcome_rows(w, k).collect()} == want_out
    assert {x.card_id: x.asDict() for x in apply_commands(w, k).collect()} == want_reg


events = st.lists(st.tuples(st.sampled_from(["scan", "dismiss", "register"]), st.sampled_from(["X", "Y", " X", "x"]),
                            st.integers(0, 3)), max_size=12)


@SETTINGS
@given(st.lists(events, min_size=1, max_size=30))
def test_alerts_match_model(spark, groups):
    reqs, dismissals, cmds = [], [], []
    eid = 1
    t = T0
    for g, evs in enumerate(groups):
        for kind, card, gap in evs:
            t += dt.timedelta(seconds=gap)
            text = card.replace("X", f"X{g}").replace("x", f"x{g}").replace("Y", f"Y{g}")
            if kind == "scan":
                reqs.append((eid, t, json.dumps({"card_id": text, "serial": f"S{eid}", "ip": "" if eid % 3 else "1.2.3.4"})))
            elif kind == "dismiss":
                dismissals.append((eid, t, text))
            else:
                cmds.append((eid, t, "register", text, "Ann", "Lee", None))
            eid += 1
    w = spark.createDataFrame([("W", "N", "S", None)], WORKERS)
    r = spark.createDataFrame(reqs, REQUESTS)
    d = spark.createDataFrame(dismissals, "event_id bigint, received_at timestamp_ntz, card_id string")
    k = spark.createDataFrame(cmds, COMMANDS)
    want = models.open_alerts([dict(zip(["event_id", "received_at", "body"], x)) for x in reqs],
                              [{"card_id": "W", "name": "N", "surname": "S", "status": None}],
                              [dict(zip(["event_id", "received_at", "op", "card_id", "name", "surname", "status"], x)) for x in cmds],
                              [dict(zip(["event_id", "received_at", "card_id"], x)) for x in dismissals])
    got = open_alerts(r, w, k, d).orderBy("position").collect()
    assert [(a.card_id, a.serial, a.ip) for a in got] == [(a["card_id"], a["serial"], a["ip"]) for a in want]
