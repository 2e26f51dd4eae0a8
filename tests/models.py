"""Plain sequential models of the service rules, used as test oracles.

Each model handles one event at a time, in arrival order, exactly as the
rules are stated; the Spark jobs must produce the same results with
set-based plans.
"""

from __future__ import annotations

import json

WS = "\t\n\x0b\x0c\r                  　﻿"


def js_trim(s):
    return None if s is None else s.strip(WS)


def blank(s):
    return s is None or s == ""


def newest_key(row):
    t = row["scanned_at"]
    return (t is None, t or 0, row["id"])


def latest_by_card(logs):
    best = {}
    for r in logs:
        c = r["card_id"]
        if c is None:
            continue
        if c not in best or newest_key(r) > newest_key(best[c]):
            best[c] = r
    return best


def decode(body):
    """(parsed, fields) where fields maps key -> (json_type, text, raw)."""
    if body is None:
        return False, {}
    try:
        v = json.loads(body)
    except ValueError:
        return False, {}
    if not isinstance(v, dict) or not body.strip().endswith("}"):
        return False, {}
    out = {}
    for k in ("card_id", "direction", "serial", "ip", "fw"):
        if k not in v:
            continue
        x = v[k]
        if x is None:
            out[k] = ("null", None, x)
        elif isinstance(x, bool):
            out[k] = ("boolean", "true" if x else "false", x)
        elif isinstance(x, (int, float)):
            out[k] = ("number", str(x), x)
        elif isinstance(x, str):
            out[k] = ("string", x, x)
        else:
            out[k] = ("array" if isinstance(x, list) else "object", json.dumps(x, separators=(",", ":")), x)
    return True, out


def falsy(f):
    if f is None:
        return True
    t, _, raw = f
    return t == "null" or raw is False or (t == "number" and raw == 0) or raw == ""


def admit_scan(body, workers):
    """Outcome, card text and explicit direction (or None) of one request body."""
    parsed, f = decode(body)
    if not parsed:
        return "malformed", None, None
    card = None if falsy(f.get("card_id")) else f["card_id"][1]
    serial = None if falsy(f.get("serial")) else f["serial"][1]
    if card is None or serial is None:
        return "missing_field", card, None
    if card not in workers:
        return "unregistered", card, None
    st = workers[card]["status"]
    if (st if st is not None else "ACTIVE").upper() in ("PASSIVE", "INACTIVE"):
        return "passive", card, None
    d = f.get("direction")
    bad = d is not None and ((d[0] == "boolean" and d[2] is True) or (d[0] == "number" and d[2] != 0)
                             or d[0] in ("array", "object"))
    def too_long(k, n):
        x = f.get(k)
        return x is not None and x[1] is not None and len(x[1].rstrip(" ")) > n
    if bad or too_long("serial", 50) or too_long("ip", 45) or too_long("fw", 10):
        return "invalid_value", card, None
    explicit = d[1].upper() if d is not None and d[0] == "string" and d[1].upper() in ("IN", "OUT") else None
    return "accepted", card, explicit


def admit_punch(p, workers):
    card = js_trim(p["card_id"])
    if blank(p["card_id"]) or blank(p["direction"]):
        return "missing_field", card
    if p["direction"].upper() not in ("IN", "OUT"):
        return "bad_direction", card
    if card not in workers:
        return "unregistered", card
    st = workers[card]["status"]
    if st is not None and st.upper() == "PASSIVE":
        return "passive", card
    ds = p["device_serial"]
    if ds is not None and len(ds.rstrip(" ")) > 50:
        return "invalid_value", card
    return "accepted", card


class DirectionState:
    """Per-card previous direction, seeded from history."""

    def __init__(self, logs):
        self.latest = latest_by_card(logs)
        self.prev = {}

    def resolve(self, card, explicit):
        h = self.latest.get(card)
        if h is not None and h["scanned_at"] is None:
            previous, known = h["direction"], True
        elif card in self.prev:
            previous, known = self.prev[card], True
        elif h is not None:
            previous, known = h["direction"], True
        else:
            previous, known = None, False
        d = explicit or ("IN" if (not known or previous == "OUT") else "OUT")
        self.prev[card] = d
        return d


def ingest(requests, punches, workers_rows, logs):
    """Outcomes of device requests and punches, merged in arrival order."""
    workers = {w["card_id"]: w for w in workers_rows}
    seen = set()
    events = []
    for r in requests:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        events.append(("scan", r))
    for p in punches or []:
        events.append(("punch", p))
    events.sort(key=lambda e: (e[1]["received_at"], e[1]["event_id"]))
    state = DirectionState(logs)
    out = {}
    for kind, e in events:
        if kind == "scan":
            outcome, card, explicit = admit_scan(e["body"], workers)
        else:
            outcome, card = admit_punch(e, workers)
            explicit = e["direction"].upper() if outcome == "accepted" else None
        direction = state.resolve(card, explicit) if outcome == "accepted" else None
        out[e["event_id"]] = (kind, outcome, card, direction)
    return out


def apply_commands(workers_rows, commands):
    """Registry after the commands, and the outcome of each command."""
    reg = {w["card_id"]: dict(w) for w in workers_rows}
    outcomes = {}
    norm = lambda s: "PASSIVE" if s is not None and s.upper() == "PASSIVE" else "ACTIVE"
    for c in sorted(commands, key=lambda c: (c["received_at"], c["event_id"])):
        card = js_trim(c["card_id"])
        op = c["op"]
        name, surname = c["name"], c["surname"]
        wide = lambda: (card is not None and len(card) > 50) or len(js_trim(name)) > 100 or len(js_trim(surname)) > 100
        if op == "register":
            if blank(c["card_id"]) or blank(name) or blank(surname):
                o = "missing_field"
            elif card in reg:
                o = "duplicate"
            elif wide():
                o = "invalid_value"
            else:
                o = "accepted"
                reg[card] = {"card_id": card, "name": js_trim(name), "surname": js_trim(surname),
                             "status": norm(c["status"])}
        elif op == "update":
            if blank(name) or blank(surname):
                o = "missing_field"
            elif card is None or card not in reg:
                o = "not_found"
            elif wide():
                o = "invalid_value"
            else:
                o = "accepted"
                reg[card].update(name=js_trim(name), surname=js_trim(surname), status=norm(c["status"]))
        elif op == "set_status":
            s = c["status"]
            if s is None or s.upper() not in ("ACTIVE", "PASSIVE"):
                o = "bad_status"
            elif card is None or card not in reg:
                o = "not_found"
            else:
                o = "accepted"
                reg[card]["status"] = s.upper()
        elif op == "deactivate":
            if card is None or card not in reg:
                o = "not_found"
            else:
                o = "accepted"
                reg[card]["status"] = "PASSIVE"
        else:
            o = "bad_op"
        outcomes[c["event_id"]] = (op, card, o)
    return reg, outcomes


def open_alerts(requests, workers_rows, commands, dismissals):
    """Open unknown-card alerts after all events, in list order."""
    workers = {w["card_id"]: w for w in workers_rows}
    _, cmd_out = apply_commands(workers_rows, commands)
    events = []
    seen = set()
    for r in requests:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        events.append(("scan", r))
    for d in dismissals:
        events.append(("clear", {"event_id": d["event_id"], "received_at": d["received_at"],
                                 "card": js_trim(d["card_id"])}))
    for c in commands:
        op, card, o = cmd_out[c["event_id"]]
        if op == "register" and o == "accepted":
            events.append(("register", {"event_id": c["event_id"], "received_at": c["received_at"],
                                        "card": card}))
    events.sort(key=lambda e: (e[1]["received_at"], e[1]["event_id"]))
    registered = set(workers)
    alerts = {}  # insertion-ordered
    for kind, e in events:
        if kind == "scan":
            outcome, card, _ = admit_scan(e["body"], {k: workers.get(k, {"status": "ACTIVE"}) for k in registered})
            if outcome != "unregistered":
                continue
            _, f = decode(e["body"])
            ip = f.get("ip")
            ip_text = ip[1] if ip is not None and ip[1] not in (None, "") else "—"
            entry = {"card_id": card, "serial": f["serial"][1], "ip": ip_text,
                     "received_at": e["received_at"], "event_id": e["event_id"]}
            if card in alerts:
                alerts[card].update(entry)
            else:
                alerts[card] = entry
        else:
            alerts.pop(e["card"], None)
            if kind == "register":
                registered.add(e["card"])
    return list(alerts.values())


def debounce(reads, gap_ms=2000):
    """Event ids of the reads kept per serial."""
    seen = set()
    rows = []
    for r in reads:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        rows.append(r)
    rows.sort(key=lambda r: (r["serial"], r["received_at"], r["event_id"]))
    kept = set()
    last = {}
    for r in rows:
        t = r["received_at"]
        s = r["serial"]
        if s not in last or (t - last[s]).total_seconds() * 1000 >= gap_ms:
            kept.add(r["event_id"])
            last[s] = t
    return kept


def replay(requests, punches, workers_rows, commands, logs):
    """Scans and punches admitted against the registry as changed by earlier commands."""
    registry = {w["card_id"]: dict(w) for w in workers_rows}
    _, cmd_out = apply_commands(workers_rows, commands)
    norm = lambda s: "PASSIVE" if s is not None and s.upper() == "PASSIVE" else "ACTIVE"
    events, seen = [], set()
    for r in requests:
        if r["event_id"] not in seen:
            seen.add(r["event_id"])
            events.append(("scan", r))
    events += [("punch", p) for p in punches] + [("command", c) for c in commands]
    events.sort(key=lambda e: (e[1]["received_at"], e[1]["event_id"]))
    state = DirectionState(logs)
    out = {}
    for kind, e in events:
        if kind == "command":
            op, card, outcome = cmd_out[e["event_id"]]
            if outcome != "accepted":
                continue
            if op == "register":
                registry[card] = {"card_id": card, "name": js_trim(e["name"]), "surname": js_trim(e["surname"]),
                                  "status": norm(e["status"])}
            elif op == "update":
                registry[card].update(name=js_trim(e["name"]), surname=js_trim(e["surname"]), status=norm(e["status"]))
            elif op == "set_status":
                registry[card]["status"] = e["status"].upper()
            else:
                registry[card]["status"] = "PASSIVE"
            continue
        if kind == "scan":
            outcome, card, explicit = admit_scan(e["body"], registry)
        else:
            outcome, card = admit_punch(e, registry)
            explicit = e["direction"].upper() if outcome == "accepted" else None
        direction = state.resolve(card, explicit) if outcome == "accepted" else None
        out[e["event_id"]] = (kind, outcome, card, direction)
    return out
