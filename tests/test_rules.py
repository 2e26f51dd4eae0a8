"""Hand-made edge cases of the service rules.

All names, card ids, serials and addresses below are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from badgelog.functions.ids import alert_id, card_uid
from badgelog.operators import aggregates as agg
from badgelog.operators.admission import ingest_punches, ingest_scans
from badgelog.operators.alerts import open_alerts
from badgelog.operators.latest import latest_scan
from badgelog.plans import reports
from badgelog.plans.dashboard import dashboard
from badgelog.functions.text import like_pattern

WORKERS = "card_id string, name string, surname string, status string"
LOGS = ("id bigint, card_id string, direction string, device_serial string, ip_address string, "
        "firmware string, scanned_at timestamp_ntz")
REQUESTS = "event_id bigint, received_at timestamp_ntz, body string"
PUNCHES = "event_id bigint, received_at timestamp_ntz, card_id string, direction string, device_serial string"
COMMANDS = ("event_id bigint, received_at timestamp_ntz, op string, card_id string, name string, "
            "surname string, status string")
T0 = dt.datetime(2024, 1, 1, 8)


def _req(i, body, minutes=None):
    return (i, T0 + dt.timedelta(minutes=i if minutes is None else minutes),
            body if isinstance(body, str) or body is None else json.dumps(body))


def test_status_notions(spark):
    statuses = [None, "ACTIVE", "active", "PASSIVE", "passive", "INACTIVE"]
    workers = spark.createDataFrame([(f"C{i}", "N", "S", s) for i, s in enumerate(statuses)], WORKERS)
    logs = spark.createDataFrame([(i, f"C{i}", "IN", "D", "ip", "fw", T0) for i in range(6)], LOGS)
    counts = agg.worker_counts(workers).collect()[0]
    assert (counts.total_workers, counts.passive_workers) == (2, 2)
    assert agg.currently_present(logs, workers).collect()[0][0] == 3
    flags = {r.card_id: r for r in reports.worker_access_flags(workers).collect()}
    assert sum(r.device_admitted for r in flags.values()) == 3
    assert sum(r.punch_admitted for r in flags.values()) == 4


def test_exact_card_text_and_trimmed_punches(spark):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", "ACTIVE")], WORKERS)
    logs = spark.createDataFrame([], LOGS)
    reqs = spark.createDataFrame([_req(1, {"card_id": " A1", "serial": "S"}),
                                  _req(2, {"card_id": "a1", "serial": "S"})], REQUESTS)
    got = {r.event_id: r.outcome for r in ingest_scans(reqs, workers, logs).collect()}
    assert got == {1: "unregistered", 2: "unregistered"}
    punches = spark.createDataFrame([(3, T0, " A1", "in", None)], PUNCHES)
    p = ingest_punches(punches, workers).collect()[0]
    assert (p.outcome, p.card_id, p.direction, p.device_serial, p.ip_address, p.firmware) == \
        ("accepted", "A1", "IN", "WEB-ADMIN", "127.0.0.1", "WEB-1.0")


def test_site_time_and_today(spark):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", None)], WORKERS)
    reqs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 22), json.dumps({"card_id": "A1", "serial": "S"}))], REQUESTS)
    row = ingest_scans(reqs, workers, spark.createDataFrame([], LOGS)).collect()[0]
    assert row.scanned_at == dt.datetime(2024, 1, 2, 1)
    logs = spark.createDataFrame([(1, "A1", "IN", "D", "ip", "fw", row.scanned_at)], LOGS)
    for day in ("2024-01-01", "2024-01-02"):
        assert agg.log_counts(logs, day).collect()[0].scans_today == 1


def test_orphan_rows_and_presence_never_expires(spark):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", "PASSIVE")], WORKERS)
    logs = spark.createDataFrame([(1, "ZZ", "IN", "D", "ip", "fw", T0), (2, "A1", "IN", "D", "ip", "fw", T0)], LOGS)
    hist = {r.id: r for r in reports.enrich_logs(logs, workers).collect()}
    assert (hist[1].worker_name, hist[1].worker_status) == (None, "ACTIVE")
    assert agg.currently_present(logs, workers).collect()[0][0] == 0
    label = reports.roster_labels(workers, logs).collect()[0]
    assert (label.presence_label, label.status_label) == ("PRESENT (IN)", "PASSIVE (Disabled)")


@pytest.mark.parametrize("term,hit", [(" SMI ", True), ("j_ne", True), ("\\a", True), ("Jane Smith", False),
                                      ("", True), ("   ", True), ("%", True), ("x%y", False)])
def test_search_terms(spark, term, hit):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", None)], WORKERS)
    from badgelog.operators.filters import search
    assert (search(workers, term, ["card_id", "name", "surname"]).count() == 1) == hit


def test_like_pattern_escapes():
    assert like_pattern(" 10\\% ") == "%10\\%%"
    assert like_pattern("\\a") == "%a%"
    assert like_pattern("") is None and like_pattern(None) is None
    assert like_pattern("  ") == "%%"


def test_paging(spark):
    workers = spark.createDataFrame([], WORKERS)
    logs = spark.createDataFrame([(i, "A1", "IN", "D", "ip", "fw", T0 + dt.timedelta(seconds=i)) for i in range(101)], LOGS)
    page = reports.history_page(logs, workers, page=3, limit=0).collect()
    assert [r.id for r in page] == [0] and page[0].position == 101
    info = reports.history_page_info(logs, workers, page=3, limit=0).collect()[0]
    assert (info.total, info.page, info.limit, info.total_pages) == (101, 3, 50, 3)
    empty = spark.createDataFrame([], LOGS)
    assert reports.history_page(empty, workers).count() == 0
    assert reports.history_page_info(empty, workers).collect()[0].total_pages == 1
    with pytest.raises(ValueError):
        reports.page_bounds(-1, 10)


def test_alert_list_order_and_reopen(spark):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", None)], WORKERS)
    scan = lambda i, card, serial: _req(i, {"card_id": card, "serial": serial})
    reqs = spark.createDataFrame([scan(1, "X", "S1"), scan(2, "Y", "S2"), scan(3, "X", "S3")], REQUESTS)
    none = spark.createDataFrame([], COMMANDS)
    no_dismiss = spark.createDataFrame([], "event_id bigint, received_at timestamp_ntz, card_id string")
    first = open_alerts(reqs, workers, none, no_dismiss).orderBy("position").collect()
    assert [(a.card_id, a.serial) for a in first] == [("X", "S3"), ("Y", "S2")]
    assert first[0].ip == "—"
    dismiss = spark.createDataFrame([(4, T0 + dt.timedelta(minutes=4), " X ")], no_dismiss.schema)
    reqs2 = reqs.unionByName(spark.createDataFrame([scan(5, "X", "S5")], REQUESTS))
    second = open_alerts(reqs2, workers, none, dismiss).orderBy("position").collect()
    assert [a.card_id for a in second] == ["Y", "X"]
    reg = spark.createDataFrame([(6, T0 + dt.timedelta(minutes=6), "register", "Y", "Ann", "Lee", None)], COMMANDS)
    third = open_alerts(reqs2, workers, reg, dismiss).collect()
    assert [a.card_id for a in third] == ["X"]


def test_alert_id_is_stable(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 123999), 7, "X")], "t timestamp_ntz, e bigint, c string")
    a = df.select(alert_id("t", "e", "c").alias("id")).collect()[0].id
    b = df.select(alert_id("t", "e", "c").alias("id")).collect()[0].id
    assert a == b and a.startswith("unk_1704067200123_") and len(a.split("_")[2]) == 4


def test_widths_fail_before_direction_state(spark):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", None)], WORKERS)
    reqs = spark.createDataFrame([_req(1, {"card_id": "A1", "serial": "S", "fw": "12345678901"}),
                                  _req(2, {"card_id": "A1", "serial": "S", "fw": "1.0   "})], REQUESTS)
    got = {r.event_id: (r.outcome, r.direction) for r in ingest_scans(reqs, workers, spark.createDataFrame([], LOGS)).collect()}
    assert got == {1: ("invalid_value", None), 2: ("accepted", "IN")}


@pytest.mark.parametrize("body,outcome,card", [
    ('{"card_id": 46111307, "serial": "S"}', "unregistered", "46111307"),
    ('{"card_id": 0, "serial": "S"}', "missing_field", None),
    ('{"card_id": "0", "serial": "S"}', "unregistered", "0"),
    ('{"card_id": false, "serial": "S"}', "missing_field", None),
    ('{"card_id": "A1", "serial": ""}', "missing_field", "A1"),
    ('{"card_id": "A1", "serial": "S", "direction": true}', "invalid_value", "A1"),
    ('{"card_id": "A1", "serial": "S", "direction": 0}', "accepted", "A1"),
    ("{'card_id': 'A1', 'serial': 'S'}", "malformed", None),
    ('{"card_id": "A1", "serial": "S"', "malformed", None),
    ("[]", "malformed", None),
    (None, "malformed", None),
    ('  {"card_id": "B", "card_id": "A1", "serial": "S"}  ', "accepted", "A1"),
])
def test_body_types(spark, body, outcome, card):
    workers = spark.createDataFrame([("A1", "Jane", "Smith", None)], WORKERS)
    reqs = spark.createDataFrame([(1, T0, body)], REQUESTS)
    row = ingest_scans(reqs, workers, spark.createDataFrame([], LOGS)).collect()[0]
    assert (row.outcome, row.card_id) == (outcome, card)


def test_equal_times_break_ties_by_id(spark):
    logs = spark.createDataFrame([(1, "A1", "IN", "D", "ip", "fw", T0), (2, "A1", "OUT", "D", "ip", "fw", T0),
                                  (3, "B1", "OUT", "D", "ip", "fw", T0), (0, "B1", "IN", "D", "ip", "fw", None)], LOGS)
    got = {r.card_id: r.direction for r in latest_scan(logs).collect()}
    assert got == {"A1": "OUT", "B1": "IN"}


def test_card_uid_hex(spark):
    df = spark.createDataFrame([(bytes([4, 10, 255, 0]),)], "uid binary")
    assert df.select(card_uid("uid")).collect()[0][0] == "040AFF00"


def test_empty_dashboard(spark):
    row = dashboard(spark.createDataFrame([], WORKERS), spark.createDataFrame([], LOGS), "2024-01-01").collect()
    assert len(row) == 1
    r = row[0]
    assert (r.total_workers, r.passive_workers, r.scans_today, r.currently_present, r.active_devices) == (0, 0, 0, 0, 0)
    assert r.recent_scans == []


def test_positions_and_pages_follow_the_order(spark):
    from badgelog.operators.ordering import rows_in_range, with_position
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    a = {r.id: r.position for r in with_position(df, [F.col("k"), F.col("id")]).collect()}
    assert sorted(a.values()) == list(range(1, 5001))
    page = {r.id: r.position for r in rows_in_range(df, [F.col("k"), F.col("id")], 4001, 4050).collect()}
    assert page == {i: p for i, p in a.items() if 4001 <= p <= 4050}


def test_dashboard_job_writes_every_alert(spark, odd, tmp_path):
    from badgelog.plans import ingest
    from badgelog.plans.dashboard import run_dashboard
    run = run_dashboard(spark, odd, str(tmp_path))
    assert spark.read.parquet(f"{run}/dashboard").count() == 1
    alerts = ingest.unknown_card_alerts_report(spark, odd)
    assert sorted(map(repr, spark.read.parquet(f"{run}/unknown_scans").collect())) == sorted(map(repr, alerts.collect()))


def test_bodies_are_decoded_strictly(spark):
    from badgelog.sources.bodies import parse_scan_bodies
    # Made-up request bodies, most of them broken on purpose.
    good = [' {"card_id":"a"} \n', '{"card_id":"a","x":[1]}\t', '{"card_id":"]"}']
    bad = ['{"card_id":"a"}}', '{"card_id":"a"} {"x":1}', '{"card_id":"a"} junk }', '{"card_id":"a"}] junk',
           '{"card_id":"a"}, {"x":1}', "[1]", "", None, "{'card_id':1}", '{"card_id":"a"']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "event_id long, body string")
    got = {r.event_id: r.parsed for r in parse_scan_bodies(df).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(good) + [False] * len(bad)


def test_numbers_keep_their_spelling(spark):
    from badgelog.sources.bodies import parse_scan_bodies
    bodies = ['{"card_id": 1.50}', '{"card_id":1e3}', '{"card_id":"1.50"}', '{"card_id":1, "card_id": 2.0}', '{"card_id":true}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "event_id long, body string")
    assert [r.card_id for r in parse_scan_bodies(df).orderBy("event_id").collect()] == ["1.50", "1e3", "1.50", "2.0", "true"]


def test_numbers_are_read_at_the_top_level(spark):
    from badgelog.sources.bodies import parse_scan_bodies
    bodies = ['{"card_id":1.50,"debug":{"card_id":1.5}}', '{"debug":[{"x":{"card_id":1.5}},2],"card_id":1.50}',
              r'{"card_id":1.50,"debug":"\"card_id\":1.5 } ]"}', '{"card_id":1.50,"note":"{","x":{"card_id":7}}',
              '{"card_id":7,"card_id":1.50}']
    df = spark.createDataFrame([_req(i, b) for i, b in enumerate(bodies)], REQUESTS)
    assert {r.card_id for r in parse_scan_bodies(df).collect()} == {"1.50"}


def test_padded_cards_in_the_log(spark):
    cards = ["A1", "A1\x85", "\ufeffA1", "A1\n", "\x0bA1", "A 1"]
    logs = spark.createDataFrame([(i, c, "IN", "D", None, None, T0) for i, c in enumerate(cards)], LOGS)
    got = {r.id: r.problems for r in reports.validation_problems(logs).collect()}
    assert got == {i: ["padded_card"] for i in (1, 2, 3, 4)}


def test_every_history_page_holds_its_own_rows(spark):
    rng = random.Random(6)
    times = [None if rng.random() < 0.1 else T0 + dt.timedelta(minutes=rng.randrange(400)) for _ in range(200)]
    logs = [(i, rng.choice(["A1", "zz-1"]), "IN", "D", None, None, t) for i, t in enumerate(times)]
    workers = spark.createDataFrame([("A1", "Ann", "Lee", None)], WORKERS)
    for term, cards in ((None, {"A1", "zz-1"}), ("an", {"A1"}), ("zz", {"zz-1"})):
        want = sorted((r for r in logs if r[1] in cards), key=lambda r: (r[6] or dt.datetime.max, r[0]), reverse=True)
        for page in (1, 2, 3, 7, 12, 40):
            got = reports.history_page(spark.createDataFrame(logs, LOGS), workers, term, None, page, 17)
            part = list(enumerate(want))[(page - 1) * 17:page * 17]
            assert sorted((r.position, r.id) for r in got.collect()) == [(i + 1, r[0]) for i, r in part]


def test_search_trimming_and_pages(spark):
    from badgelog.functions.text import clean, ilike_any, like_pattern
    from badgelog.plans.reports import page_bounds
    df = spark.createDataFrame([("\u0130pek",), ("xa%",), ("xab",), ("A1 \x85",), ("A 1\n",)], "t string")
    find = lambda term: [r.t for r in df.where(ilike_any(["t"], like_pattern(term))).collect()]
    assert find("ipek") == ["\u0130pek"] and find("a\\") == ["xa%"]
    assert [r.c for r in df.select(clean("t").alias("c")).collect()][3:] == ["A1", "A 1"]
    assert page_bounds("2.0", 0) == (2, 50) and page_bounds("x", "nan") == (1, 50)


def test_daily_runs_continue_the_same_log(spark, tmp_path):
    import json
    from badgelog import schemas
    from badgelog.plans.ingest import run_scan_ingest
    import datetime as dt
    body = json.dumps({"card_id": "C1", "serial": "S1"})      # made up for this test

    def day(name, scans):
        folder = f"{tmp_path}/{name}"
        feed = [(i, dt.datetime(2026, 4, 27 + i, 9), body) for i in scans]
        spark.createDataFrame(feed, schemas.TABLES["scan_requests"]).write.parquet(f"{folder}/scan_requests.parquet")
        spark.createDataFrame([("C1", "A", "B", "ACTIVE")], schemas.TABLES["workers"]).write.parquet(f"{folder}/workers.parquet")
        spark.createDataFrame([], schemas.TABLES["attendance_logs"]).write.parquet(f"{folder}/attendance_logs.parquet")
        return folder

    first, second = day("one", [1]), day("two", [2])
    for folder in (first, second, second):
        run_scan_ingest(spark, folder, f"{tmp_path}/out")
    log = spark.read.parquet(f"{tmp_path}/out/attendance_logs").orderBy("id").collect()
    assert [(r.id, r.direction) for r in log] == [(1, "IN"), (2, "OUT")]
