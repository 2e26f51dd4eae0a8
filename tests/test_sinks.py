"""Round trips of the writers: CSV and JSON exports, log appends, registry versions.

Names and ids in the inputs below are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from badgelog import schemas
from badgelog.plans import ingest, registry, reports
from badgelog.sources import sinks
from badgelog.sources.tables import Tables

WORKERS = "card_id string, name string, surname string, status string"
LOGS = ("id bigint, card_id string, direction string, device_serial string, ip_address string, "
        "firmware string, scanned_at timestamp_ntz")


def _tmp():
    return tempfile.mkdtemp(prefix="sink-test-")


def test_csv_export_quotes_keeps_spaces_and_order(spark):
    workers = spark.createDataFrame([("A1", 'a"b', " padded ", None)], WORKERS)
    t = dt.datetime(2024, 1, 1, 7, 8, 9, 123999)
    logs = spark.createDataFrame([(i, "A1", "IN", "D", None, "fw", t + dt.timedelta(minutes=i)) for i in range(50)]
                                 + [(99, "ZZ", None, None, None, None, None)], LOGS)
    rows = reports.export_rows(logs, workers)
    out = os.path.join(_tmp(), "csv")
    sinks.export_csv(rows, out, reports.EXPORT_HEADER, reports.EXPORT_COLUMNS)
    parts = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    lines = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == ",".join(f'"{h}"' for h in reports.EXPORT_HEADER)
        lines += body[1:]
    assert lines[0].startswith('"99",""')                 # the undated row comes first
    assert lines[1].startswith('"49","2024-01-01T07:57:09.123Z","A1","a""b"," padded ","ACTIVE","IN","D","",')
    assert len(lines) == 51
    back = spark.read.option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    assert back.where(F.col("Last Name") == " padded ").count() == 50


def test_json_documents_and_count(spark, sf001):
    docs = reports.roster_json_report(spark, sf001)
    out = os.path.join(_tmp(), "roster")
    n = sinks.export_json_documents(docs, out)
    assert n == Tables(spark, sf001).workers.count()
    text = spark.read.text(out).collect()
    parsed = [json.loads(r.value) for r in text]
    assert len(parsed) == n and set(parsed[0]) == {"card_id", "name", "surname", "status", "last_direction",
                                                   "last_scanned_at"}
    count = json.loads(spark.read.text(out + "_count").collect()[0].value)
    assert count == {"count": n}


def test_scan_ingest_job_is_idempotent(spark, sf001):
    out = _tmp()
    first = ingest.run_scan_ingest(spark, sf001, out)
    again = ingest.run_scan_ingest(spark, sf001, out)
    assert first["appended"] > 0 and again["appended"] == 0
    logs = spark.read.parquet(os.path.join(out, "attendance_logs"))
    assert logs.count() == logs.select("id").distinct().count() == first["appended"]
    assert logs.select("scan_date").distinct().count() > 1
    quarantined = spark.read.parquet(os.path.join(out, "quarantine", "scan_requests"))
    outcomes = spark.read.parquet(os.path.join(first["run"], "scan_outcomes"))
    assert first["run"] != again["run"]
    assert quarantined.select("event_id").distinct().count() == outcomes.where("outcome = 'malformed'").count()


def test_registry_versions_keep_old_ones(spark, sf001):
    root = _tmp()
    a = registry.run_registry_update(spark, sf001, root, version="1")
    b = registry.run_registry_update(spark, sf001, root, version="2")
    v1, v2 = spark.read.parquet(a["version"]), spark.read.parquet(b["version"])
    assert sorted(map(tuple, v1.collect()), key=repr) == sorted(map(tuple, v2.collect()), key=repr)
    changes = spark.read.parquet(a["version"] + "_changes")
    assert changes.count() == registry.registry_changes_report(spark, sf001).count()


def test_pseudonymized_export_hides_clear_text(spark, sf001):
    df = reports.pseudonymized_log_report(spark, sf001)
    out = os.path.join(_tmp(), "pseudo")
    df.write.parquet(out)
    t = Tables(spark, sf001)
    secret = {r[0] for r in t.attendance_logs.select("card_id").union(t.workers.select("card_id")).distinct().collect()}
    secret |= {v for r in t.workers.select("name", "surname").collect() for v in r}
    written = {str(v) for r in spark.read.parquet(out).collect() for v in r if v is not None}
    assert len(secret) > 1000 and written and not written & (secret - {None, ""})


def test_csv_export_job_writes_whole_log_in_order(spark, sf001):
    out = os.path.join(_tmp(), "export")
    reports.run_csv_export(spark, sf001, out)
    parts = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    ids = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            ids += [line.split('","')[0].strip('"') for line in fh.read().splitlines()[1:]]
    want = [r.log_id for r in reports.attendance_csv_report(spark, sf001).orderBy("position").collect()]
    assert ids == want


def test_default_and_hash_columns(spark):
    from badgelog.functions import default, hash_columns
    df = spark.createDataFrame([(None, "a"), ("", "b"), ("x", None)], "s string, t string")
    assert [r[0] for r in df.select(default("s", "D")).collect()] == [ "D", "", "x"]
    assert [r[0] for r in df.select(default("s", "D", empty_is_null=True)).collect()] == ["D", "D", "x"]
    hashed = hash_columns(df, ["t"], "salt").collect()
    import hashlib
    assert hashed[0].t == hashlib.sha256(b"asalt").hexdigest() and hashed[2].t is None


def test_validation_job_splits_clean_and_quarantined_rows(spark, odd):
    run = reports.run_log_validation(spark, odd, _tmp())
    total = Tables(spark, odd).attendance_logs.count()
    clean = spark.read.parquet(os.path.join(run, "clean_logs")).count()
    bad = spark.read.parquet(os.path.join(run, "quarantine"))
    assert clean + bad.count() == total and bad.where("size(problems) = 0").count() == 0


def test_registry_backfill_and_registration_versions(spark, sf001):
    root = _tmp()
    a = registry.run_registry_backfill(spark, sf001, root, version="b1")
    assert spark.read.parquet(a["version"]).where("status IS NULL").count() == 0
    b = registry.run_registrations_load(spark, sf001, root, version="r1")
    loaded = spark.read.parquet(b["version"])
    assert loaded.count() == loaded.select("card_id").distinct().count()
    assert os.path.isdir(a["version"])   # the earlier version stays


def test_all_feeds_job_appends_every_accepted_event_once(spark, sf001):
    out = _tmp()
    first = ingest.run_all_feeds_ingest(spark, sf001, out)
    again = ingest.run_all_feeds_ingest(spark, sf001, out)
    assert again["appended"] == 0
    logs = spark.read.parquet(os.path.join(out, "attendance_logs")).drop("scan_date")
    want = ingest.ingest_all_feeds_report(spark, sf001)
    assert first["appended"] == want.count()
    assert sorted(map(repr, logs.collect())) == sorted(map(repr, want.collect()))


def test_reads_job_writes_a_request_feed(spark, odd):
    out = _tmp()
    run = ingest.run_reads_ingest(spark, odd, out)
    feed = spark.read.parquet(f"{run['run']}/scan_requests")
    assert feed.schema == schemas.SCAN_REQUESTS
    assert feed.count() == ingest.reads_to_scan_requests_report(spark, odd).count() > 0
    # The feed can be admitted like that of the terminals.
    assert Tables(spark, odd).scan_requests.unionByName(feed).count() > feed.count()
    assert ingest.run_reads_ingest(spark, odd, out)["appended"] == 0


def test_guarded_deletion_publishes_table_and_outcomes(spark):
    root = _tmp()
    table = spark.createDataFrame([(k,) for k in "abc"], "key string")
    requests = spark.createDataFrame([(i, k) for i, k in enumerate("axab" "cb")], "at int, key string")
    for _ in range(2):          # the same requests again change nothing
        done = registry.run_guarded_deletion(table, requests, "key", ["at"], root)
        assert [r.key for r in spark.read.parquet(done["table"]).collect()] == ["c"]
    got = spark.read.parquet(done["outcomes"]).orderBy("at").collect()
    assert [r.outcome for r in got] == ["accepted", "not_found", "not_found", "accepted", "last_row", "last_row"]
