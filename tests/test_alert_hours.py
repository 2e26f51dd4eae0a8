"""The stored hours behind the alert stream, on events made up for the test."""

from badgelog.streaming import alerts

EVENT = "card_id string, hour long, t long, event_id long, kind string, serial string, ip string"


def _hours(spark, events, before):
    rows = [("X", 0, t, i, kind, serial, None) for t, i, kind, serial in events]
    found = alerts.hours_after(spark.createDataFrame(rows, EVENT), before)
    return spark.createDataFrame(found.collect(), alerts.HOUR_SCHEMA)


def test_hours_take_in_late_and_repeated_events(spark):
    none = spark.createDataFrame([], alerts.HOUR_SCHEMA)
    first = _hours(spark, [(10, 1, "scan", "S1"), (30, 3, "scan", "S3"), (20, 2, "scan", "S2")], none)
    assert [(r.first_id, r.last_id, r.serial, r.clear_t, r.registered) for r in first.collect()] == [(1, 3, "S3", None, False)]
    late = _hours(spark, [(20, 9, "dismiss", None), (30, 3, "scan", "S3"), (25, 4, "scan", "S4")], first)
    assert [(r.first_id, r.last_id, r.serial, r.clear_id, len(r.scans)) for r in late.collect()] == [(4, 3, "S3", 9, 2)]
    older = _hours(spark, [(5, 5, "dismiss", None), (40, 6, "register", None)], late)
    assert [(r.first_id, r.clear_id, r.registered) for r in older.collect()] == [(4, 9, True)]
    gone = _hours(spark, [(50, 7, "dismiss", None)], older)
    assert [(r.first_id, r.last_id, r.serial, r.scans) for r in gone.collect()] == [(None, None, None, [])]
