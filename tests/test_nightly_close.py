import datetime as dt
import os

import pytest

from badgelog.plans.nightly import nightly_close_report, run_nightly_close
from badgelog.sources.tables import Tables
from tests import models


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _site_day(event):
    return (event["received_at"] + dt.timedelta(hours=3)).date()


def _closed_days(t):
    """Figures after each day, from the whole state rebuilt with all events up to that day."""
    feeds = {n: _rows(getattr(t, n)) for n in ("scan_requests", "manual_punches", "worker_commands", "dismissals")}
    workers, logs = _rows(t.workers), _rows(t.attendance_logs)
    replayed = models.replay(feeds["scan_requests"], feeds["manual_punches"], workers, feeds["worker_commands"], logs)
    events = {e["event_id"]: e for n in ("scan_requests", "manual_punches") for e in feeds[n]}
    out = []
    for day in sorted({_site_day(e) for rows in feeds.values() for e in rows}):
        upto = {n: [e for e in rows if _site_day(e) <= day] for n, rows in feeds.items()}
        registry, _ = models.apply_commands(workers, upto["worker_commands"])
        log, done = list(logs), []
        for event_id, (_, outcome, card, direction) in replayed.items():
            event = events[event_id]
            if _site_day(event) == day:
                done.append(outcome == "accepted")
            if _site_day(event) <= day and outcome == "accepted":
                log.append({"id": event_id, "card_id": card, "direction": direction,
                            "scanned_at": event["received_at"] + dt.timedelta(hours=3)})
        here = [r for card, r in models.latest_by_card([{**r, "scanned_at": r["scanned_at"] and r["scanned_at"].timestamp()}
                                                        for r in log]).items()
                if card in registry and (r["direction"] or "").upper() == "IN"
                and (registry[card]["status"] if registry[card]["status"] is not None else "ACTIVE").upper() == "ACTIVE"]
        status = [w["status"] for w in registry.values()]
        out.append((day, sum(done), len(done) - sum(done), sum(s is None or s == "ACTIVE" for s in status),
                    sum((s or "").upper() == "PASSIVE" for s in status), len(here),
                    len(models.open_alerts(upto["scan_requests"], workers, upto["worker_commands"], upto["dismissals"]))))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_figures_match_the_state_after_each_day(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    got = nightly_close_report(spark, folder)
    assert got.columns == ["site_day", "logged", "refused", "total_workers", "passive_workers", "currently_present", "open_alerts"]
    assert sorted(tuple(r) for r in got.collect()) == _closed_days(Tables(spark, folder))


def test_daily_runs_continue_from_one_another(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    want = sorted(tuple(r) for r in nightly_close_report(spark, folder).collect())[:3]
    got = []
    for day, *_ in want:
        close = run_nightly_close(spark, folder, out, day)
        got += [tuple(r) for r in spark.read.parquet(f"{close}/figures").collect()]
    again = run_nightly_close(spark, folder, out, want[-1][0])     # as after a stop
    assert got == want
    assert [tuple(r) for r in spark.read.parquet(f"{again}/figures").collect()] == want[-1:]
    log = spark.read.parquet(f"{out}/attendance_logs")
    assert log.count() == log.select("id").distinct().count() == sum(row[1] for row in want)
    alerts = spark.read.parquet(f"{again}/unknown_card_alerts")
    assert alerts.count() == want[-1][6]
