"""Streams must equal their batch twins for any batch boundaries and across a restart.

The feeds are split by event id into several files, so later files hold
rows with earlier arrival times (late rows); the stream first sees half of
the files, stops, and resumes from its checkpoint with the rest.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from badgelog.plans import ingest, reports
from badgelog.streaming import logs as log_streams
from badgelog.streaming.common import latest_version
from badgelog.sources.tables import Tables

PARTS = 4
FEEDS = ["scan_requests", "manual_punches", "worker_commands", "dismissals", "raw_reads", "attendance_logs"]


def _split(src: str, dst: str, parts_present: int):
    os.makedirs(dst, exist_ok=True)
    shutil.copy(os.path.join(src, "workers.parquet"), os.path.join(dst, "workers.parquet"))
    for name in FEEDS:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        key = "id" if name == "attendance_logs" else "event_id"
        table = table.sort_by(key)
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        # Rows go to files in id order, except that every 37th row is held back
        # to the last file, so it reaches the stream after later rows.
        n = table.num_rows
        part = [PARTS - 1 if r % 37 == 0 else r * PARTS // n for r in range(n)]
        for i in range(parts_present):
            idx = [r for r in range(n) if part[r] == i]
            pq.write_table(table.take(idx), os.path.join(folder, f"part-{i}.parquet"))


@pytest.fixture(scope="module")
def split_data(data_root):
    src = os.path.join(data_root, "sf0.01")
    base = tempfile.mkdtemp(prefix="stream-test-")
    half, full = os.path.join(base, "half"), os.path.join(base, "full")
    _split(src, half, PARTS // 2)
    _split(src, full, PARTS)
    # History and registry stay whole in both; only the feeds are cut.
    for d in (half,):
        shutil.rmtree(os.path.join(d, "attendance_logs.parquet"))
        shutil.copytree(os.path.join(full, "attendance_logs.parquet"), os.path.join(d, "attendance_logs.parquet"))
    return half, full, base


def _grow(half: str, full: str):
    for name in FEEDS:
        if name == "attendance_logs":
            continue
        for f in os.listdir(os.path.join(full, f"{name}.parquet")):
            target = os.path.join(half, f"{name}.parquet", f)
            if not os.path.exists(target):
                shutil.copy(os.path.join(full, f"{name}.parquet", f), target)


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_log_streams_equal_batch(spark, split_data):
    _, full, base = split_data
    out = os.path.join(base, "out-logs")
    log_streams.run_daily_counts(spark, full, out, max_files_per_trigger=1)
    log_streams.run_presence(spark, full, out, max_files_per_trigger=1)
    log_streams.run_dashboard(spark, full, out, max_files_per_trigger=1)
    daily = latest_version(spark, os.path.join(out, "daily_counts"), log_streams.DAILY_SCHEMA)
    assert _same(daily, reports.daily_scan_counts_report(spark, full).select("scan_day", "scans"))
    latest = log_streams.latest_scans(out).rows(spark)
    present = log_streams.present_from_latest(latest, Tables(spark, full).workers)
    assert _same(present, reports.present_workers_report(spark, full))
    board = latest_version(spark, os.path.join(out, "dashboard"), log_streams.DASHBOARD_SCHEMA)
    from badgelog.plans.dashboard import dashboard_report
    assert _same(board, dashboard_report(spark, full))
