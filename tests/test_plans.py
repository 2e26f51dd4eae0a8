"""Checks on physical plans: work stays in the JVM, windows are partitioned, scans are pruned."""

import contextlib
import io
import re

import pytest
from badgelog.operators.scan import recent_previous
from badgelog.plans import dashboard, ingest, registry, reports
from badgelog.sources.tables import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BATCH = {
    "present_workers": reports.present_workers_report,
    "worker_roster": reports.worker_roster_report,
    "attendance_history_page": reports.attendance_history_page_report,
    "dashboard_stats": dashboard.dashboard_report,
    "ingest_scans": ingest.ingest_scans_report,
    "ingest_all_feeds": ingest.ingest_all_feeds_report,
    "unknown_card_alerts": ingest.unknown_card_alerts_report,
    "repeated_scan_requests": ingest.repeated_scan_requests_report,
    "apply_worker_commands": registry.apply_worker_commands_report,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_row_at_a_time_python(spark, sf001, name):
    plan = plan_of(BATCH[name](spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["ingest_scans", "ingest_all_feeds", "repeated_scan_requests"])
def test_keyed_windows_are_partitioned_by_key_and_bucket(spark, sf001, name):
    plan = plan_of(BATCH[name](spark, sf001))
    windows = re.findall(r"windowspecdefinition\(([^)]*?)specifiedwindowframe", plan)
    assert windows
    for spec in windows:
        assert "card_id" in spec   # no window runs over the whole feed in one partition


def test_busy_cards_are_dealt_out_by_key_and_bucket(spark, sf001):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        assert re.search(r"hashpartitioning\(card_id#\d+, _bucket#", plan_of(BATCH["ingest_scans"](spark, sf001)))
        frequency = plan_of(ingest.unknown_card_frequency_report(spark, sf001))
        assert re.search(r"hashpartitioning\(card_id#\d+, _hour#", frequency)
    finally:
        spark.conf.set(broadcast, before)


def _shuffles_of(df, column: str) -> int:
    """How many exchanges of the plan, joined without broadcasts, move this column."""
    spark, broadcast = df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        moved = re.findall(r"Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan_of(df))
        return sum(f"{column}#" in columns for columns in moved)
    finally:
        spark.conf.set(broadcast, before)


def test_scan_bodies_are_decoded_once_for_all_feeds(spark, sf001):
    assert "body#" not in plan_of(BATCH["ingest_all_feeds"](spark, sf001))   # both passes read decoded scans


def test_looking_back_shuffles_no_second_hour(spark, sf001):
    logs = Tables(spark, sf001).attendance_logs.select("card_id", "scanned_at", "id")
    seen = recent_previous(logs, ["card_id"], "scanned_at", ["scanned_at", "id"], ("id",), 1_999_999)
    assert (_shuffles_of(seen, "_bucket"), _shuffles_of(seen, "_hour")) == (1, 0)


def test_day_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(reports.scans_since_midnight_report(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(scanned_at", plan)
    plan = plan_of(reports.present_workers_report(spark, sf001))
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert any(s == "struct<id:bigint,card_id:string,direction:string,scanned_at:timestamp_ntz>" for s in read)


def test_newest_row_is_pre_aggregated_before_the_shuffle(spark, sf001):
    plan = plan_of(reports.latest_scan_per_card_report(spark, sf001))
    assert "partial_max_by" in plan
