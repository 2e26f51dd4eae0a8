import os

import pytest

from badgelog.plans import dashboard, ingest, reports

from tests.sqlcheck import duck


def test_dashboard_counts_agree_with_single_reports(spark, sf001):
    row = dashboard.dashboard_report(spark, sf001).collect()[0]
    assert row.total_workers == reports.total_workers_report(spark, sf001).collect()[0][0]
    assert row.currently_present == reports.currently_present_report(spark, sf001).collect()[0][0]
    recent = reports.recent_scans_report(spark, sf001).orderBy("position").collect()
    assert [r.id for r in row.recent_scans] == [r.id for r in recent]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, dataset):
    tables_dir = os.path.join(data_root, dataset)
    con = duck(tables_dir)
    exact_day = dict(con.sql("SELECT CAST(scanned_at AS DATE), count(DISTINCT card_id) FROM attendance_logs "
                             "WHERE scanned_at IS NOT NULL GROUP BY 1").fetchall())
    approx_day = {r.scan_day: r.approx_cards for r in reports.approx_distinct_cards_per_day_report(spark, tables_dir).collect()}
    assert set(approx_day) == set(exact_day)
    assert all(abs(approx_day[k] - v) <= 0.05 * v for k, v in exact_day.items())
    exact_dev = dict(con.sql("SELECT device_serial, count(DISTINCT card_id) FROM attendance_logs "
                             "WHERE device_serial IS NOT NULL GROUP BY 1").fetchall())
    approx_dev = {r.device_serial: r.approx_cards for r in reports.approx_cards_per_device_report(spark, tables_dir).collect()}
    assert set(approx_dev) == set(exact_dev)
    assert all(abs(approx_dev[k] - v) <= 0.05 * v for k, v in exact_dev.items())
