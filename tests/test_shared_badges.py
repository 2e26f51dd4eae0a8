"""Pairs of badges at a terminal, on rows made up for the test."""

import datetime as dt

from badgelog.operators.stays import shared_badges
from tests.test_plans import plan_of

LOG = ("id bigint, card_id string, direction string, device_serial string, ip_address string, firmware string, "
       "scanned_at timestamp_ntz")
T0 = dt.datetime(2026, 3, 2, 8)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_pairs_across_full_hours_take_one_row_a_hit(spark):
    rows = [(1, "B", _at(3595)), (2, "A", _at(3605)), (3, "B", _at(3615.5)), (4, "A", _at(3616)), (5, "A", _at(3617)),
            (6, "B", _at(86400 + 3590)), (7, "A", _at(86400 + 3600))]
    logs = spark.createDataFrame([(i, card, "IN", "S", None, None, at) for i, card, at in rows], LOG)
    workers = spark.createDataFrame([("A",), ("B",)], "card_id string")
    pairs = shared_badges(logs, workers, 10)
    assert [tuple(r) for r in pairs.collect()] == [("A", "B", 3, 1, 2, _at(3605), _at(86400 + 3600))]
    long_gap = shared_badges(logs, workers, 2 * 86400)
    assert [r.hits for r in long_gap.collect()] == [5]
    assert "Expand" not in plan_of(pairs)   # it would hold three rows for each hit
