"""Explicit schemas of the stored tables and the input feeds.

Times are ``TIMESTAMP_NTZ``: feed envelopes carry UTC arrival times and the
attendance log carries site time (UTC plus three hours).  Card ids are opaque,
case-sensitive strings and are never parsed as numbers.
"""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WORKERS = _s(("card_id", T.StringType()), ("name", T.StringType()),
             ("surname", T.StringType()), ("status", T.StringType()))

ATTENDANCE_LOGS = _s(("id", T.LongType()), ("card_id", T.StringType()),
                     ("direction", T.StringType()), ("device_serial", T.StringType()),
                     ("ip_address", T.StringType()), ("firmware", T.StringType()),
                     ("scanned_at", _NTZ))

SCAN_REQUESTS = _s(("event_id", T.LongType()), ("received_at", _NTZ), ("body", T.StringType()))

MANUAL_PUNCHES = _s(("event_id", T.LongType()), ("received_at", _NTZ),
                    ("card_id", T.StringType()), ("direction", T.StringType()),
                    ("device_serial", T.StringType()))

WORKER_COMMANDS = _s(("event_id", T.LongType()), ("received_at", _NTZ), ("op", T.StringType()),
                     ("card_id", T.StringType()), ("name", T.StringType()),
                     ("surname", T.StringType()), ("status", T.StringType()))

DISMISSALS = _s(("event_id", T.LongType()), ("received_at", _NTZ), ("card_id", T.StringType()))

RAW_READS = _s(("event_id", T.LongType()), ("received_at", _NTZ), ("uid", T.BinaryType()),
               ("reader", T.StringType()), ("serial", T.StringType()),
               ("ip", T.StringType()), ("fw", T.StringType()))

TABLES = {
    "workers": WORKERS,
    "attendance_logs": ATTENDANCE_LOGS,
    "scan_requests": SCAN_REQUESTS,
    "manual_punches": MANUAL_PUNCHES,
    "worker_commands": WORKER_COMMANDS,
    "dismissals": DISMISSALS,
    "raw_reads": RAW_READS,
}

# Column widths of the stored tables; a longer value fails the write.
WORKER_WIDTHS = {"card_id": 50, "name": 100, "surname": 100, "status": 20}
LOG_WIDTHS = {"card_id": 50, "direction": 10, "device_serial": 50,
              "ip_address": 45, "firmware": 10}
