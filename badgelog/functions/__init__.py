"""Column expressions shared by the batch and streaming jobs."""

from badgelog.functions.text import clean, blank, not_blank, default, like_pattern, ilike_any, WHITE_SPACE
from badgelog.functions.status import (
    status_or_active, status_key, normal_status, device_admitted, punch_admitted,
    in_total, in_passive, can_be_present, status_label, presence_label, initial,
    worker_label, badge,
)
from badgelog.functions.time import site_time, iso_millis, display_time, epoch_millis, site_day
from badgelog.functions.ids import card_uid, salted_sha256, hash_columns, alert_id
from badgelog.functions.messages import scan_message

__all__ = [
    "clean", "blank", "not_blank", "default", "like_pattern", "ilike_any", "WHITE_SPACE",
    "status_or_active", "status_key", "normal_status", "device_admitted", "punch_admitted",
    "in_total", "in_passive", "can_be_present", "status_label", "presence_label", "initial",
    "worker_label", "badge",
    "site_time", "iso_millis", "display_time", "epoch_millis", "site_day",
    "card_uid", "salted_sha256", "hash_columns", "alert_id", "scan_message",
]
