SELECT l.id, l.card_id, l.direction, l.device_serial, l.ip_address, l.firmware, l.scanned_at, w.status
FROM attendance_logs l JOIN workers w ON l.card_id = w.card_id
