SELECT id, card_id, direction, device_serial, ip_address, firmware, scanned_at FROM attendance_logs
WHERE scanned_at >= TIMESTAMP '2026-04-20 00:00:00'
