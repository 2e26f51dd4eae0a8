SELECT id, card_id, direction, device_serial, ip_address, firmware, scanned_at FROM attendance_logs
WHERE upper(direction) = 'IN'
