SELECT card_id, id, direction, device_serial, ip_address, firmware, scanned_at
FROM attendance_logs WHERE card_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY scanned_at DESC NULLS FIRST, id DESC) = 1
