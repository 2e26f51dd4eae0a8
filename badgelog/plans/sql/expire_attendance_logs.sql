SELECT id, card_id, direction, device_serial, ip_address, firmware, scanned_at
FROM attendance_logs
QUALIFY scanned_at IS NULL OR scanned_at >= TIMESTAMP '2026-04-01 00:00:00'
     OR (card_id IS NOT NULL
         AND row_number() OVER (PARTITION BY card_id ORDER BY scanned_at DESC NULLS FIRST, id DESC) = 1)
