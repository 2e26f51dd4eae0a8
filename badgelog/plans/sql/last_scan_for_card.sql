SELECT id, direction, scanned_at FROM attendance_logs
WHERE card_id = (SELECT card_id FROM attendance_logs ORDER BY id LIMIT 1)
ORDER BY scanned_at DESC NULLS FIRST, id DESC LIMIT 1
