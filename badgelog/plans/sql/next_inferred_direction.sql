WITH latest AS (
  SELECT card_id, direction FROM attendance_logs WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY scanned_at DESC NULLS FIRST, id DESC) = 1)
SELECT w.card_id, l.card_id IS NOT NULL AS has_history, l.direction AS last_direction,
       CASE WHEN l.card_id IS NULL OR l.direction = 'OUT' THEN 'IN' ELSE 'OUT' END AS next_direction
FROM workers w LEFT JOIN latest l ON l.card_id = w.card_id
