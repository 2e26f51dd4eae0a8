WITH latest AS (
  SELECT card_id, direction, scanned_at FROM attendance_logs WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY scanned_at DESC NULLS FIRST, id DESC) = 1)
SELECT w.card_id, w.name, w.surname, coalesce(w.status, 'ACTIVE') AS status,
       l.direction AS last_direction, l.scanned_at AS last_scanned_at,
       row_number() OVER (ORDER BY w.name ASC NULLS LAST, w.surname ASC NULLS LAST, w.card_id)::BIGINT AS position
FROM workers w LEFT JOIN latest l ON l.card_id = w.card_id
WHERE (lower(w.card_id) LIKE '%an%' OR lower(w.name) LIKE '%an%' OR lower(w.surname) LIKE '%an%')
  AND upper(coalesce(w.status, 'ACTIVE')) = 'ACTIVE'
