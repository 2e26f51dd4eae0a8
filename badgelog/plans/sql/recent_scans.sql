WITH head AS (
  SELECT id, card_id, direction, scanned_at,
         row_number() OVER (ORDER BY scanned_at DESC NULLS FIRST, id DESC) AS position
  FROM attendance_logs)
SELECT h.id, h.card_id, h.direction, h.scanned_at, w.name, w.surname, coalesce(w.status, 'ACTIVE') AS status,
       h.position::BIGINT AS position
FROM head h LEFT JOIN workers w ON h.card_id = w.card_id WHERE h.position <= 5
