WITH latest AS (
  SELECT card_id, direction, scanned_at FROM attendance_logs WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY scanned_at DESC NULLS FIRST, id DESC) = 1)
SELECT w.card_id, w.name, w.surname, coalesce(w.status, 'ACTIVE') AS status, l.scanned_at AS last_scanned_at,
       'PRESENT (IN)' AS label
FROM latest l JOIN workers w ON l.card_id = w.card_id
WHERE upper(l.direction) = 'IN' AND upper(coalesce(w.status, 'ACTIVE')) = 'ACTIVE'
