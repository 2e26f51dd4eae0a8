WITH latest AS (
  SELECT card_id, direction FROM attendance_logs WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY scanned_at DESC NULLS FIRST, id DESC) = 1)
SELECT count(*)::BIGINT AS currently_present
FROM latest l JOIN workers w ON l.card_id = w.card_id
WHERE upper(l.direction) = 'IN' AND upper(coalesce(w.status, 'ACTIVE')) = 'ACTIVE'
