WITH rows AS (
  SELECT l.id, l.card_id, l.direction, l.device_serial, l.ip_address, l.firmware, l.scanned_at,
         w.name AS worker_name, w.surname AS worker_surname, coalesce(w.status, 'ACTIVE') AS worker_status
  FROM attendance_logs l LEFT JOIN workers w ON l.card_id = w.card_id
  WHERE upper(l.direction) = 'IN'
    AND (lower(l.card_id) LIKE '%an%' OR lower(w.name) LIKE '%an%' OR lower(w.surname) LIKE '%an%')),
ranked AS (SELECT *, row_number() OVER (ORDER BY scanned_at DESC NULLS FIRST, id DESC)::BIGINT AS position FROM rows)
SELECT * FROM ranked WHERE position > 100 AND position <= 150
