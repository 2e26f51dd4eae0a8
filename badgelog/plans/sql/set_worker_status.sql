WITH ok AS (
  SELECT regexp_replace(c.card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS card_id,
         upper(c.status) AS status, c.received_at, c.event_id
  FROM worker_commands c
  WHERE c.op = 'set_status' AND upper(c.status) IN ('ACTIVE', 'PASSIVE')),
last AS (
  SELECT card_id, status FROM ok
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY received_at DESC, event_id DESC) = 1)
SELECT w.card_id, w.name, w.surname, coalesce(l.status, w.status) AS status
FROM workers w LEFT JOIN last l ON l.card_id = w.card_id
