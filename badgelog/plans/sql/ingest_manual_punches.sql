WITH p AS (
  SELECT p.*, regexp_replace(p.card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS card,
         w.card_id IS NOT NULL AS registered, w.status AS wstatus
  FROM manual_punches p
  LEFT JOIN workers w
    ON w.card_id = regexp_replace(p.card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g')),
o AS (
  SELECT *, CASE
      WHEN card_id IS NULL OR card_id = '' OR direction IS NULL OR direction = '' THEN 'missing_field'
      WHEN upper(direction) NOT IN ('IN', 'OUT') THEN 'bad_direction'
      WHEN NOT registered THEN 'unregistered'
      WHEN upper(wstatus) = 'PASSIVE' THEN 'passive'
      WHEN coalesce(length(rtrim(device_serial)) > 50, false) THEN 'invalid_value'
      ELSE 'accepted' END AS outcome
  FROM p)
SELECT event_id, outcome, card AS card_id,
       CASE WHEN outcome = 'accepted' THEN upper(direction) END AS direction,
       CASE WHEN outcome = 'accepted' THEN coalesce(nullif(device_serial, ''), 'WEB-ADMIN') END AS device_serial,
       CASE WHEN outcome = 'accepted' THEN '127.0.0.1' END AS ip_address,
       CASE WHEN outcome = 'accepted' THEN 'WEB-1.0' END AS firmware,
       CASE WHEN outcome = 'accepted' THEN received_at + INTERVAL 3 HOUR END AS scanned_at
FROM o
