WITH c AS (
  SELECT regexp_replace(card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS card_id,
         regexp_replace(name, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS name,
         regexp_replace(surname, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS surname,
         CASE WHEN upper(status) = 'PASSIVE' THEN 'PASSIVE' ELSE 'ACTIVE' END AS status, received_at, event_id
  FROM worker_commands
  WHERE op = 'register' AND card_id IS NOT NULL AND card_id <> '' AND name IS NOT NULL AND name <> ''
    AND surname IS NOT NULL AND surname <> ''),
ok AS (SELECT * FROM c WHERE length(card_id) <= 50 AND length(name) <= 100 AND length(surname) <= 100),
first AS (
  SELECT card_id, name, surname, status FROM ok
  WHERE card_id NOT IN (SELECT card_id FROM workers)
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY received_at, event_id) = 1)
SELECT card_id, name, surname, status FROM workers
UNION ALL
SELECT card_id, name, surname, status FROM first
