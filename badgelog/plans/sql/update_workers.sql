WITH c AS (
  SELECT regexp_replace(card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS card_id,
         regexp_replace(name, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS name,
         regexp_replace(surname, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS surname,
         CASE WHEN upper(status) = 'PASSIVE' THEN 'PASSIVE' ELSE 'ACTIVE' END AS status, received_at, event_id
  FROM worker_commands
  WHERE op = 'update' AND name IS NOT NULL AND name <> '' AND surname IS NOT NULL AND surname <> ''),
ok AS (
  SELECT c.* FROM c JOIN workers w ON w.card_id = c.card_id
  WHERE length(c.card_id) <= 50 AND length(c.name) <= 100 AND length(c.surname) <= 100),
last AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY received_at DESC, event_id DESC) = 1)
SELECT w.card_id, coalesce(l.name, w.name) AS name,
       CASE WHEN l.card_id IS NOT NULL THEN l.surname ELSE w.surname END AS surname,
       coalesce(l.status, w.status) AS status
FROM workers w LEFT JOIN last l ON l.card_id = w.card_id
