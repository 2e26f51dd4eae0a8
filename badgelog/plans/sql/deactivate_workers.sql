WITH named AS (
  SELECT DISTINCT regexp_replace(card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS card_id
  FROM worker_commands WHERE op = 'deactivate' AND card_id IS NOT NULL)
SELECT w.card_id, w.name, w.surname, CASE WHEN n.card_id IS NOT NULL THEN 'PASSIVE' ELSE w.status END AS status
FROM workers w LEFT JOIN named n ON n.card_id = w.card_id
