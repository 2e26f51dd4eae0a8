WITH c AS (
  SELECT event_id, received_at, op, card_id, name, surname, status,
         regexp_replace(card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS card,
         regexp_replace(name, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS tname,
         regexp_replace(surname, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS tsurname,
         (name IS NULL OR name = '' OR surname IS NULL OR surname = '') AS names_missing
  FROM worker_commands),
k AS (
  SELECT c.*, w.card_id IS NOT NULL AS in_snapshot,
         (coalesce(length(c.card) > 50, false) OR coalesce(length(c.tname) > 100, false)
          OR coalesce(length(c.tsurname) > 100, false)) AS wide
  FROM c LEFT JOIN workers w ON w.card_id = c.card),
created AS (
  SELECT card, received_at AS c_at, event_id AS c_id FROM k
  WHERE op = 'register' AND NOT in_snapshot AND card_id IS NOT NULL AND card_id <> '' AND NOT names_missing AND NOT wide
  QUALIFY row_number() OVER (PARTITION BY card ORDER BY received_at, event_id) = 1),
e AS (
  SELECT k.*, (k.in_snapshot OR (cr.card IS NOT NULL AND (cr.c_at < k.received_at
               OR (cr.c_at = k.received_at AND cr.c_id < k.event_id)))) AS exists_now
  FROM k LEFT JOIN created cr ON cr.card = k.card),
o AS (
  SELECT *, CASE
    WHEN op = 'register' THEN CASE WHEN card_id IS NULL OR card_id = '' OR names_missing THEN 'missing_field'
                                   WHEN exists_now THEN 'duplicate' WHEN wide THEN 'invalid_value' ELSE 'accepted' END
    WHEN op = 'update' THEN CASE WHEN names_missing THEN 'missing_field' WHEN NOT exists_now THEN 'not_found'
                                 WHEN wide THEN 'invalid_value' ELSE 'accepted' END
    WHEN op = 'set_status' THEN CASE WHEN upper(status) IS NULL OR upper(status) NOT IN ('ACTIVE', 'PASSIVE') THEN 'bad_status'
                                     WHEN NOT exists_now THEN 'not_found' ELSE 'accepted' END
    WHEN op = 'deactivate' THEN CASE WHEN NOT exists_now THEN 'not_found' ELSE 'accepted' END
    ELSE 'bad_op' END AS outcome
  FROM e)
, names AS (
  SELECT card, tname, tsurname FROM o
  WHERE outcome = 'accepted' AND op IN ('register', 'update')
  QUALIFY row_number() OVER (PARTITION BY card ORDER BY received_at DESC, event_id DESC) = 1),
statuses AS (
  SELECT card, CASE WHEN op IN ('register', 'update') THEN CASE WHEN upper(status) = 'PASSIVE' THEN 'PASSIVE' ELSE 'ACTIVE' END
                    WHEN op = 'set_status' THEN upper(status) ELSE 'PASSIVE' END AS new_status
  FROM o WHERE outcome = 'accepted'
  QUALIFY row_number() OVER (PARTITION BY card ORDER BY received_at DESC, event_id DESC) = 1),
cards AS (SELECT card_id AS card FROM workers UNION SELECT card FROM names UNION SELECT card FROM statuses)
SELECT x.card AS card_id,
       CASE WHEN n.card IS NOT NULL THEN n.tname ELSE w.name END AS name,
       CASE WHEN n.card IS NOT NULL THEN n.tsurname ELSE w.surname END AS surname,
       coalesce(s.new_status, w.status) AS status
FROM cards x LEFT JOIN workers w ON w.card_id = x.card LEFT JOIN names n ON n.card = x.card
LEFT JOIN statuses s ON s.card = x.card
