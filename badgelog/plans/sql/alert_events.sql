WITH r AS (SELECT DISTINCT event_id, received_at, body FROM scan_requests),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                              AND ends_with(rtrim(body, E' \t\n\r'), '}') END, false) AS parsed
  FROM r),
f AS (
  SELECT *,
    CASE WHEN parsed THEN json_type(body, '$.card_id') END AS t_card,
    CASE WHEN parsed THEN json_extract_string(body, '$.card_id') END AS card_text,
    CASE WHEN parsed THEN json_type(body, '$.serial') END AS t_serial,
    CASE WHEN parsed THEN json_extract_string(body, '$.serial') END AS serial_text,
    CASE WHEN parsed THEN json_type(body, '$.direction') END AS t_dir,
    CASE WHEN parsed THEN json_extract_string(body, '$.direction') END AS dir_text,
    CASE WHEN parsed THEN json_extract_string(body, '$.ip') END AS ip,
    CASE WHEN parsed THEN json_extract_string(body, '$.fw') END AS fw
  FROM j),
g AS (
  SELECT *,
    CASE WHEN t_card IS NULL OR t_card = 'NULL' OR (t_card = 'BOOLEAN' AND card_text = 'false')
              OR (t_card IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(card_text AS DOUBLE) = 0)
              OR (t_card = 'VARCHAR' AND card_text = '') THEN NULL ELSE card_text END AS card,
    CASE WHEN t_serial IS NULL OR t_serial = 'NULL' OR (t_serial = 'BOOLEAN' AND serial_text = 'false')
              OR (t_serial IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(serial_text AS DOUBLE) = 0)
              OR (t_serial = 'VARCHAR' AND serial_text = '') THEN NULL ELSE serial_text END AS serial,
    coalesce((t_dir = 'BOOLEAN' AND dir_text = 'true')
             OR (t_dir IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(dir_text AS DOUBLE) <> 0)
             OR t_dir IN ('ARRAY', 'OBJECT'), false) AS bad_direction,
    coalesce(length(rtrim(serial_text, ' ')) > 50 OR length(rtrim(ip, ' ')) > 45 OR length(rtrim(fw, ' ')) > 10, false) AS too_long
  FROM f),
o AS (
  SELECT g.*, w.name, w.surname, w.status, CASE
    WHEN NOT parsed THEN 'malformed'
    WHEN card IS NULL OR serial IS NULL THEN 'missing_field'
    WHEN w.card_id IS NULL THEN 'unregistered'
    WHEN upper(coalesce(w.status, 'ACTIVE')) IN ('PASSIVE', 'INACTIVE') THEN 'passive'
    WHEN bad_direction OR too_long THEN 'invalid_value'
    ELSE 'accepted' END AS outcome
  FROM g LEFT JOIN workers w ON w.card_id = g.card)
, c AS (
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
co AS (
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
, events AS (
  SELECT event_id, received_at, card AS card_id, 'scan' AS kind FROM o WHERE outcome = 'unregistered'
  UNION ALL
  SELECT event_id, received_at,
         regexp_replace(card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g'), 'dismiss'
  FROM dismissals
  UNION ALL
  SELECT event_id, received_at, card, 'register' FROM co WHERE op = 'register' AND outcome = 'accepted')
SELECT event_id, received_at, card_id, kind,
       row_number() OVER (ORDER BY received_at, event_id)::BIGINT AS position
FROM events
