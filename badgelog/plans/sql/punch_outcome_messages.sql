WITH p AS (
  SELECT p.*, regexp_replace(p.card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS card,
         w.card_id IS NOT NULL AS registered, w.status AS wstatus, w.name, w.surname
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
SELECT event_id, outcome, CASE outcome
    WHEN 'accepted' THEN 'Manual ' || upper(direction) || ' log added for ' || coalesce(name, 'null') || ' ' || coalesce(surname, 'null')
    WHEN 'passive' THEN 'Cannot log attendance for PASSIVE worker (' || coalesce(name, 'null') || ' ' || coalesce(surname, 'null')
                        || '). Activate worker profile first.'
    WHEN 'missing_field' THEN 'Card ID and Direction (IN/OUT) are required'
    WHEN 'bad_direction' THEN 'Direction must be IN or OUT'
    WHEN 'unregistered' THEN 'Unregistered Card ID. Register worker first.'
    ELSE 'Failed to insert manual attendance log' END AS message
FROM o
