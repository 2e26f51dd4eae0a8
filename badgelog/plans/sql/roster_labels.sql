WITH latest AS (
  SELECT card_id, direction FROM attendance_logs WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY scanned_at DESC NULLS FIRST, id DESC) = 1)
SELECT w.card_id,
       CASE WHEN upper(coalesce(w.status, 'ACTIVE')) = 'PASSIVE' THEN 'PASSIVE (Disabled)' ELSE 'ACTIVE' END AS status_label,
       CASE WHEN l.direction IS NULL OR l.direction = '' THEN 'No Activity'
            WHEN upper(l.direction) = 'IN' THEN 'PRESENT (IN)' ELSE 'OUT' END AS presence_label,
       CASE WHEN w.name IS NULL OR w.name = '' THEN '?' ELSE upper(substring(w.name, 1, 1)) END AS initial
FROM workers w LEFT JOIN latest l ON l.card_id = w.card_id
