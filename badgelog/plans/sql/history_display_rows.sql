SELECT l.id,
       CASE WHEN w.name IS NOT NULL AND w.name <> '' THEN w.name || ' ' || coalesce(w.surname, '') ELSE 'Unregistered' END AS worker_label,
       CASE WHEN l.direction IS NULL OR l.direction = '' THEN 'SCAN' ELSE l.direction END AS badge,
       coalesce(upper(l.direction) = 'IN', false) AS is_in,
       upper(coalesce(w.status, 'ACTIVE')) = 'PASSIVE' AS is_passive,
       coalesce(strftime(l.scanned_at, '%d %b %Y, %H:%M:%S'), '—') AS shown_time
FROM attendance_logs l LEFT JOIN workers w ON l.card_id = w.card_id
