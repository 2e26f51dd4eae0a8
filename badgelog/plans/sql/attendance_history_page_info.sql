WITH rows AS (
  SELECT l.id FROM attendance_logs l LEFT JOIN workers w ON l.card_id = w.card_id
  WHERE upper(l.direction) = 'IN'
    AND (lower(l.card_id) LIKE '%an%' OR lower(w.name) LIKE '%an%' OR lower(w.surname) LIKE '%an%'))
SELECT count(*)::BIGINT AS total, 3::INTEGER AS page, 50::INTEGER AS "limit",
       greatest(ceil(count(*) / 50.0), 1)::BIGINT AS total_pages
FROM rows
