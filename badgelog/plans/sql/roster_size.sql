SELECT count(*)::BIGINT AS count FROM workers
WHERE (lower(card_id) LIKE '%an%' OR lower(name) LIKE '%an%' OR lower(surname) LIKE '%an%')
  AND upper(coalesce(status, 'ACTIVE')) = 'ACTIVE'
