SELECT card_id, name, surname, status FROM workers
WHERE lower(card_id) LIKE '%an%' OR lower(name) LIKE '%an%' OR lower(surname) LIKE '%an%'
