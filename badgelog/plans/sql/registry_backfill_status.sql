SELECT card_id, name, surname, coalesce(status, 'ACTIVE') AS status FROM workers
