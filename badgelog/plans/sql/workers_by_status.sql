SELECT card_id, name, surname, status FROM workers WHERE upper(coalesce(status, 'ACTIVE')) = 'ACTIVE'
