SELECT l.id, l.card_id, l.direction, l.device_serial, l.ip_address, l.firmware, l.scanned_at,
       w.name AS worker_name, w.surname AS worker_surname, coalesce(w.status, 'ACTIVE') AS worker_status
FROM attendance_logs l LEFT JOIN workers w ON l.card_id = w.card_id
