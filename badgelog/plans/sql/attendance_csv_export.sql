SELECT CAST(l.id AS VARCHAR) AS log_id,
       coalesce(strftime(l.scanned_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS timestamp,
       coalesce(l.card_id, '') AS card_id, coalesce(w.name, '') AS first_name, coalesce(w.surname, '') AS last_name,
       coalesce(w.status, 'ACTIVE') AS worker_status, coalesce(l.direction, '') AS direction,
       coalesce(l.device_serial, '') AS device_serial, coalesce(l.ip_address, '') AS ip_address,
       coalesce(l.firmware, '') AS firmware,
       row_number() OVER (ORDER BY l.scanned_at DESC NULLS FIRST, l.id DESC)::BIGINT AS position
FROM attendance_logs l LEFT JOIN workers w ON l.card_id = w.card_id
