SELECT l.id, sha256(l.card_id || 'export-salt') AS card_hash, sha256(w.name || 'export-salt') AS name_hash,
       sha256(w.surname || 'export-salt') AS surname_hash, l.direction, l.scanned_at
FROM attendance_logs l LEFT JOIN workers w ON l.card_id = w.card_id
