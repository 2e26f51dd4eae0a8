SELECT count(*)::BIGINT AS scans_today FROM attendance_logs WHERE scanned_at >= TIMESTAMP '2026-04-20 00:00:00'
