SELECT device_serial, CAST(scanned_at AS DATE) AS scan_day, count(*)::BIGINT AS scans,
       count(DISTINCT card_id)::BIGINT AS distinct_cards, min(scanned_at) AS first_scan, max(scanned_at) AS last_scan
FROM attendance_logs WHERE scanned_at IS NOT NULL GROUP BY 1, 2
