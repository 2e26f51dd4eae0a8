SELECT CAST(scanned_at AS DATE) AS scan_day, count(*)::BIGINT AS scans, count(DISTINCT card_id)::BIGINT AS distinct_cards,
       count(*) FILTER (WHERE upper(direction) = 'IN')::BIGINT AS ins,
       count(*) FILTER (WHERE upper(direction) = 'OUT')::BIGINT AS outs
FROM attendance_logs WHERE scanned_at IS NOT NULL GROUP BY 1
