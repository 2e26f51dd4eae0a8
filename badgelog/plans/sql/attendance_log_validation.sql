WITH checks AS (
  SELECT id, list_filter([
    CASE WHEN card_id IS NULL OR card_id = '' THEN 'no_card' END,
    CASE WHEN regexp_matches(card_id, '^[\s\x{0B}\p{Z}\x{FEFF}]|[\s\x{0B}\p{Z}\x{FEFF}]$') THEN 'padded_card' END,
    CASE WHEN direction IS NULL OR direction NOT IN ('IN', 'OUT') THEN 'bad_direction' END,
    CASE WHEN scanned_at IS NULL THEN 'no_time' END,
    CASE WHEN coalesce(length(rtrim(card_id)) > 50, false) OR coalesce(length(rtrim(direction)) > 10, false)
           OR coalesce(length(rtrim(device_serial)) > 50, false) OR coalesce(length(rtrim(ip_address)) > 45, false)
           OR coalesce(length(rtrim(firmware)) > 10, false) THEN 'too_long' END], lambda x: x IS NOT NULL) AS problems
  FROM attendance_logs)
SELECT id, problems FROM checks WHERE len(problems) > 0
