WITH last AS (
  SELECT device_serial, firmware, ip_address FROM attendance_logs
  WHERE device_serial IS NOT NULL AND scanned_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_serial ORDER BY scanned_at DESC, id DESC) = 1)
SELECT a.device_serial, count(*)::BIGINT AS scans, min(a.scanned_at) AS first_seen, max(a.scanned_at) AS last_seen,
       any_value(l.firmware) AS firmware, any_value(l.ip_address) AS ip_address,
       count(DISTINCT a.firmware)::BIGINT AS firmware_versions
FROM attendance_logs a LEFT JOIN last l ON a.device_serial = l.device_serial
WHERE a.device_serial IS NOT NULL GROUP BY a.device_serial
