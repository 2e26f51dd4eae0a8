WITH r AS (
  SELECT device_serial, card_id, scanned_at,
         lag(card_id) OVER (PARTITION BY device_serial ORDER BY scanned_at, id) AS card_before,
         lag(scanned_at) OVER (PARTITION BY device_serial ORDER BY scanned_at, id) AS time_before
  FROM attendance_logs
  WHERE scanned_at IS NOT NULL AND device_serial IS NOT NULL AND firmware IS DISTINCT FROM 'WEB-1.0'
    AND card_id IN (SELECT card_id FROM workers WHERE card_id IS NOT NULL))
SELECT least(card_id, card_before) AS card_a, greatest(card_id, card_before) AS card_b, count(*) AS hits,
       count(DISTINCT device_serial) AS devices, count(DISTINCT CAST(scanned_at AS DATE)) AS days,
       min(scanned_at) AS first_hit, max(scanned_at) AS last_hit
FROM r
WHERE card_id <> card_before AND scanned_at <= time_before + INTERVAL 10 SECOND
GROUP BY 1, 2
