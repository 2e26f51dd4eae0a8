WITH r AS (
  SELECT l.card_id, l.id, l.scanned_at, CAST(coalesce(upper(l.direction) = 'IN', false) AS INT) AS is_in
  FROM attendance_logs l JOIN workers w ON w.card_id = l.card_id
  WHERE l.scanned_at IS NOT NULL AND upper(coalesce(w.status, 'ACTIVE')) = 'ACTIVE'),
d AS (
  SELECT scanned_at, is_in - coalesce(lag(is_in) OVER (PARTITION BY card_id ORDER BY scanned_at, id), 0) AS step FROM r),
i AS (
  SELECT scanned_at, sum(step) AS step FROM d GROUP BY scanned_at),
n AS (
  SELECT scanned_at, step, sum(step) OVER (ORDER BY scanned_at) AS present FROM i)
SELECT CAST(date_trunc('hour', scanned_at) AS TIMESTAMP) AS hour,
       CAST(greatest(max(present), arg_min(present - step, scanned_at)) AS BIGINT) AS peak,
       CAST(arg_max(present, scanned_at) AS BIGINT) AS at_end
FROM n GROUP BY 1
