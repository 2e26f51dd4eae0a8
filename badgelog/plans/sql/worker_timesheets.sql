WITH r AS (
  SELECT card_id, id, scanned_at, coalesce(upper(direction) = 'IN', false) AS is_in
  FROM attendance_logs WHERE scanned_at IS NOT NULL),
c AS (
  SELECT *, coalesce(lag(is_in) OVER (PARTITION BY card_id ORDER BY scanned_at, id), false) AS was_in FROM r),
b AS (
  SELECT *, lead(scanned_at) OVER (PARTITION BY card_id ORDER BY scanned_at, id) AS ended
  FROM c WHERE is_in <> was_in)
SELECT b.card_id, CAST(b.scanned_at AS DATE) AS work_day, w.name, w.surname, count(*) AS stays,
       min(b.scanned_at) AS first_in, max(ended) AS last_out,
       CAST(coalesce(sum(epoch_us(ended) - epoch_us(b.scanned_at)) // 1000000, 0) AS BIGINT) AS on_site_seconds,
       bool_or(ended IS NULL) AS still_in
FROM b JOIN workers w ON w.card_id = b.card_id
WHERE is_in
GROUP BY ALL
