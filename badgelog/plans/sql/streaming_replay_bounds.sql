WITH f AS (
  SELECT DISTINCT 'scan_requests' AS feed, event_id, received_at FROM scan_requests
  UNION ALL SELECT DISTINCT 'manual_punches', event_id, received_at FROM manual_punches
  UNION ALL SELECT DISTINCT 'worker_commands', event_id, received_at FROM worker_commands
  UNION ALL SELECT DISTINCT 'dismissals', event_id, received_at FROM dismissals
  UNION ALL SELECT DISTINCT 'raw_reads', event_id, received_at FROM raw_reads),
a AS (
  SELECT *, max(received_at) OVER (PARTITION BY feed ORDER BY event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM f),
l AS (
  SELECT feed, received_at, CASE WHEN newest > received_at THEN newest END AS arrived FROM a)
SELECT feed, CAST(received_at + INTERVAL 3 HOUR AS DATE) AS site_day, count(*) AS events,
       count(arrived) AS late_events,
       CAST(coalesce(max(epoch_us(arrived) - epoch_us(received_at)) // 1000, 0) AS BIGINT) AS max_late_ms,
       coalesce(max(CAST(arrived + INTERVAL 3 HOUR AS DATE)), CAST(received_at + INTERVAL 3 HOUR AS DATE)) AS open_until
FROM l GROUP BY feed, CAST(received_at + INTERVAL 3 HOUR AS DATE)
