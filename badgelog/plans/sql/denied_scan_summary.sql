WITH r AS (SELECT DISTINCT event_id, received_at, body FROM scan_requests),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                              AND ends_with(rtrim(body, E' \t\n\r'), '}') END, false) AS parsed
  FROM r),
f AS (
  SELECT *,
    CASE WHEN parsed THEN json_type(body, '$.card_id') END AS t_card,
    CASE WHEN parsed THEN json_extract_string(body, '$.card_id') END AS card_text,
    CASE WHEN parsed THEN json_type(body, '$.serial') END AS t_serial,
    CASE WHEN parsed THEN json_extract_string(body, '$.serial') END AS serial_text,
    CASE WHEN parsed THEN json_type(body, '$.direction') END AS t_dir,
    CASE WHEN parsed THEN json_extract_string(body, '$.direction') END AS dir_text,
    CASE WHEN parsed THEN json_extract_string(body, '$.ip') END AS ip,
    CASE WHEN parsed THEN json_extract_string(body, '$.fw') END AS fw
  FROM j),
g AS (
  SELECT *,
    CASE WHEN t_card IS NULL OR t_card = 'NULL' OR (t_card = 'BOOLEAN' AND card_text = 'false')
              OR (t_card IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(card_text AS DOUBLE) = 0)
              OR (t_card = 'VARCHAR' AND card_text = '') THEN NULL ELSE card_text END AS card,
    CASE WHEN t_serial IS NULL OR t_serial = 'NULL' OR (t_serial = 'BOOLEAN' AND serial_text = 'false')
              OR (t_serial IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(serial_text AS DOUBLE) = 0)
              OR (t_serial = 'VARCHAR' AND serial_text = '') THEN NULL ELSE serial_text END AS serial,
    coalesce((t_dir = 'BOOLEAN' AND dir_text = 'true')
             OR (t_dir IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(dir_text AS DOUBLE) <> 0)
             OR t_dir IN ('ARRAY', 'OBJECT'), false) AS bad_direction,
    coalesce(length(rtrim(serial_text, ' ')) > 50 OR length(rtrim(ip, ' ')) > 45 OR length(rtrim(fw, ' ')) > 10, false) AS too_long
  FROM f),
o AS (
  SELECT g.*, w.name, w.surname, w.status, CASE
    WHEN NOT parsed THEN 'malformed'
    WHEN card IS NULL OR serial IS NULL THEN 'missing_field'
    WHEN w.card_id IS NULL THEN 'unregistered'
    WHEN upper(coalesce(w.status, 'ACTIVE')) IN ('PASSIVE', 'INACTIVE') THEN 'passive'
    WHEN bad_direction OR too_long THEN 'invalid_value'
    ELSE 'accepted' END AS outcome
  FROM g LEFT JOIN workers w ON w.card_id = g.card)
SELECT CAST(received_at + INTERVAL 3 HOUR AS DATE) AS scan_day, outcome, count(*)::BIGINT AS requests FROM o GROUP BY 1, 2
