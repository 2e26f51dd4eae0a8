WITH j AS (
  SELECT event_id, received_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                       AND ends_with(rtrim(body, E' \t\n\r'), '}') END, false) AS parsed
  FROM scan_requests)
SELECT event_id, received_at, parsed,
       CASE WHEN parsed THEN json_extract_string(body, '$.card_id') END AS card_id,
       CASE WHEN parsed THEN CASE json_type(body, '$.card_id')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' END END AS card_id_type,
       CASE WHEN parsed THEN json_extract_string(body, '$.direction') END AS direction,
       CASE WHEN parsed THEN json_extract_string(body, '$.serial') END AS serial,
       CASE WHEN parsed THEN json_extract_string(body, '$.ip') END AS ip,
       CASE WHEN parsed THEN json_extract_string(body, '$.fw') END AS fw
FROM j
