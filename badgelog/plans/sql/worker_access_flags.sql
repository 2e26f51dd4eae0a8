SELECT card_id, status,
       upper(coalesce(status, 'ACTIVE')) NOT IN ('PASSIVE', 'INACTIVE') AS device_admitted,
       coalesce(upper(status) <> 'PASSIVE', true) AS punch_admitted,
       coalesce(status = 'ACTIVE', true) AS in_total,
       coalesce(upper(status) = 'PASSIVE', false) AS in_passive,
       upper(coalesce(status, 'ACTIVE')) = 'ACTIVE' AS can_be_present
FROM workers
