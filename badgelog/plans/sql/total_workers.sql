SELECT count(*) FILTER (WHERE status IS NULL OR status = 'ACTIVE')::BIGINT AS total_workers FROM workers
