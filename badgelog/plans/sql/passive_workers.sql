SELECT count(*) FILTER (WHERE upper(status) = 'PASSIVE')::BIGINT AS passive_workers FROM workers
