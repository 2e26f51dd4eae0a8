SELECT count(DISTINCT device_serial)::BIGINT AS active_devices FROM attendance_logs
