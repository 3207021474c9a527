SELECT id,
    replace(timezone('UTC', updated_at)::VARCHAR, ' ', 'T') AS at_utc,
    replace((timezone('UTC', updated_at) + INTERVAL 8 HOUR)::VARCHAR, ' ', 'T') AS at_utc8,
    replace(timezone('America/New_York', updated_at)::VARCHAR, ' ', 'T') AS at_new_york
FROM teacher_info
