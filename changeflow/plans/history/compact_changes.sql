SELECT timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS buffer_start, id,
    removes AS is_delete,
    if(removes, NULL, name) AS name, if(removes, NULL, age) AS age, if(removes, NULL, city) AS city,
    log_file, log_pos, log_row
FROM user_steps
QUALIFY row_number() OVER (PARTITION BY buffer_start, id ORDER BY step DESC) = 1
