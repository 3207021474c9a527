SELECT record_id, op, log_file, log_pos, log_row,
    before_id, before_name, before_age, before_city, after_id, after_name, after_age, after_city
FROM user_changes
WHERE op IN ('r', 'c', 'u', 'd') AND [log_file, log_pos, log_row] > (
    SELECT coalesce(max([log_file, log_pos, log_row]), []) FROM user_changes
    WHERE arrived_at < TIMESTAMPTZ '2023-01-12 20:00:00+00'
)
