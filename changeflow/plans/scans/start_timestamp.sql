SELECT record_id, op, log_file, log_pos, log_row,
    before_id, before_name, before_age, before_city, after_id, after_name, after_age, after_city
FROM user_changes
WHERE op IN ('c', 'u', 'd') AND epoch_ms(changed_at) >= 1673926303000
