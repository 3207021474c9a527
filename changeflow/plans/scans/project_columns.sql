SELECT record_id, op, log_file, log_pos, log_row, before_id, before_city, after_id, after_city
FROM user_records
